"""Packing under several limits, on examples and texts made up for these tests."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from atelier.llm import vector_packing
from atelier.llm.tokens import VOCABULARY
from atelier.llm.vector_packing import Limits

SCHEMA = "doc_id long, text string, length int, offset string"


def padding(used):
    return 0 if used & (used - 1) == 0 else 1024 - used


def check_pieces(rows, pieces):
    """Every id once, gapless sequences, checksums as the tokenizer gives them; returns the padding."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    held = collections.defaultdict(list)
    covered = collections.Counter()
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
        options = [i for i in ids[p.doc_id] if len(i) == p.doc_tokens]
        assert any(zlib.crc32(np.array(i[p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32 for i in options)
        covered.update((p.doc_id, at) for at in range(p.start, p.start + p.length))
    assert covered == collections.Counter((d, at) for d, texts in ids.items() for i in texts for at in range(len(i)))
    total = 0
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= 1024 and len(places) <= Limits().segments
        total += padding(end)
    return total


def test_texts_fill_their_sequences(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a", "word " * 5000, "x" * 9000] + [" ".join(rng.choices(["tree", "Über", "3.14", "\n"], k=rng.randint(1, 900))) for _ in range(80)]
    rows = [(i, t, 1, "a") for i, t in enumerate(texts)]
    rows += [rows[4], rows[9], (None, "no id", None, None)]
    pieces = vector_packing.pack_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert check_pieces(rows, pieces) == 0


def test_many_tiny_texts(spark):
    rows = [(i, "a" if i % 3 else None, 1, "a") for i in range(3000)]
    assert check_pieces(rows, vector_packing.pack_texts(spark.createDataFrame(rows, SCHEMA)).collect()) == 0


def test_examples_keep_all_limits(spark):
    rng = random.Random(3)
    limits = Limits(512, 6, 200)
    rows = []
    for i in range(3000):
        tokens = rng.randint(1, 300)
        rows.append((i, tokens, rng.randint(1, 4), min(tokens, rng.choice([0, 20, 150])), "kept"))
    rows += [(3000, 600, 1, 0, "too long"), (3001, 10, 1, 201, "too much loss"), (3002, None, None, None, None), rows[0]]
    packed = vector_packing.pack_examples(spark.createDataFrame(rows, "id long, tokens int, segments int, loss_tokens int, offset string"), limits).collect()
    assert sorted(p.id for p in packed) == sorted(r[0] for r in rows)
    held = collections.defaultdict(list)
    for p in packed:
        held[p.sequence_id].append(p)
    assert {p.id for p in held.pop(None)} == {3000, 3001}
    for members in held.values():
        for limit, column in zip(limits, Limits._fields, strict=True):
            assert sum(p[column] or 0 for p in members) <= limit
        ordered = sorted((p.offset, p.tokens or 0) for p in members)
        assert [o for o, _ in ordered] == [sum(t for _, t in ordered[:i]) for i in range(len(ordered))]
    need = max(sum(r[k] or 0 for r in rows[:3000]) / limit for k, limit in enumerate(limits, 1))
    assert len(held) <= 1.1 * need + 4


@pytest.mark.parametrize("schema", [SCHEMA])
def test_no_texts(spark, schema):
    assert vector_packing.pack_texts(spark.createDataFrame([], schema)).collect() == []
