"""Collocations against a plain count of every phrase, on texts made up for these tests."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from atelier.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words int, n string"


def brute_force(rows, min_count, top=2000):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in found.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            holds = (q for q in found if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * found[q] >= 80 * a for q in holds):
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up(seed=5):
    rng = random.Random(seed)
    words = ["New", "York", "new", "york", "café", "the", "of", "a-b", "\x01", "x"] + [f"w{i}" for i in range(40)]
    fixed = ["the city of new york", "w1 w2 w3 w4", "café of the w5"]
    rows = [(0, None, "en", 1, "a"), (1, "", None, 1, None), (2, " \t\n", "fr", 1, None), (None, "the of " * 4000, "en", 1, None)]
    for i in range(3, 300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(1, 60))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r"]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", None, "und", ""]), 0, "z"))
    return rows + rows[10:14]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, 30).collect())) == brute_force(rows, 30)
    assert sorted(map(tuple, phrases.collocations(docs, 4, 25).collect())) == brute_force(rows, 4, 25)


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, phrases.corpus_collocations(spark, sf001).collect())) == brute_force(rows, 30)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 64)
    monkeypatch.setattr(phrases, "GROUP_BYTES", 200)
    rng = random.Random(1)
    text = "".join(rng.choice(["ab", "c", " ", " ", ".", "\t"]) for _ in range(3000)) + " z" * 200 + "\n"
    data = np.frombuffer(text.encode(), np.uint8)
    groups = list(phrases._word_groups(np.array([0, len(data)]), data))
    assert len(groups) > 10
    pieces, piece = [], []
    for group in groups:
        for lo, hi, linked in zip(group.starts, group.ends, group.linked, strict=True):
            piece.append(text[lo:hi])
            if not linked:
                pieces.append(piece)
                piece = []
    assert pieces == [p.split() for p in re.split(r"[.\n]", text) if p.split()]


def test_summaries_lose_no_frequent_item():
    rng = np.random.default_rng(2)
    items = np.concatenate([rng.zipf(1.3, 40_000) % 5000, rng.integers(10_000, 60_000, 40_000)])
    rng.shuffle(items)
    threshold = 100
    summary = phrases.Summary(len(items) // threshold + 1)
    for part in np.array_split(items, 50):
        summary.add(*np.unique(part, return_counts=True))
    found, counts = np.unique(items, return_counts=True)
    survivors = summary.frequent(threshold)
    assert summary.lost < threshold
    assert set(found[counts >= threshold]) <= set(survivors)
    assert len(survivors) <= summary.capacity


def test_rare_items_do_not_survive():
    items = np.split(np.arange(300_000), range(10_002, 300_000, 10_002))
    n = len(items)
    rows = [[0] * (n + 1), [False] + [True] * n, [300_000] + [0] * n, [[], *items], [[], *map(np.ones_like, items)]]
    batch = pa.record_batch([pa.array(c, t) for c, t in zip(rows, phrases._SUMMARY_ARROW.types, strict=True)], schema=phrases._SUMMARY_ARROW)
    assert sum(found.num_rows for found in phrases._survivors(30)(iter([batch]))) == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None, 0, "")]])
def test_no_words(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []
