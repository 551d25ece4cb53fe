"""The Merkle manifest against a plain tree, on rows made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from atelier.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, tree string, rank int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(doc_id, text, lang, source, n_chars):
    fields = [None if f is None else str(f) for f in (doc_id, source, lang, n_chars, text)]
    return h("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def grow(nodes):
    """Levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels, i, node):
    """The siblings on the way up and the root that a leaf leads to."""
    siblings = ""
    for level in levels[:-1]:
        run = level[i - i % 8 : i - i % 8 + 8]
        siblings += "".join(run[: i % 8] + run[i % 8 + 1 :])
        node = h("".join(run[: i % 8]) + node + "".join(run[i % 8 + 1 :]))
        i //= 8
    return siblings, node


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, digest(*row[:5]), digest(row[0], row[5], *row[2:5])))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    grown = {n: grow([x[2] for x in sorted(trees[n])]) for n in names}
    joint = grow([grown[n][-1][0] for n in names])
    out = []
    for place, name in enumerate(names):
        for i, (has_id, doc_id, leaf, received) in enumerate(sorted(trees[name])):
            low, subroot = climb(grown[name], i, received)
            high, root = climb(joint, place, subroot)
            out.append((doc_id if has_id else None, leaf, grown[name][-1][0], joint[-1][0], h(low + high), root, root == joint[-1][0]))
    return sorted(out, key=str)


def made_up(counts, seed=4):
    rng, rows = random.Random(seed), []
    for lang, n in counts.items():
        for _ in range(n):
            text = rng.choice([None, "", "Straße é", "Some Text " * rng.randint(1, 9)])
            received = text if rng.random() < 0.7 or text is None else text.lower()
            rows.append((len(rows) * 7 - 50, text, lang, rng.choice(["web", None]), rng.choice([None, 12]), received, "x", 1))
    return rows


@pytest.mark.parametrize("counts", [{"en": 1}, {None: 1, "": 8, "de": 9, "en": 65, "fr": 2}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, counts):
    rows = made_up(counts)
    rows += [(None, None, next(iter(counts)), None, None, None, None, None)] + rows[:1]
    found = merkle.prove_documents(spark.createDataFrame(rows, SCHEMA), "received")
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows)


def test_several_stages_of_builders(spark):
    docs = spark.range(0, 2 * merkle.BLOCK + 3, 1, 5).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("T"), "id").alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(2).cast("long").alias("n_chars"),
        F.when(F.col("id") % 5 == 0, F.lit("t")).otherwise(F.concat(F.lit("T"), "id")).alias("received"),
    )
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, merkle.prove_documents(docs, "received").collect()), key=str) == plain(rows)


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 71, 513])
def test_positions_address_the_log(leaves):
    for height in (merkle.height_of(leaves), merkle.height_of(leaves) + 1):
        log = merkle.append_log([str(i) for i in range(leaves)], height)
        levels = [[str(i) for i in range(leaves)]]
        for _ in range(height):
            levels.append([h("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
        assert len(log) == sum(map(len, levels))
        for level, nodes in enumerate(levels):
            assert [log[p] for p in merkle.log_positions(leaves, height, level)] == nodes


def test_no_documents(spark):
    assert merkle.prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []
