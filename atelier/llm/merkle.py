"""A Merkle manifest of a dataset, and proofs that single documents belong to it.

Every document is a leaf. The leaves of a language, in order of their id, form
a tree in which up to eight consecutive nodes have their common hash as parent;
the languages' roots form one more tree of the same kind.

Builders work on aligned blocks of leaves, so they need nothing from each other.
Each appends its nodes to a log in the order in which they are completed, which
is the tree's postorder: a node stands behind all nodes below it. How many nodes
precede one follows from the sizes of the subtrees before it, so the siblings
that a proof needs are read from the log by computed position. The blocks' own
roots are the leaves of the next stage, until one node is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.words import save

ARITY = 8
BLOCK_LEVELS = 4
BLOCK = ARITY**BLOCK_LEVELS

_RUN = "tree string, block long, size long, ids array<long>, received array<string>, log array<string>, top string"
_STEPS = "before array<string>, after array<string>, subroot string, root string"
_PATH = f"tree string, rank long, {_STEPS}"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _level_size(leaves: int, height: int) -> int:
    return -(-leaves // ARITY**height)


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while _level_size(leaves, height) > 1:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """The leaves and all nodes above them, in the order in which they are completed."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        level = 0
        while level < height and (len(waiting[level]) == ARITY or i == len(leaves)):
            node = _hash("".join(waiting[level]))
            waiting[level].clear()
            level += 1
            waiting[level].append(node)
            log.append(node)
    return log


def log_positions(leaves: int, height: int, level: int) -> np.ndarray:
    """Where the log of a tree holds the nodes of one level.

    When a node is completed, so are the leaves up to its last one and, on its
    own level and those below, all nodes over these leaves. Above it, only
    nodes that end before its first leaf are complete.
    """
    node = np.arange(_level_size(leaves, level))
    first = node * ARITY**level
    last = np.minimum(first + ARITY**level, leaves)
    complete = last.copy()
    for below in range(1, level + 1):
        complete += -(-last // ARITY**below)
    for above in range(level + 1, height + 1):
        complete += first // ARITY**above
    return complete - 1


def sibling_steps(log: list[str], leaves: int, height: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each leaf, the joined siblings before and after its ancestor on every level."""
    levels = [[log[p] for p in log_positions(leaves, height, level)] for level in range(height)]
    for leaf in range(leaves):
        before, after = [], []
        for level, nodes in enumerate(levels):
            node = leaf // ARITY**level
            start = node - node % ARITY
            before.append("".join(nodes[start:node]))
            after.append("".join(nodes[node + 1 : start + ARITY]))
        yield before, after


def _block_height(size: int) -> int:
    """A block of a larger tree always reaches the full block height."""
    return BLOCK_LEVELS if size > BLOCK else height_of(size)


def _build_block(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    members = members.sort_by("rank")
    size = members["size"][0].as_py()
    log = append_log(members["digest"].to_pylist(), _block_height(size))
    row = [key[0].as_py(), key[1].as_py(), size, members["id"].to_pylist(), members["received"].to_pylist(), log, log[-1]]
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
    return pa.table([pa.array([v], t) for v, t in zip(row, types, strict=True)], [c.split()[0] for c in _RUN.split(", ")])


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``rank`` in its tree, from 0, and the tree's ``size``.

    Rows are numbered inside the partitions of a range sort; only the
    partitions' row counts are summed up across them.
    """
    dealt = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = save(leaves.sparkSession, dealt.withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")
    placed = placed.withColumn("_partition", F.shiftright("_at", 33))
    runs = placed.groupBy("tree", "_partition").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_partition")) - F.col("_n")
    runs = runs.select("tree", "_partition", (F.col("_first") - before).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_partition"]).withColumn("rank", F.col("_at") - F.col("_shift"))


def _build(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of every stage, from the leaves up to one block for each tree."""
    spark, stages = leaves.sparkSession, []
    while True:
        blocks = leaves.withColumn("block", F.floor(F.col("rank") / BLOCK)).groupBy("tree", "block")
        stages.append(save(spark, blocks.applyInArrow(_build_block, _RUN), "manifest"))
        if (stages[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return stages
        none = F.lit(None)
        leaves = stages[-1].select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"),
            none.cast("long").alias("id"), none.cast("string").alias("received"),
        )


def _block_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int, list[str], list[str], str]]:
    """(block, index, siblings before, siblings after, digest) of every leaf, up to the root."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            n, height = len(block["ids"]), _block_height(block["size"])
            digests = [block["log"][p] for p in log_positions(n, height, 0)]
            for leaf, (before, after) in enumerate(sibling_steps(block["log"], n, height)):
                yield block, leaf, before + block["before"], after + block["after"], digests[leaf]


def _batched(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BLOCK:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from each leaf of a block to the root."""
    found = _block_leaves(batches)
    rows = (
        (b["tree"], b["block"] * BLOCK + i, before, after, b["subroot"] or digest, b["root"])
        for b, i, before, after, digest in found
    )
    return _batched(rows, _PATH)


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's proof, and the root that its received copy leads to."""

    def rows():
        for b, i, before, after, digest in _block_leaves(batches):
            folded = b["received"][i] or digest
            for left, right in zip(before, after, strict=True):
                folded = _hash(left + folded + right)
            siblings = "".join(left + right for left, right in zip(before, after, strict=True))
            yield b["ids"][i], digest, b["subroot"], b["root"], _hash(siblings), folded, folded == b["root"]

    return _batched(rows(), _PROOF)


def _with_upper(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """Give each block the way from its own root to the root of all."""
    return blocks.join(upper.withColumnRenamed("rank", "block"), ["tree", "block"])


def _leaf_paths(stages: list[DataFrame], upper: DataFrame, down_to: int) -> DataFrame:
    for blocks in reversed(stages[down_to:]):
        upper = _with_upper(blocks, upper).mapInArrow(_paths, _PATH)
    return upper


def document_digest(text: str | Column = "text") -> Column:
    """The leaf of a document: its fields, each with its byte length, or ``-`` for a null."""
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [F.col(text) if isinstance(text, str) else text]
    marked = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*marked), 256)


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each text against it.

    Returns doc_id, leaf, subroot (the language's root), root, proof_sha256
    (hash of all sibling hashes on the way up), folded_root (the root that
    follows from the received copy and the siblings) and verified. Leaves with
    a null or repeated id are ordered by their hash, null ids first; equal rows
    are leaves of their own. A null language has its own tree, the first one.
    An empty table gives no rows.
    """
    copy = F.when(~F.col("text").eqNullSafe(F.col(received)), document_digest(received))
    # the prefix puts the null language before all others
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), document_digest().alias("digest"), copy.alias("received"))
    stages = _build(_ranked(leaves, ["id", "digest"]))

    subroots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    subroots = subroots.withColumns({"id": F.lit(None).cast("long"), "received": F.lit(None).cast("string")})
    ranked = _ranked(subroots, ["name"])
    joint = _build(ranked)
    none = F.array().cast("array<string>")
    top = joint[-1].select(
        "tree", F.lit(0).cast("long").alias("rank"), none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root")
    )
    names = ranked.select("rank", "name")
    upper = _leaf_paths(joint, top, 0).join(names, "rank")
    upper = upper.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), "before", "after", "subroot", "root")
    return _with_upper(stages[0], _leaf_paths(stages, upper, 1)).mapInArrow(_proofs, _PROOF)
