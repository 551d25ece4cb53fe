"""Approximate nearest neighbours by largest inner product: NN-descent and greedy graph search.

Equal vectors are one node, with the smallest ids they stand for. Nodes first
meet in blocks, sorted by the nearest of a fixed number of landmarks. NN-descent then improves each node's
neighbours: the neighbours of a node are joined with one another, and pairs
better than what either has enter the graph. A query starts at the best of a
fixed number of entry nodes, the longest ones among them, or at its own node if
it is indexed, and follows the graph, a few nodes a round, until its best nodes
are all explored.

An extra coordinate gives all vectors the same length, so that the largest
inner product is the shortest distance too. The graph is built and searched on
8-bit copies of the directions, with the lengths apart, so a very long vector
takes no precision from the others; the scores returned are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.words import save

NEIGHBOURS = 20
DEGREE = 32
# Nodes are first sorted by their nearest landmarks, several times with others.
ORDERS, LANDMARKS, BLOCK = 4, 256, 2048
# The descent ends when a round replaces no more than this share of the edges.
SETTLED = 0.02
ENTRIES = 64
BEAM, STEP = 192, 64
QUERY_EVERY = 20

_EDGE = "a long, b long, score float"


def clean_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v`` (array of doubles) of usable vectors.

    Vectors that are null, zero or of another length than most, or that hold a
    null or a non-finite component, take no part.
    """
    v = F.col(embedding).cast("array<double>")
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), v.alias("v")).filter(F.col("v").isNotNull() & usable)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (usual.n if usual else 0))


def _top(rows: DataFrame, by: str, order: list, limit: int) -> DataFrame:
    """The first rows of each group; Spark limits groups before the shuffle too."""
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
    return ranked.filter(F.col("_rank") <= limit).drop("_rank")


def _matrix(column: pa.Array, kind) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), -1) if len(column) else np.zeros((0, 1), kind)


def _lengthen(v: np.ndarray, longest: float) -> np.ndarray:
    """Vectors in one more dimension, where all are as long as the longest."""
    v = v / longest
    return np.column_stack([v, np.sqrt(np.maximum(0, 1 - (v * v).sum(1)))])


def _eight_bits(v: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.round(v * (127 / np.abs(v).max(1, keepdims=True))).astype(np.int8)]


def _small(longest: float, landmarks: np.ndarray):
    """8-bit directions, lengths as shares of the longest, and places in orders by nearest landmarks."""
    groups = np.array_split(_lengthen(landmarks, longest), ORDERS)

    def places(v: np.ndarray) -> Iterator[pa.Array]:
        for group in groups:
            near = v @ group.T
            first = near.argmax(1)
            near[np.arange(len(v)), first] = -2
            yield pa.array(first * float(LANDMARKS) + near.argmax(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = np.array(batch.column("v").flatten()).reshape(batch.num_rows, -1)
            length = np.minimum(1, np.linalg.norm(v / longest, axis=1))
            yield pa.record_batch(
                [batch.column("node"), pa.array(_eight_bits(v)), pa.array(length), *places(_lengthen(v, longest))],
                ["node", "small", "length", *[f"place{i}" for i in range(ORDERS)]],
            )

    return run


def _unit(small: np.ndarray) -> np.ndarray:
    v = small.astype(np.float32)
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _points(small: pa.Array, length: pa.Array) -> np.ndarray:
    """Lengthened vectors, the extra coordinate counted from 1, which keeps distances between short ones precise."""
    length = np.array(length, dtype=float)
    below = length**2 / (1 + np.sqrt(1 - length**2))
    return np.column_stack([_unit(_matrix(small, np.int8)) * length[:, None], below]).astype(np.float32)


def _best_pairs(ids: np.ndarray, v: np.ndarray, bar: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its nearest other rows, if better than its bar; scores are negative squared distances."""
    squares = (v * v).sum(1)
    scores = 2 * (v @ v.T) - squares[:, None] - squares[None, :]
    scores[ids[:, None] == ids[None, :]] = -np.inf
    k = min(limit, len(ids) - 1)
    if k < 1:
        return ids[:0], ids[:0], scores[:0, 0]
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    a, b = np.repeat(np.arange(len(ids)), k), near.ravel()
    better = scores[a, b] > bar[a]
    return ids[a[better]], ids[b[better]], scores[a, b][better]


def _edges(found: list) -> pa.RecordBatch:
    a, b, s = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.record_batch([pa.array(a), pa.array(b), pa.array(s.astype(np.float32))], ["a", "b", "score"])


def _meet_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First neighbours: nodes that lie side by side in an order by landmarks."""
    for batch in batches:
        ids, v = np.array(batch.column("node")), _points(batch.column("small"), batch.column("length"))
        none = np.full(len(ids), -np.inf)
        found = [_best_pairs(ids[i : i + BLOCK], v[i : i + BLOCK], none[i : i + BLOCK], DEGREE) for i in range(0, len(ids), BLOCK)]
        if found:
            yield _edges(found)


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each node with one another."""
    for batch in batches:
        found = []
        for around in batch.column("around"):
            rows = around.values
            ids, bar = np.array(rows.field("x")), np.array(rows.field("bar"), dtype=float)
            found.append(_best_pairs(ids, _points(rows.field("small"), rows.field("length")), bar, DEGREE))
        if found:
            yield _edges(found)


def _both_ways(graph: DataFrame) -> DataFrame:
    """Each node's neighbours, and the best of those that have it as theirs but are not among them."""
    own = graph.select("a", "b", "score", F.lit(True).alias("own"))
    back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "score", F.lit(False).alias("own"))
    known = own.union(back).groupBy("a", "b").agg(F.max("score").alias("score"), F.max("own").alias("own"))
    rank = F.row_number().over(Window.partitionBy("a", "own").orderBy(F.desc("score"), "b"))
    return known.withColumn("_rank", rank).filter(F.col("_rank") <= DEGREE).select("a", "b", "score")


def build_graph(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Neighbour graph (a, b, score) with ``DEGREE`` edges per node, and 8-bit directions with lengths, from rows (node, v)."""
    spark = nodes.sparkSession
    longest = nodes.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 1.0
    places = ", ".join(f"place{i} double" for i in range(ORDERS))
    picked = nodes.orderBy(F.xxhash64("node"), "node").limit(ORDERS * LANDMARKS).collect()
    if not picked:
        picked = [{"v": [1.0]}]
    landmarks = np.array([r["v"] for r in picked] * (1 if len(picked) >= ORDERS else ORDERS))
    small = save(spark, nodes.mapInArrow(_small(longest, landmarks), f"node long, small binary, length double, {places}"), "small-vectors")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = None
    for i in range(ORDERS):
        ordered = small.select("node", "small", "length", f"place{i}").repartitionByRange(parts, f"place{i}", "node").sortWithinPartitions(f"place{i}", "node")
        pairs = ordered.select("node", "small", "length").mapInArrow(_meet_in_blocks, _EDGE)
        met = pairs if met is None else met.union(pairs)
    best = [F.desc("score"), "b"]
    keep = lambda edges: _top(edges.groupBy("a", "b").agg(F.max("score").alias("score")), "a", best, DEGREE)
    graph = save(spark, keep(met), "graph")
    while True:
        bars = graph.groupBy("a").agg(F.min("score").alias("bar")).withColumnRenamed("a", "node")
        known = small.select("node", "small", "length").join(bars, "node")
        near = _both_ways(graph).select("a", F.col("b").alias("node")).join(known, "node")
        around = near.groupBy("a").agg(F.collect_list(F.struct(F.col("node").alias("x"), "bar", "small", "length")).alias("around"))
        better = save(spark, keep(graph.union(around.select("around").mapInArrow(_join_neighbours, _EDGE))), "graph")
        fresh, graph = better.join(graph, ["a", "b"], "left_anti").count(), better
        if fresh <= SETTLED * graph.count():
            return graph, small.select("node", "small", "length")


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _small_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            v = np.array(batch.column("q").flatten()).reshape(batch.num_rows, -1)
            yield pa.record_batch([batch.column("query_id"), pa.array(_eight_bits(v))], ["query_id", "asked"])


def _near_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores on 8-bit copies; they order the nodes of one query."""
    for batch in batches:
        a, b = (_unit(_matrix(batch.column(c), np.int8)) for c in ("asked", "small"))
        yield pa.record_batch([batch.column("query_id"), batch.column("node"), pa.array((a * b).sum(1) * np.array(batch.column("length"), np.float32))], ["query_id", "node", "score"])


def search_graph(queries: DataFrame, nodes: DataFrame, graph: DataFrame, small: DataFrame) -> DataFrame:
    """The best nodes found for each query: rows (query_id, node, score) from rows (query_id, q).

    A query that equals an indexed vector starts there as well.
    """
    spark = queries.sparkSession
    roads = save(spark, _both_ways(graph).select(F.col("a").alias("node"), F.col("b").alias("next")), "roads")
    asked = save(spark, queries.mapInArrow(_small_queries, "query_id long, asked binary"), "small-queries")
    best = [F.desc("score"), "node"]
    score = lambda pairs: pairs.join(small, "node").join(asked, "query_id").mapInArrow(_near_scores, "query_id long, node long, score float")
    some = small.orderBy(F.xxhash64("node"), "node").limit(ENTRIES).select("node")
    # the longest vectors are near to many queries but among the neighbours of few nodes
    longest = small.orderBy(F.desc("length"), "node").limit(ENTRIES).select("node")
    ids = save(spark, some.union(longest), "entries")
    starts = asked.select("query_id").crossJoin(F.broadcast(ids))
    own = queries.select("query_id", F.xxhash64("q").alias("node"))
    first = _top(score(starts.union(own).distinct()), "query_id", best, BEAM)
    beam = save(spark, first.withColumn("explored", F.lit(False)), "beam")
    while True:
        front = save(spark, _top(beam.filter("not explored"), "query_id", best, STEP).select("query_id", "node"), "front")
        if not front.head(1):
            exact = beam.select("query_id", "node").join(nodes, "node").join(queries, "query_id")
            return exact.select("query_id", "node", _product("q", "v").alias("score"))
        reached = front.join(roads, "node").select("query_id", F.col("next").alias("node")).distinct()
        fresh = reached.join(beam.select("query_id", "node"), ["query_id", "node"], "left_anti")
        now = beam.join(front.withColumn("now", F.lit(True)), ["query_id", "node"], "left")
        known = now.select("query_id", "node", "score", (F.col("explored") | F.coalesce("now", F.lit(False))).alias("explored"))
        beam = save(spark, _top(known.union(score(fresh).withColumn("explored", F.lit(False))), "query_id", best, BEAM), "beam")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id. Rows that repeat an id count once, with one of their vectors.
    """
    spark = vectors.sparkSession
    rows = clean_vectors(vectors).filter(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("v").alias("v"))
    rows = save(spark, rows.withColumn("node", F.xxhash64("v")), "vectors")
    members = save(spark, _top(rows.select("node", "vec_id"), "node", ["vec_id"], k + 1), "node-members")
    nodes = save(spark, rows.groupBy("node").agg(F.first("v").alias("v")), "nodes")
    queries = save(spark, rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "queries")
    found = search_graph(queries, nodes, *build_graph(nodes)).join(members, "node").filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every embedding whose id is divisible by ``QUERY_EVERY``, among all others."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)
