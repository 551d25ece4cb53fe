"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target number of words, shared out by weight. A document is
taken a whole number of times, and once more with the fractional part of its
source's rate as probability. The cube method moves these probabilities to 0
or 1 through the null space of two constraints, so that the words and the
documents taken from a source keep their expected totals.

Documents of a source are dealt into blocks of bounded size. In a block each
step moves three probabilities until one is settled, and at most two stay
open. The open ones of all blocks form the next, far smaller, round. A dozen
documents of different lengths stay out of a source's last flight; with the
two left open they land where words and documents come nearest to the target,
and one exchange of two documents closes what a long one may leave.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.words import save, word_count

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BLOCK = 20_000
LANDING = 12
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source, from rows (source, size).

    Sources by code point, null last, get the weights in turn. Together they
    get ``share`` times all words; none gets more than ``most`` times its own,
    and what it can't use goes to the others by weight. One small row per
    source is ordered in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    full = weighted.withColumn("most", most * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = full.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # the level rises while sources are full and falls after, so its top is what a unit of weight gets
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(every))
    return level.select("source", "source_size", target.alias("target"))


def _flight(block: pd.DataFrame, landing: int = 0) -> pd.DataFrame:
    """Move the probabilities of a block until at most ``landing`` + 2 are between 0 and 1."""
    block = block.sort_values(["words", "key"], ascending=[False, True], ignore_index=True)
    chance, words, rows = (block[c].to_list() for c in ("chance", "words", "rows"))
    is_open = [i for i, c in enumerate(chance) if _NEAR < c < 1 - _NEAR]
    aside = set(is_open[:: len(is_open) // landing + 1]) if landing else set()
    draw = random.Random(int(block["key"].iloc[0]))
    active: list[int] = []
    for i in is_open:
        if i in aside:
            continue
        active.append(i)
        while len(active) == 3:
            a, b, c = active
            move = (
                words[b] * rows[c] - words[c] * rows[b],
                words[c] * rows[a] - words[a] * rows[c],
                words[a] * rows[b] - words[b] * rows[a],
            )
            if not any(move):
                move = (rows[b], -rows[a], 0)
            up = min((1 - chance[k]) / m if m > 0 else -chance[k] / m for k, m in zip(active, move) if m)
            down = min(chance[k] / m if m > 0 else (chance[k] - 1) / m for k, m in zip(active, move) if m)
            step = up if draw.random() * (up + down) < down else -down
            for k, m in zip(active, move):
                chance[k] += step * m
            active = [k for k in active if _NEAR < chance[k] < 1 - _NEAR]
    block["chance"] = [c if _NEAR < c < 1 - _NEAR else float(round(c)) for c in chance]
    return block


def _land(block: pd.DataFrame) -> pd.DataFrame:
    """Settle a whole source, the last open documents where its totals come nearest to the expected ones."""
    expected = (block["words"] * block["chance"]).sum()
    block = _flight(block, LANDING)
    rest = block.index[(block["chance"] > 0) & (block["chance"] < 1)]
    words, rows, chance = (block.loc[rest, c].to_numpy(float) for c in ("words", "rows", "chance"))
    ends = (np.arange(1 << len(rest))[:, None] >> np.arange(len(rest))) & 1
    words_off = np.abs(ends @ words - words @ chance) / max(1.0, expected)
    rows_off = np.abs(ends @ rows - rows @ chance)
    # within a thousandth of the words, the number of documents decides
    best = np.lexsort((words_off, np.round(rows_off), np.round(words_off, 3)))[0]
    block.loc[rest, "chance"] = ends[best].astype(float)
    return _exchange(block, (block["words"] * block["chance"]).sum() - expected)


def _move(block: pd.DataFrame) -> pd.DataFrame:
    """Settle a source that is one block, and move the probabilities of a larger one's block."""
    return _land(block) if block["blocks"].iloc[0] == 1 else _flight(block)


def _exchange(block: pd.DataFrame, over: float) -> pd.DataFrame:
    """Swap one taken and one free document if that brings the words nearer to the expected total."""
    taken, free = block[block["chance"] == 1], block[block["chance"] == 0].sort_values(["words", "key"])
    # a source taken at a whole rate has nothing to swap
    if not over or taken.empty or free.empty:
        return block
    want, have = taken["words"].to_numpy() - over, free["words"].to_numpy()
    place = np.clip(np.searchsorted(have, want), 0, len(have) - 1)
    off = np.abs(have[place] - want)
    best = int(off.argmin())
    if off[best] < abs(over):
        block.loc[taken.index[best], "chance"], block.loc[free.index[place[best]], "chance"] = 0.0, 1.0
    return block


_UNIT = "source string, key long, size long, rows long, words double, whole long, chance double"


def sample_copies(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Settle ``chance`` of every unit to 0 or 1, balanced within each source."""
    spark, settled = units.sparkSession, []
    while True:
        counts = units.groupBy("source").agg((F.floor(F.count(F.lit(1)) / block) + 1).alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1
        dealt = units.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks"))).drop("of")
        moved = dealt.groupBy("source", "block").applyInPandas(_move, _UNIT + ", blocks long, block long")
        moved = save(spark, moved.drop("blocks", "block"), "mix")
        if last:
            settled.append(moved)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(moved.filter(~is_open))
        units = moved.filter(is_open)
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def row_key(docs: DataFrame, text: str = "text"):
    """A hash of a row's id, source and text."""
    columns = ["doc_id", "source", text]
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def choose_copies(docs: DataFrame, text: str = "text", **shares) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document, and the sizes and targets of the sources.

    The first table has one row per input row: ``key`` (of its id, source and
    text), ``doc_id``, ``source``, ``size`` and ``copies``. Rows that repeat
    are settled one by one. A null text has size 0. Reruns agree.
    """
    sized = docs.select(row_key(docs, text).alias("key"), "doc_id", "source", word_count(F.col(text)).alias("size"))
    counted = sized.groupBy("key").agg(
        F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.first("size").alias("size"), F.count(F.lit(1)).alias("rows")
    )
    counted = save(docs.sparkSession, counted, "mix-sizes")
    targets = save(docs.sparkSession, source_targets(counted.select("source", (F.col("size") * F.col("rows")).alias("size")), **shares), "mix-targets")
    each = counted.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("rows")
    each = each.withColumn("unit", F.when(F.col("row") == 1, F.col("key")).otherwise(F.xxhash64("key", "row")))
    of = targets.select(F.col("source").alias("of"), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("rate"))
    rated = each.join(of, F.col("source").eqNullSafe(F.col("of")))
    units = rated.select(
        "source", F.col("unit").alias("key"), "size", F.lit(1).cast("long").alias("rows"), F.col("size").cast("double").alias("words"),
        F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"),
    )
    copies = sample_copies(units).select(F.col("key").alias("unit"), (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
    return each.join(copies, "unit").drop("unit", "row"), targets


def mix_documents(docs: DataFrame, text: str = "text", **shares) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the input's columns.

    Rows equal in id, source and text are repeats of one document. The mix
    takes one of them as often as all of them together.
    """
    copies, _ = choose_copies(docs, text, **shares)
    taken = copies.groupBy("key").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).filter("copies > 0")
    # rows are carried whole, so that no name of theirs can clash
    rows = docs.select(row_key(docs, text).alias("key"), F.struct(*docs.columns).alias("row"))
    found = rows.join(taken, "key")
    once = found.filter("rows > 1").groupBy("key").agg(F.first("row").alias("row"), F.first("copies").alias("copies"))
    every = found.filter("rows = 1").select("key", "row", "copies").union(once)
    return every.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sizes, targets and the words taken of every document of a corpus folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    copies, targets = choose_copies(docs)
    each = copies.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
