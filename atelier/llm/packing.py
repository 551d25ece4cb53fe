"""Packing documents into training sequences by linear grouping and best fit.

Only the number of pieces of each length matters for a plan, so it is made from
a histogram of at most ``CAPACITY`` rows, however large the corpus:

1. Large lengths, sorted, are cut into groups of equal cardinality, and each
   length counts as the largest of its group.
2. For these few sizes, the fullest configuration that holds the largest size
   left is repeated as often as the stock allows, until none is left.
3. Actual pieces take the places of their group, which frees the rounding.
4. Small lengths, largest first, go where they leave the least room.

The plan is a list of runs: so many pieces of one length go to consecutive
sequences at one offset. Spark numbers the pieces of each length and looks up
their run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.tokens import encoder
from atelier.llm.words import save

CAPACITY = 2048
END_OF_DOCUMENT = 0
SMALL = 512
GROUPS = 512
NUMBERED_TOGETHER = 50_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(path: str | None = None, capacity: int = CAPACITY):
    """A mapInArrow function from (doc_id, text) to the pieces of each document.

    A document's ids end with ``END_OF_DOCUMENT``. Longer documents are cut
    into full pieces, after a first one that holds the remainder.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # worker processes are used again and hold on to the buffers of earlier work
        pa.default_memory_pool().release_unused()
        encode = encoder(path).ids
        for batch in batches:
            columns = [[], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = memoryview(encode(text.as_py()) + end)
                total = len(ids) // 4
                start, stop, piece = 0, total % capacity or capacity, 0
                while start < total:
                    row = doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    start, stop, piece = stop, stop + capacity, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in _PIECE.split(", ")])

    return run


class _Plan:
    """Sequences as classes of equal content: (first sequence, how many, tokens used)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.numbered: dict[int, int] = {}
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of a length go to as many sequences."""
        first = self.numbered.get(length, 0)
        self.numbered[length] = first + count
        self.runs.append((length, first, first + count, sequence, offset))

    def open(self, lengths: list[int], count: int) -> None:
        """New sequences, each holding one piece of every given length."""
        used = 0
        for length in lengths:
            self.place(length, count, self.sequences, used)
            used += length
        self.room[self.capacity - used].append((self.sequences, count))
        self.sequences += count

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces where they leave the least room; open new sequences when none has room."""
        left = length
        while count:
            while left <= self.capacity and not self.room[left]:
                left += 1
            if left > self.capacity:
                each = self.capacity // length
                new = -(-count // each)
                self.room[self.capacity].append((self.sequences, new))
                self.sequences += new
                left = length
                continue
            sequence, held = self.room[left].pop()
            taken = min(held, count)
            self.place(length, taken, sequence, self.capacity - left)
            if taken < held:
                self.room[left].append((sequence + taken, held - taken))
            self.room[left - length].append((sequence, taken))
            count -= taken
            left = max(length, left - length)


def _groups(stock: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """Cut [length, count] runs, sorted from the largest, into groups of equal cardinality."""
    size = -(-sum(n for _, n in stock) // groups) or 1
    out, room = [], 0
    for length, count in stock:
        while count:
            if not room:
                out.append([])
                room = size
            taken = min(room, count)
            out[-1].append([length, taken])
            count, room = count - taken, room - taken
    return out


def _configuration(sizes: list[int], stock: list[int], capacity: int) -> list[int]:
    """Groups of the fullest sequence that holds the largest size in stock."""
    first = next(g for g, n in enumerate(stock) if n)
    left = capacity - sizes[first]
    sums, steps, mask = 1, [], (1 << (left + 1)) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(stock[g] - (g == first), left // sizes[g])):
            steps.append((g, sums))
            sums |= (sums << sizes[g]) & mask
    total, chosen = sums.bit_length() - 1, [first]
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(g)
            total -= sizes[g]
    return chosen


def plan_runs(histogram: dict[int, int], capacity: int = CAPACITY, small: int = SMALL, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, end number, first sequence, offset) that place every piece."""
    plan = _Plan(capacity)
    ordered = sorted(histogram.items(), reverse=True)
    grouped = _groups([x for x in ordered if x[0] > small], groups)
    sizes, stock = [g[0][0] for g in grouped], [sum(n for _, n in g) for g in grouped]
    while any(stock):
        chosen = _configuration(sizes, stock, capacity)
        uses = {g: chosen.count(g) for g in chosen}
        times = min(stock[g] // n for g, n in uses.items())
        for g, n in uses.items():
            stock[g] -= n * times
        while times:
            # as many equal sequences as the runs of actual lengths allow
            count = min([times, *(max(1, grouped[g][0][1] // n) for g, n in uses.items())])
            lengths = []
            for g in chosen:
                while grouped[g][0][1] < count:
                    grouped[g].pop(0) if not grouped[g][0][1] else grouped[g].append(grouped[g].pop(0))
                grouped[g][0][1] -= count
                lengths.append(grouped[g][0][0])
                if not grouped[g][0][1]:
                    grouped[g].pop(0)
            plan.open(lengths, count)
            times -= count
    for length, count in ordered:
        if length <= small:
            plan.best_fit(length, count)
    return plan.runs


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most the capacity."""
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = F.broadcast(
        spark.createDataFrame([(k, n // NUMBERED_TOGETHER + 1) for k, n in histogram.items()], "length long, blocks long")
    )
    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.join(blocks, "length").withColumn("block", F.pmod(order, F.col("blocks"))).drop("blocks")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "block").count().select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "block").orderBy(order, "doc_id", "piece", "ids_crc32"))
    numbered = dealt.withColumn("_row", inside).join(starts, ["length", "block"]).withColumn("_number", F.col("first") + F.col("_row") - 1)
    runs = spark.createDataFrame(
        plan_runs(histogram, capacity), "_length long, _from long, _to long, _sequence long, offset long"
    )
    at = (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    placed = numbered.join(F.broadcast(runs), at)
    sequence = (F.col("_sequence") + F.col("_number") - F.col("_from")).alias("sequence_id")
    return placed.select(*pieces.columns, sequence, "offset")


def pack_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Cut, tokenize and place all documents.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. A null or empty text is one
    end-of-document token. Repeated rows are packed as often as they occur.
    """
    texts = docs.select("doc_id", F.col(text).alias("text"))
    return place_pieces(save(docs.sparkSession, texts.mapInArrow(cut_pieces(vocabulary), _PIECE), "pieces"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document of a corpus folder."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
