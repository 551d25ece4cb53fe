"""Collocations: word sequences that occur together far more often than their parts apart.

Counting every phrase of a corpus exactly would shuffle one row for nearly
every word position, as most longer phrases occur once. Two searches first find
the phrases that can be frequent at all:

1. Each task counts the words and word pairs of some megabytes of text and
   deals them out by hash. Each hash partition merges these counts into a
   Misra-Gries summary. It holds some times more counters than the partition's
   occurrences divided by the threshold, so what it undercounts stays a small part
   of the threshold: no frequent phrase is lost, and few others stay.
2. The same search runs over three and four words, where only phrases whose
   pairs all survived are looked at, since a phrase is never more frequent
   than its parts.

A last pass counts the survivors exactly, by their text. Survivors travel as a
bitmap that grows with their number; phrases that share their bits with others are
counted too and fall out by their exact count, so the size affects the work, not
the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.words import mix, save

LONGEST = 4
MIN_COUNT = 30
COVERED_PCT = 80
TOP = 2000
NO_LANGUAGE = "und"

# Texts are hashed in slices and counted in groups of slices of about these many bytes.
SLICE_BYTES = 1 << 19
GROUP_BYTES = 4 << 20
# Exact counts leave a task in batches of this many phrases.
ROWS_TOGETHER = 1 << 14
# One hash partition for each so many bytes of text, and a few for small corpora.
PARTITION_BYTES = 1 << 25
FEWEST_PARTITIONS = 32
# A summary undercounts by less than the threshold divided by this.
SPARE_COUNTERS = 4
# A bitmap has at least so many bits for each survivor, up to 2 ** 30 in all.
SURVIVOR_BITS = 16
FEWEST_BITS, MOST_BITS = 20, 30
# The best phrases of a language are first sought in so many parts of it.
TOP_PARTS = 64

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D])
_GAP = _BREAK | np.isin(_BYTES, [0x20, 0x09])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = mix(np.arange(1, LONGEST + 2, dtype=np.uint64)) | np.uint64(1)

_SUMMARY = "part int, is_summary boolean, mass long, items array<long>, counts array<long>"
_SUMMARY_ARROW = pa.schema(
    [("part", pa.int32()), ("is_summary", pa.bool_()), ("mass", pa.int64()), ("items", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
)
_COUNTS = "lang string, phrase string, n_words int, n long"
_COUNTS_ARROW = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("n", pa.int64())])


class _Words(NamedTuple):
    """Consecutive words: hash, place in the buffer, row, and whether the next word continues the piece."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    linked: np.ndarray


def _slice_words(raw: np.ndarray, at: int, offsets: np.ndarray) -> _Words:
    """The words of a stretch of bytes that ends with a break."""
    inside = np.concatenate([[False], ~_GAP[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    letters = raw[inside[1:]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max(initial=0)) + 1, 0x5851F42D4C957F2D, np.uint64)
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat(_CODE[_LOWER[letters]] * powers[place], first) if len(first) else np.zeros(0, np.uint64)
    piece = np.cumsum(_BREAK[raw], dtype=np.int32)[starts]
    linked = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
    return _Words(mix(hashes), starts + at, ends + at, np.searchsorted(offsets, starts + at, "right") - 1, linked)


def _word_groups(offsets: np.ndarray, data: np.ndarray) -> Iterator[_Words]:
    """All words of a batch in groups; every text ends with a break, and groups end between pieces.

    Only a single piece longer than a slice makes a slice longer.
    """
    at, end, group, size = int(offsets[0]), int(offsets[-1]), [], 0
    while at < end:
        stop = min(at + SLICE_BYTES, end)
        breaks = np.flatnonzero(_BREAK[data[at:stop]])
        while not len(breaks):
            more = np.flatnonzero(_BREAK[data[stop : min(stop + SLICE_BYTES, end)]])
            breaks = more + (stop - at)
            stop += SLICE_BYTES
        stop = at + int(breaks[-1]) + 1
        group.append(_slice_words(data[at:stop], at, offsets))
        size += stop - at
        at = stop
        if size >= GROUP_BYTES or at >= end:
            yield _Words(*map(np.concatenate, zip(*group, strict=True)))
            group, size = [], 0


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    width = len(bitmap).bit_length() + 5
    held = np.ones(len(hashes), bool)
    for shift in (64 - width, 64 - 2 * width):
        bit = hashes >> np.uint64(shift) & np.uint64((1 << width) - 1)
        held &= (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held


def _phrases(words: _Words, salts: np.ndarray, longest: int, bitmaps: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, hashes, index of the first word) of the phrases whose parts all survived, where their length has a bitmap."""
    alive = np.ones(len(words.hashes), bool)
    for n in range(1, longest + 1):
        if n > 1:
            alive[:-1] &= alive[1:]
            alive[-1:] = False
        if n == 2:
            alive &= words.linked
        first = np.flatnonzero(alive)
        hashes = salts[words.rows[first]] * _FACTORS[LONGEST]
        for k in range(n):
            hashes += words.hashes[first + k] * _FACTORS[k]
        hashes = mix(hashes + np.uint64(n))
        if n in bitmaps:
            found = _holds(bitmaps[n], hashes)
            alive[first[~found]] = False
            first, hashes = first[found], hashes[found]
        yield n, hashes, first


def _buffers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(texts.buffers()[2], np.uint8), batch.column("salt").to_numpy().view(np.uint64)


def _summaries(lengths: tuple[int, ...], parts: int, bitmaps: Broadcast):
    """A mapInArrow function that counts phrases by hash and deals the counts out by hash partition.

    Each partition gets a row with the number of occurrences, which is read before the counts themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            offsets, data, salts = _buffers(batch)
            for words in _word_groups(offsets, data):
                found = [h for n, h, _ in _phrases(words, salts, max(lengths), bitmaps.value) if n in lengths]
                items, counts = np.unique(np.concatenate(found), return_counts=True)
                if not len(items):
                    continue
                part = ((items >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                lo = np.flatnonzero(np.diff(part, prepend=-1))
                none = np.zeros(len(lo), np.int64)
                ends = pa.array(np.concatenate([none, lo, [len(items)]]), pa.int32())
                columns = [
                    np.tile(part[lo], 2), np.repeat([False, True], len(lo)), np.concatenate([np.add.reduceat(counts, lo), none]),
                    pa.ListArray.from_arrays(ends, items.view(np.int64)), pa.ListArray.from_arrays(ends, counts),
                ]
                yield pa.record_batch([pa.array(c) for c in columns[:3]] + columns[3:], schema=_SUMMARY_ARROW)

    return run


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each at most ``lost`` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.items, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._waiting, self._held = [], 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Take in the counts of another summary or of some rows."""
        self._waiting.append((items, counts))
        self._held += len(items)
        if self._held > self.capacity:
            self.merge()

    def merge(self) -> None:
        items, place = np.unique(np.concatenate([self.items, *[i for i, _ in self._waiting]]), return_inverse=True)
        counts = np.zeros(len(items), np.int64)
        np.add.at(counts, place, np.concatenate([self.counts, *[c for _, c in self._waiting]]))
        if len(items) > self.capacity:
            # lower all counters by the largest one that has no place
            cut = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.lost += cut
            items, counts = items[counts > cut], counts[counts > cut] - cut
        self.items, self.counts, self._waiting, self._held = items, counts, [], 0

    def frequent(self, threshold: int) -> np.ndarray:
        """All items that may have reached the threshold."""
        self.merge()
        return self.items[self.counts + self.lost >= threshold]


def _survivors(threshold: int):
    """A mapInArrow function over rows sorted by partition, occurrences before counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for i, (at, is_summary, n) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("part", "is_summary", "mass")], strict=True)):
                if at != part:
                    if summary:
                        yield pa.record_batch([pa.array(summary.frequent(threshold))], ["item"])
                    part, mass, summary = at, 0, None
                if not is_summary:
                    mass += n
                    continue
                summary = summary or Summary(SPARE_COUNTERS * mass // threshold + 1)
                summary.add(*[batch.column(c)[i].values.to_numpy() for c in ("items", "counts")])
        if summary:
            yield pa.record_batch([pa.array(summary.frequent(threshold))], ["item"])

    return run


def _bitmap(survivors: DataFrame) -> np.ndarray:
    """A bitmap with two bits set for each item: its leading bits, and those that follow them, name their places."""
    width = min(max((SURVIVOR_BITS * survivors.count()).bit_length(), FEWEST_BITS), MOST_BITS)
    bits = F.array(*[F.shiftrightunsigned("item", 64 - k * width).bitwiseAND((1 << width) - 1) for k in (1, 2)])
    value = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int"))
    placed = survivors.select(F.explode(bits).alias("bit"))
    held = placed.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(value).alias("bits")).toArrow()
    out = np.zeros(1 << (width - 6), np.uint64)
    out[held["word"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return out


def _spaced(words: _Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a group in lower case, each followed by one space, and where each begins there."""
    raw = data[words.starts[0] : words.ends[-1] + 1]
    gap = _GAP[raw]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    text = np.where(gap, np.uint8(0x20), _LOWER[raw])[keep]
    return text, np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])


def _texts(spaced: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of a buffer as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = spaced[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _count_batch(langs: pa.Array, phrases: pa.Array, n_words: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([langs, phrases, pa.array(np.full(len(counts), n_words, np.int32)), pa.array(counts)], schema=_COUNTS_ARROW)


def _exact_counts(bitmaps: Broadcast):
    """A mapInArrow function that counts the surviving phrases by text, and all words as the empty phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            offsets, data, salts = _buffers(batch)
            langs = batch.column("lang")
            for words in _word_groups(offsets, data):
                if not len(words.rows):
                    continue
                rows, totals = np.unique(words.rows, return_counts=True)
                yield _count_batch(langs.take(pa.array(rows)), pa.array([""] * len(rows)), 0, totals)
                spaced, begins = _spaced(words, data)
                for n, hashes, first in _phrases(words, salts, LONGEST, bitmaps.value):
                    _, one, counts = np.unique(hashes, return_index=True, return_counts=True)
                    for at in range(0, len(one), ROWS_TOGETHER):
                        some = first[one[at : at + ROWS_TOGETHER]]
                        texts = _texts(spaced, begins[some], begins[some + n] - 1)
                        yield _count_batch(langs.take(pa.array(words.rows[some])), texts, n, counts[at : at + ROWS_TOGETHER])

    return run


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts of all phrases of 1 to 4 words that occur ``min_count`` times in their language.

    Returns lang, phrase (words joined by single spaces), n_words, n. A row
    with an empty phrase and n_words 0 gives the language's number of words.
    A null language counts as "und"; null and blank texts add nothing.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    texts = docs.filter(F.octet_length("text") > 0).select(
        lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.concat("text", F.lit("\n")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = FEWEST_PARTITIONS + size // PARTITION_BYTES

    def search(lengths: tuple[int, ...], bitmaps: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        dealt = texts.mapInArrow(_summaries(lengths, parts, spark.sparkContext.broadcast(bitmaps)), _SUMMARY)
        ordered = dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "is_summary")
        survivors = save(spark, ordered.mapInArrow(_survivors(min_count), "item long"), "phrase-survivors")
        return bitmaps | dict.fromkeys(lengths, _bitmap(survivors))

    bitmaps = search((3, 4), search((1, 2), {}))
    counted = texts.mapInArrow(_exact_counts(spark.sparkContext.broadcast(bitmaps)), _COUNTS)
    exact = counted.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
    return save(spark, exact.filter((F.col("n") >= min_count) | (F.col("n_words") == 0)), "phrase-counts")


def _part(first: int, n: int) -> F.Column:
    """``n`` words from the given place on (from 1)."""
    return F.array_join(F.slice("words", first, n), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's best phrases of 2 to 4 words.

    A phrase that occurs a times, cut into parts that occur l and r times,
    scores floor(2000000 * a / (l + r)); its weakest cut counts, the earliest
    of equal ones. Phrases that mostly occur inside one longer phrase (at
    least 80% as often) are left out. Letters A-Z are lower-cased and
    punctuation ends a phrase. Returns lang, rank (from 1), phrase, a, l, r,
    n (words of the language) and score; equal scores rank by a, then by the
    phrase. An empty table gives no rows; repeated documents count as often as
    they occur.
    """
    counts = count_phrases(docs, min_count)
    words = F.split("phrase", " ").alias("words")
    phrases = counts.filter("n_words > 1").select("lang", "phrase", "n_words", words, F.col("n").alias("a"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("n_words")).alias("tail"))
    part = counts.filter("n_words > 0")
    heads = part.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = part.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # decimals hold the product exactly, and div gives its whole part
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")

    inner = phrases.filter("n_words > 2").withColumn("m", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("m") + 1)))
    inner = inner.groupBy("lang", _part(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {COVERED_PCT}")
    kept = best.join(inner, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | ~covered)

    # the best of a language are among the best of each of its parts, so no task sorts all its phrases
    best_first = [F.desc("score"), F.desc("a"), F.col("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))).orderBy(*best_first)
    kept = kept.withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*best_first)
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("n_words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all documents of a corpus folder, by language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
