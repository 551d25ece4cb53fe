"""Packing under several limits at once, by the dot-product heuristic.

A training sequence has room for so many tokens, so many segments and so many
tokens that bear loss. Sequences are filled one at a time. Of all examples that
still fit, the next is the one whose demands, weighted by the room left, add up
to most, so it uses what there is plenty of. Plain texts may also be cut, which
fills every sequence.

Each task packs the examples it reads, some thousands at a time, into sequences
of its own. Nothing is shuffled, and a task that runs again gives the same rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from atelier.llm.tokens import encoder

END_OF_DOCUMENT = 0
TOGETHER = 4096
# Sequence ids of a task begin at its number times this.
TASK_SEQUENCES = 1 << 36

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Placed(NamedTuple):
    """Part of an example in a sequence; only texts that may be cut have parts."""

    example: int
    start: int
    tokens: int
    sequence: int
    offset: int


def fill_sequences(demands: np.ndarray, limits: Limits, divisible: bool = False) -> list[Placed]:
    """Place examples, given as rows of (tokens, segments, loss tokens).

    Divisible examples have one segment in each part and bear loss on every
    token. They are cut where nothing else fills a sequence, and a sequence
    that cannot be filled ends at a power of two. Other examples that exceed a
    limit by themselves are left out.
    """
    size = np.array(limits, float)
    left = demands.astype(np.int64)
    start = np.zeros(len(left), np.int64)
    waiting = np.ones(len(left), bool) if divisible else (left <= limits).all(axis=1)
    placed, sequence = [], 0
    while waiting.any():
        room, parts = np.array(limits), []
        while True:
            score = left @ (room / size**2)
            # limit by limit, which is much faster than comparing rows of three
            fits = np.logical_and.reduce([waiting, *(need <= most for need, most in zip(left.T, room, strict=True))])
            whole = fits.any()
            space = min(room[0], room[2])
            if not whole and not (divisible and waiting.any() and space and room[1]):
                break
            best = int(np.argmax(np.where(fits if whole else waiting, score, -1)))
            taken = left[best].copy() if whole else np.array([space, 1, space])
            parts.append([best, int(start[best]), int(taken[0])])
            room -= taken
            if whole:
                waiting[best] = False
            else:
                left[best] -= [space, 0, space]
                start[best] += space
        used = sum(p[2] for p in parts)
        if divisible and used < limits.tokens:
            # give back what exceeds the last power of two
            excess = used - (1 << used.bit_length() - 1)
            while excess:
                example, _, tokens = parts[-1]
                back = min(excess, tokens)
                start[example] = parts[-1][1] + tokens - back
                left[example] = [back + (left[example][0] if waiting[example] else 0), 1, 0]
                left[example][2] = left[example][0]
                waiting[example] = True
                parts[-1][2] -= back
                excess -= back
                if not parts[-1][2]:
                    parts.pop()
        offset = 0
        for example, first, tokens in parts:
            placed.append(Placed(example, first, tokens, sequence, offset))
            offset += tokens
        sequence += 1
    return placed


def _sequence_numbers() -> Callable[[int], int]:
    """Hands out blocks of sequence ids that no other task uses."""
    following = [TaskContext.get().partitionId() * TASK_SEQUENCES]

    def take(n: int) -> int:
        following[0] += n
        return following[0] - n

    return take


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to examples that stay whole.

    Reads ``tokens``, ``segments`` and ``loss_tokens``; a null counts as 0. An
    example that exceeds a limit by itself fits in no sequence and keeps a null
    id and offset. Other columns pass through; older columns with the new names
    are replaced. Repeated rows are packed as often as they occur.
    """
    kept = examples.drop("sequence_id", "offset")
    schema = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take = _sequence_numbers()
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                demands = np.column_stack([batch.column(c).fill_null(0).to_numpy().astype(np.int64) for c in Limits._fields])
                placed = fill_sequences(demands, limits)
                first = take(1 + max((p.sequence for p in placed), default=-1))
                sequences, offsets = [None] * batch.num_rows, [None] * batch.num_rows
                for p in placed:
                    sequences[p.example], offsets[p.example] = first + p.sequence, p.offset
                columns = [*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
                yield pa.record_batch(columns, [*batch.schema.names, "sequence_id", "offset"])

    return kept.mapInArrow(run, schema)


def _pack_texts(limits: Limits, vocabulary: str | None):
    """A mapInArrow function from (doc_id, text) to placed pieces."""
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    names = [c.split()[0] for c in _PIECE.split(", ")]
    full = min(limits.tokens, limits.loss_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, take = encoder(vocabulary).ids, _sequence_numbers()
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                rows, rests = [], []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    ids = encode(text.as_py()) + end
                    total = len(ids) // 4
                    # full sequences first; what remains shares its sequence
                    rest = total - total % full
                    for start in range(0, rest, full):
                        rows.append((doc_id, start, full, zlib.crc32(ids[4 * start : 4 * (start + full)]), total, take(1), 0))
                    if rest < total:
                        rests.append((doc_id, rest, total, ids[4 * rest :]))
                lengths = np.array([len(ids) // 4 for *_, ids in rests], np.int64)
                placed = fill_sequences(np.column_stack([lengths, np.ones_like(lengths), lengths]), limits, divisible=True)
                first = take(1 + max((p.sequence for p in placed), default=-1))
                for p in placed:
                    doc_id, rest, total, ids = rests[p.example]
                    crc = zlib.crc32(ids[4 * p.start : 4 * (p.start + p.tokens)])
                    rows.append((doc_id, rest + p.start, p.tokens, crc, total, first + p.sequence, p.offset))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return run


def pack_texts(docs: DataFrame, limits: Limits = Limits(), vocabulary: str | None = None) -> DataFrame:
    """Tokenize all documents and fill sequences with them, cutting texts where it saves padding.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset. A document ends with
    ``END_OF_DOCUMENT``, which is all that a null or empty text has. Every
    sequence is full or as long as a power of two. Repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    return docs.select("doc_id", F.col("text")).mapInArrow(_pack_texts(limits, vocabulary), _PIECE)


def packed_texts(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document of a corpus folder."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))
