"""Words and word shingles of whole texts, as SQL expressions and as numpy hashes.

A word is a run of characters other than space and the controls from tab to
carriage return. Those separators are single bytes in UTF-8, so the numpy
side works on the bytes of an Arrow column without decoding them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

# Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 20

_ROWS = np.arange(256)
_SPACE = (_ROWS == 0x20) | ((_ROWS >= 0x09) & (_ROWS <= 0x0D))
_LOWER = np.where((_ROWS >= 65) & (_ROWS <= 90), _ROWS + 32, _ROWS).astype(np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_list(text: Column) -> Column:
    """The words of a text as an array; null and blank texts give an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(word_list(text)).cast("long")


def save(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table once into the cluster's shared folder and read it back."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = np.uint64(0x5851F42D4C957F2D)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1, _BASE), _powers(1, _BASE)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n bytes."""
    global _POWERS
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = _powers(size, _BASE), _powers(size, inverse)
        if n > 4 * PIECE_BYTES:
            return tables
        _POWERS = tables
    return _POWERS


def _hash_piece(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in a run of bytes that ends between words."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * powers[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts


def hash_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each row's words begin and end.

    Row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``; a null or blank text owns none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    hashes, starts = [], []
    row, at = 0, int(offsets[0])
    while at < offsets[-1]:
        # whole rows while they fit; a longer text is cut after a separator
        nxt = max(row, int(np.searchsorted(offsets, at + PIECE_BYTES, "right")) - 1)
        if offsets[nxt] > at:
            end = int(offsets[nxt])
        else:
            nxt = int(np.searchsorted(offsets, at, "right"))
            end, limit = at + PIECE_BYTES, int(offsets[nxt])
            while end < limit and not _SPACE[data[end]]:
                gap = np.flatnonzero(_SPACE[data[end : min(limit, end + 4096)]])
                end = end + int(gap[0]) if len(gap) else min(limit, end + 4096)
            end = min(end, limit)
        raw = data[at:end]
        h, s = _hash_rows(_LOWER[raw] if lower else raw, offsets, at, end)
        hashes.append(h)
        starts.append(s)
        row, at = nxt, end
    words = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(words, offsets, "left")


def _hash_rows(raw: np.ndarray, offsets: np.ndarray, at: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash a piece; a separator is set between rows so that no word spans two."""
    cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
    if len(cuts):
        raw = np.insert(raw, cuts, 0x20)
    h, s = _hash_piece(raw)
    if len(cuts):
        s = s - np.searchsorted(cuts + np.arange(len(cuts)), s, "left")
    return h, s + at


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows and each row's bounds among them.

    A row with fewer words has its whole sequence as one window; a row
    without words has none.
    """
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    sizes = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    if len(words) >= n:
        size = len(words) - n + 1
        total = words[:size] * factors[0]
        for k in range(1, n):
            total = total + words[k : k + size] * factors[k]
        keep = np.repeat(counts >= n, np.maximum(counts, 0))[:size]
        # the last n - 1 words of a row start no window of their own
        left = np.repeat(bounds[1:], counts)[:size] - np.arange(size)
        full = total[keep & (left >= n)]
    else:
        full = np.zeros(0, np.uint64)
    if not len(short):
        return mix(full), out_bounds
    out = np.zeros(out_bounds[-1], np.uint64)
    is_short = np.zeros(len(out), bool)
    is_short[out_bounds[short]] = True
    out[~is_short] = full
    for row in short:
        seq = words[bounds[row] : bounds[row + 1]]
        salt = _ODD * np.array([len(seq)], np.uint64)
        out[out_bounds[row]] = ((seq * factors[: len(seq)]).sum(keepdims=True) + salt)[0]
    return mix(out), out_bounds
