"""Exact Jaccard join of documents on their word shingles, by grouped prefixes.

Two documents link when their sets of 5-word shingles have a Jaccard
similarity of at least 0.75. If they do, they share a shingle among the first
quarter of each set (its prefix), in any order common to all sets. Rare
shingles come first here. Most texts have only shingles of their own there and
leave the join at once.

1. Documents with equal sets become one set.
2. About three eighths of each set, its head, are gathered by ranges of their
   hash. Similar sets share at least a quarter of their heads, so a set with
   fewer shingles there that any other set has leaves the join.
3. All shingles of the remaining sets are counted in the same way. Those of one
   set only are dropped; the rest go back to their sets, which choose their prefixes.
   Shingles found in a large part of a bounded sample are ordered last and
   are not gathered by range. Such an order never changes the result.
4. Sets of equal size and prefix form a group. Groups are compared with a few
   hubs first, then all sets that share a prefix shingle but no component yet
   are compared, where enough shingles follow the shared one. Pairs inside a
   component are not made, as they cannot change it.
5. All comparisons are exact set intersections.

The shingles are 48-bit hashes within a pair of sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import connected_components
from atelier.llm.words import hash_words, mix, save, shingle_hashes

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
# Shingles held by this share of a sample of so many sets are ordered last.
SAMPLE_SETS, COMMON_SHARE = 2000, 0.01
RANGE_SHINGLES = 1_000_000
# Bits of the table that names the sets left after their heads are compared; a power of two.
# A set that falls on another one's bit stays too, which only costs time.
CHOSEN_SLOTS = 1 << 25
# Texts are turned into sets in slices of about so many bytes.
SLICE_BYTES = 2 << 20
# Groups are first compared with one hub for each of the so many smallest hashes among their shared shingles.
HUBS = 8
# Hubs go on joining components while a turn links more than this share of the sets; all pairs still open follow.
MERGED_SHARE = 0.01
# Slots of the parity tables that bound how much two sets have in common; a power of two.
PARITY_SLOTS = 1024

_TOKEN = np.uint64((1 << 48) - 1)
_EVERYWHERE = np.uint32(0xFFFFFFFF)


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in one array, the set sizes, and a 64-bit name of each set."""
    words, bounds = hash_words(batch.column("text"))
    hashes, bounds = shingle_hashes(words, bounds, SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b] & _TOKEN) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    names = mix((total[ends] - total[ends - sizes]) + sizes.astype(np.uint64))
    return flat, sizes, names.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of bounded text; only a longer text makes one longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, stop - at)
            at = stop
    # worker processes stay for later work and would hold on to the buffers of the texts
    pa.default_memory_pool().release_unused()


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        _, sizes, names = _sets(batch)
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array(names)], ["doc_id", "n_shingles", "set_id"])


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        flat, _, _ = _sets(batch)
        yield pa.record_batch([pa.array(flat.view(np.int64))], ["shingle"])


# Columns of numbers travel as bytes: one row per range instead of one per shingle.
_PACKED = "part int, common boolean, sets binary, sizes binary, runs binary, shingles binary, held binary"


def _six(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _pack(part: np.ndarray, common: bool, names: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, held: np.ndarray | None) -> Iterator[dict]:
    """Rows of ``_PACKED``, one for each part; runs of one set are stored once."""
    order = np.argsort(part, kind="stable")
    part, names, sizes, shingles = part[order], names[order], sizes[order], shingles[order]
    held = held[order] if held is not None else None
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a == b:
            continue
        starts = np.concatenate([[0], np.flatnonzero(np.diff(names[a:b])) + 1])
        yield {
            "part": int(part[a]),
            "common": common,
            "sets": names[a:b][starts].tobytes(),
            "sizes": sizes[a:b][starts].astype(np.uint32).tobytes(),
            "runs": np.diff(np.append(starts, b - a)).astype(np.uint32).tobytes(),
            "shingles": _six(shingles[a:b]),
            "held": held[a:b].astype(np.uint32).tobytes() if held is not None else b"",
        }


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    runs = column("runs", np.uint32)
    shingles = _from_six(b"".join(table["shingles"].to_pylist()))
    return np.repeat(column("sets", np.int64), runs), np.repeat(column("sizes", np.uint32), runs), shingles, column("held", np.uint32)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 5]
    names = [c.split()[0] for c in _PACKED.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds, strict=True))))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(16)) & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)


def _least_overlap(sizes: np.ndarray) -> np.ndarray:
    """The fewest shingles that a set has in common with a similar one, which is also the latter's least size."""
    return -(-SIMILARITY * sizes // 100)


def _least_in_heads(sizes: np.ndarray) -> np.ndarray:
    """How many shingles the heads of two similar sets share, by the size of the smaller one."""
    return 1 + sizes // 8


def _in_head(sizes: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Which shingles of sorted sets lie in their heads, where common shingles come last.

    Of a set of n shingles at most n - _least_overlap(n) are missing in a similar
    one, so a head with that many and k more holds the first k of those in common.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    rare = np.concatenate([np.zeros(1, np.int64), np.cumsum(~often)])
    before = rare[:-1] - np.repeat(rare[starts], sizes)
    place = np.arange(len(often)) - np.repeat(starts, sizes)
    place = np.where(often, np.repeat(rare[ends] - rare[starts], sizes) + place - before, before)
    return place < np.repeat(sizes - _least_overlap(sizes) + _least_in_heads(sizes), sizes)


def _deal_shingles(common: np.ndarray, parts: int, chosen: np.ndarray | None = None):
    """Shingles of each distinct set, packed by range of the hash; common ones by their set.

    With a table of chosen sets, all shingles of these; without one, the heads of all sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            flat, sizes, names = _sets(batch)
            first = np.zeros(len(names), bool)
            first[np.unique(names, return_index=True)[1]] = True
            if chosen is not None:
                slots = names & (CHOSEN_SLOTS - 1)
                first &= (chosen[slots >> 6] >> (slots & 63) & 1).astype(bool)
            keep = np.repeat(first, sizes)
            flat, owner, size = flat[keep], np.repeat(names, sizes)[keep], np.repeat(sizes, sizes)[keep]
            often = np.isin(flat, common) if len(common) else np.zeros(len(flat), bool)
            if chosen is None:
                head = _in_head(sizes[first], often)
                flat, owner, size, often = flat[head], owner[head], size[head], often[head]
            rows = list(_pack(_part(flat[~often], parts), False, owner[~often], size[~often], flat[~often], None))
            rows += _pack(_part(mix(owner[often].view(np.uint64)), parts), True, owner[often], size[often], flat[often], None)
            if rows:
                yield _batch(rows)

    return run


def _count_range(parts: int):
    """Keep the shingles of a range that several sets hold, with their number, packed by set."""

    def run(table: pa.Table) -> pa.Table:
        often = table["common"]
        names, sizes, shingles, _ = _unpack(table.filter(pc.invert(often)))
        order = np.argsort(shingles)
        near = np.diff(shingles[order]) == 0
        order = order[np.append(near, False) | np.append(False, near)] if len(order) else order
        order = order[np.lexsort((names[order], shingles[order]))]
        names, sizes, shingles = names[order], sizes[order], shingles[order]
        # the same set may come from several batches
        new = np.ones(len(names), bool)
        new[1:] = (np.diff(shingles) != 0) | (np.diff(names) != 0)
        names, sizes, shingles = names[new], sizes[new], shingles[new]
        _, where, count = np.unique(shingles, return_inverse=True, return_counts=True)
        held = count[where] if len(where) else np.zeros(0, np.int64)
        several = held > 1
        arrays = [x[several] for x in (names, sizes, shingles, held)]
        c_names, c_sizes, c_shingles, _ = _unpack(table.filter(often))
        arrays = [
            np.concatenate([x, y])
            for x, y in zip(arrays, (c_names, c_sizes, c_shingles, np.full(len(c_names), _EVERYWHERE)), strict=True)
        ]
        order = np.argsort(arrays[0], kind="stable")
        names, sizes, shingles, held = (x[order] for x in arrays)
        return pa.Table.from_batches([_batch(list(_pack(_part(mix(names.view(np.uint64)), parts), False, names, sizes, shingles, held)))])

    return run


def _choose_sets(table: pa.Table) -> pa.Table:
    """Sets whose heads hold as many shingles of other sets as those of similar ones must."""
    names, sizes, shingles, _ = _unpack(table)
    order = np.lexsort((shingles, names))
    names, sizes, shingles = names[order], sizes[order].astype(np.int64), shingles[order]
    new = np.ones(len(names), bool)
    new[1:] = (np.diff(shingles) != 0) | (np.diff(names) != 0)
    names, at, shared = np.unique(names[new], return_index=True, return_counts=True)
    sizes = sizes[new][at]
    enough = shared >= _least_in_heads(_least_overlap(sizes))
    return pa.table({"set_id": names[enough], "size": sizes[enough]})


def _chosen_table(sets: DataFrame) -> np.ndarray:
    """A table of fixed size with one bit set for each of the sets."""
    slot = F.col("set_id").bitwiseAND(F.lit(CHOSEN_SLOTS - 1))
    slots = sets.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    words = slots.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas()
    table = np.zeros(CHOSEN_SLOTS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


_CANDIDATE = "set_id long, size long, prefix array<long>, shared array<long>, bits array<long>"


def _parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit for each slot of a small table: whether an odd number of shingles falls there."""
    odd = np.bincount((shingles & (PARITY_SLOTS - 1)).astype(np.int64), minlength=PARITY_SLOTS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _choose_prefixes(table: pa.Table) -> pa.Table:
    """Sets whose prefix holds a shingle of another set, with that part of it and all shared shingles."""
    names, sizes, shingles, held = _unpack(table)
    order = np.lexsort((shingles, held, names))
    names, sizes, shingles = names[order], sizes[order].astype(np.int64), shingles[order].view(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(names)) + 1, [len(names)]]) if len(names) else [0]
    out = {"set_id": [], "size": [], "prefix": [], "shared": [], "bits": []}
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        shared = np.unique(shingles[a:b])
        size = int(sizes[a])
        prefix = size - math.ceil(SIMILARITY * size / 100) + 1
        # shingles of this set alone stand before all shared ones
        left = prefix - (size - len(shared))
        if left > 0:
            kept = shingles[a:b]
            if len(shared) < b - a:
                kept = kept[np.sort(np.unique(kept, return_index=True)[1])]
            for name, value in zip(out, (int(names[a]), size, kept[:left], shared, _parity_bits(shared)), strict=True):
                out[name].append(value)
    kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]
    return pa.table([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))


def common_shingles(docs: DataFrame, sets: DataFrame) -> np.ndarray:
    """Shingles in at least a hundredth of a fixed-size sample of sets; at most a hundred mean sets of them."""
    picked = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sample = picked.orderBy(F.xxhash64("set_id"), "set_id").limit(SAMPLE_SETS).select("doc_id").distinct()
    texts = docs.join(F.broadcast(sample), "doc_id", "left_semi")
    counts = texts.mapInArrow(_explode_shingles, "shingle long").groupBy("shingle").count()
    rows = counts.filter(F.col("count") >= SAMPLE_SETS * COMMON_SHARE).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def candidate_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that may link to another one: ``set_id``, ``size``, ``prefix``, ``shared`` and the parity ``bits`` of the latter."""
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts, common = total // RANGE_SHINGLES + 1, common_shingles(docs, sets)
    heads = docs.mapInArrow(_deal_shingles(common, parts), _PACKED).groupBy("part").applyInArrow(_count_range(parts), _PACKED)
    similar = save(docs.sparkSession, heads.groupBy("part").applyInArrow(_choose_sets, "set_id long, size long"), "shingle-heads")
    chosen = _chosen_table(similar)
    # the sets chosen, and the share of all others that falls on their bits
    left = similar.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] + total * int(np.bitwise_count(chosen).sum()) // CHOSEN_SLOTS
    parts = left // RANGE_SHINGLES + 1
    dealt = docs.mapInArrow(_deal_shingles(common, parts, chosen), _PACKED)
    counted = dealt.groupBy("part").applyInArrow(_count_range(parts), _PACKED)
    return counted.groupBy("part").applyInArrow(_choose_prefixes, _CANDIDATE)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold."""
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("shared").alias(f"shared_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    met = both.withColumn("met", F.size(F.array_intersect("shared_a", "shared_b")))
    return met.filter(100 * F.col("met") >= SIMILARITY * (F.col("size_a") + F.col("size_b") - F.col("met"))).select("a", "b")


def _near_in_size(a: str, b: str):
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _hub_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the first of its group, and each group with a few hubs.

    Similar sets mostly have the same smallest hashes, so a large group of near
    copies meets in few hubs and becomes one component in one step.
    """
    least = F.slice("shared", 1, HUBS).alias("least")
    grouped = sets.select("set_id", "size", least, F.xxhash64("size", "prefix").alias("same"))
    groups = grouped.groupBy("same").agg(F.min("set_id").alias("first"), F.first("size").alias("size"), F.min("least").alias("least"))
    inside = grouped.join(groups.select("same", "first"), "same").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    # sizes that can link lie in the same band or in neighbouring ones
    band = F.floor(F.log("size") / math.log(100 / SIMILARITY)).cast("int")
    places = groups.select("first", "size", band.alias("band"), F.explode("least").alias("shingle"))
    hubs = places.groupBy("shingle", "band").agg(F.min(F.struct(F.xxhash64("first").alias("rank"), "first", "size")).alias("hub"))
    near = places.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1))).join(hubs, ["shingle", "band"])
    across = near.filter(_near_in_size("size", "hub.size")).select(F.col("first").alias("a"), F.col("hub.first").alias("b"))
    return inside.union(across).filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _can_link(left: Column, sizes: Column) -> Column:
    """Whether two sets that have at most ``left`` shingles in common may reach the threshold."""
    return (100 + SIMILARITY) * left >= SIMILARITY * sizes


def _open_places(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Prefix shingles that lie in several components, with the sets that hold them.

    ``left`` counts the shingles of a set from that place on. Two sets have no
    more than that in common if this is the first shingle that they share. A
    set whose place leaves too few for a partner of its own size only meets
    smaller ones, so it is not ``early``, and a shingle without early places is closed.
    """
    named = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    component = F.coalesce("component", "set_id").alias("component")
    places = named.select("set_id", "size", component, "bits", F.size("shared").alias("n"), F.posexplode("prefix").alias("k", "shingle"))
    places = places.withColumn("left", F.col("n") - F.col("k")).withColumn("early", _can_link(F.col("left"), 2 * F.col("size"))).drop("k")
    ends = places.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("early").alias("early"))
    return places.join(ends.filter("early and low <> high").select("shingle"), "shingle")


def _open_hub_pairs(places: DataFrame, turn: int) -> DataFrame:
    """Each set with one early set of another component for each of its open shingles; other ones every turn."""
    rank = F.xxhash64("set_id", "shingle", F.lit(turn))
    hub = F.min(F.struct(rank.alias("rank"), "set_id", "size", "component", "left")).alias("hub")
    near = places.join(places.filter("early").groupBy("shingle").agg(hub), "shingle").filter("component <> hub.component")
    near = near.filter(_can_link(F.least("left", "hub.left"), F.col("size") + F.col("hub.size")))
    pairs = near.select("set_id", F.col("hub.set_id").alias("other"))
    return pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def _most_in_common() -> Column:
    """An upper bound of the shingles that two sets share.

    Each slot whose parity differs stands for at least one shingle that only one of them has.
    """
    differ = F.zip_with("bits_a", "bits_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.floor((F.col("n_a") + F.col("n_b") - F.aggregate(differ, F.lit(0), lambda total, n: total + n)) / 2)


def _open_pairs(places: DataFrame) -> DataFrame:
    """Pairs that share a shingle but no component and may reach the threshold.

    They consist of an early place and one in a set as large or larger. A group
    of sets that nearly link makes few pairs, as the parity tables rule out most.
    """
    columns = ("set_id", "size", "component", "left", "n", "bits")
    side = lambda rows, x: rows.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in columns])
    ordered = F.struct("size_a", "set_id_a") < F.struct("size_b", "set_id_b")
    sizes = F.col("size_a") + F.col("size_b")
    near = _can_link(F.least("left_a", "left_b"), sizes) & _can_link(_most_in_common(), sizes)
    pairs = side(places.filter("early"), "a").join(side(places, "b"), "shingle").filter((F.col("component_a") != F.col("component_b")) & ordered & near)
    return pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def similar_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Size of each document's shingle set and its component of linked documents.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. A null or blank text
    has no shingles and links with nothing; a text of fewer than five words is
    one shingle. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col(text).alias("text"))
    named = save(spark, docs.mapInArrow(_name_sets, "doc_id long, n_shingles long, set_id long"), "shingle-sets")
    sets = save(spark, candidate_sets(docs, named), "shingle-prefixes")
    links = save(spark, _linked(_hub_pairs(sets), sets), "hub-links")
    components = connected_components(links)
    total, found, turn = sets.count(), math.inf, 0
    while found > MERGED_SHARE * total:
        places = save(spark, _open_places(sets, components), "open-shingles")
        more = save(spark, _linked(_open_hub_pairs(places, turn), sets), "open-links")
        components = connected_components(more.union(components.select("node", "component")))
        found, turn = more.count(), turn + 1
    more = _linked(_open_pairs(save(spark, _open_places(sets, components), "open-shingles")), sets)
    components = connected_components(more.union(components.select("node", "component")))
    full = named.filter("n_shingles > 0").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    full = full.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = full.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = named.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(least, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents of a corpus folder."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
