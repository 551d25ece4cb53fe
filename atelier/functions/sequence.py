"""Gap-free numbering and as-of lookups without a global sort or a hot window.

A global ``row_number`` puts every row in one task, and a window partitioned
by a user or session puts a hot key's rows in one task. Both helpers here
split the ordering column into fixed-width buckets: rows are numbered or
scanned inside a (key, bucket) partition, and only one small row per bucket
crosses buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a seq bucket: at most this many requests share a window partition.
BUCKET_WIDTH = 1 << 18


def _bucket(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width)).cast("long")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "k",
    by: Sequence[str] = (),
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` within each ``by`` group, with no gaps.

    The first ordering column must be a long such as a seq; rows are bucketed
    on it, numbered inside each (group, bucket), and shifted by the running
    total of the bucket counts, a table with one row per (group, bucket).
    """
    by = list(by)
    first = order_by[0]
    b = df.withColumn("_nb", _bucket(F.col(first), width))
    counts = b.groupBy(*by, "_nb").agg(F.count(F.lit(1)).alias("_nc"))
    wo = Window.partitionBy(*by).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_no", F.coalesce(F.sum("_nc").over(wo), F.lit(0))).select(*by, "_nb", "_no")
    w = Window.partitionBy(*by, "_nb").orderBy(*[F.col(c) for c in order_by])
    return (
        b.join(offsets, [*by, "_nb"])
        .withColumn(name, (F.col("_no") + F.row_number().over(w)).cast("long"))
        .drop("_nb", "_no")
    )


def asof_previous(
    events: DataFrame,
    markers: DataFrame,
    by: Sequence[str],
    values: Sequence[str],
    name: str = "prev",
    seq: str = "seq",
    inclusive: bool = False,
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Attach to each event the latest marker of the same key before it.

    ``name`` is a struct of the marker's ``seq`` and ``values``, null when
    the key has no earlier marker. With ``inclusive`` a marker with the
    event's own seq counts as earlier. Markers are found inside the event's
    (key, bucket) by a window, or else carried from the last earlier bucket
    that has one; the carry table has one row per (key, bucket).
    """
    by = list(by)
    ev_cols = events.columns
    mk = markers.select(
        *by,
        F.col(seq).alias("_s"),
        F.struct(F.col(seq).alias("seq"), *[F.col(v) for v in values]).alias("_m"),
    )
    e_side, m_side = (1, 0) if inclusive else (0, 1)
    ev = events.select(
        *by, F.col(seq).alias("_s"), F.struct(*[F.col(c) for c in ev_cols]).alias("_e")
    )
    both = ev.withColumn("_m", F.lit(None).cast(mk.schema["_m"].dataType)).withColumn(
        "_side", F.lit(e_side)
    ).unionByName(
        mk.withColumn("_e", F.lit(None).cast(ev.schema["_e"].dataType)).withColumn(
            "_side", F.lit(m_side)
        )
    ).withColumn("_b", _bucket(F.col("_s"), width))

    w = (
        Window.partitionBy(*by, "_b")
        .orderBy("_s", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = both.withColumn("_in", F.last("_m", ignorenulls=True).over(w)).filter(
        F.col("_e").isNotNull()
    )

    last_in_bucket = (
        mk.withColumn("_b", _bucket(F.col("_s"), width))
        .groupBy(*by, "_b")
        .agg(F.max_by("_m", "_s").alias("_bm"))
        .withColumn("_side", F.lit(1))
    )
    event_buckets = (
        ev.select(*by, _bucket(F.col("_s"), width).alias("_b"))
        .distinct()
        .withColumn("_bm", F.lit(None).cast(last_in_bucket.schema["_bm"].dataType))
        .withColumn("_side", F.lit(0))
    )
    wc = Window.partitionBy(*by).orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        event_buckets.unionByName(last_in_bucket)
        .withColumn("_carry", F.last("_bm", ignorenulls=True).over(wc))
        .filter(F.col("_side") == 0)
        .select(*by, "_b", "_carry")
    )
    joined = inside.join(carry, [*by, "_b"], "left")
    return joined.select(
        *[F.col("_e")[c].alias(c) for c in ev_cols],
        F.coalesce(F.col("_in"), F.col("_carry")).alias(name),
    )


def asof_next(
    events: DataFrame,
    markers: DataFrame,
    by: Sequence[str],
    values: Sequence[str],
    name: str = "next",
    seq: str = "seq",
    inclusive: bool = False,
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Attach to each event the earliest marker of the same key after it."""
    flip = "_neg_seq"
    # Reverse the order and shift it into the non-negative range buckets expect.
    top = F.lit((1 << 62) - 1)
    ev = events.withColumn(flip, top - F.col(seq))
    mk = markers.withColumn("_orig_seq", F.col(seq)).withColumn(flip, top - F.col(seq))
    out = asof_previous(
        ev, mk, by, ["_orig_seq", *values], name=name, seq=flip, inclusive=inclusive, width=width
    )
    fields = [F.col(name)["_orig_seq"].alias("seq"), *[F.col(name)[v].alias(v) for v in values]]
    return out.withColumn(name, F.when(F.col(name).isNotNull(), F.struct(*fields))).drop(flip)
