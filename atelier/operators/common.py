"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate to every row.

    ``one_row`` is a global aggregate, so it has exactly one row and the join
    is a broadcast of that row, never a product of two tables.
    """
    return df.crossJoin(F.broadcast(one_row))


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key, aggregated partially before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def zero_if_null(c: str, dtype: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


def paginate(df: DataFrame, order_by: Sequence[Column], page: int, size: int = 10) -> DataFrame:
    """One page of ``df`` in ``order_by`` order, numbered from 1, with the page count.

    The sort is a top-k of ``page * size`` rows (``TakeOrderedAndProject``), so
    only that many rows per partition are kept; the page count comes from a
    global count.
    """
    offset = (page - 1) * size
    pages = df.agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("bigint").alias("pages"))
    ranked = df.orderBy(*order_by).limit(offset + size)
    w = Window.orderBy(*order_by)
    page_rows = ranked.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") > offset)
    page_rows = page_rows.withColumn("serial", (F.col("_pos") - F.lit(offset)).cast("int")).drop("_pos")
    return with_scalars(page_rows, pages)


def dedupe_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where a null key matches a null key; the keys appear once, from the left."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
