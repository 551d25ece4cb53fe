"""Table health scans and the request-log archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from atelier.sources import schemas as S
from atelier.sources.snapshots import nothing_stored
from atelier.sources.tables import check_schema, read_table, unique_requests


def table_health(name: str, df: DataFrame) -> DataFrame:
    """Row count, null keys, rows sharing a key and extra copies of whole rows for one table.

    The key is the first column. Each figure is an aggregate, so the scan
    shuffles only partial counts per key and per distinct row.
    """
    key = df.columns[0]
    base = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"))
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated_keys"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return (
        base.crossJoin(repeated)
        .crossJoin(distinct)
        .select(
            F.lit(name).alias("table_name"), "rows", "null_keys",
            F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        )
    )


def scan_tables(spark: SparkSession, root: str, names=None) -> DataFrame:
    """Check every shop table against its declared schema, read it and report its health."""
    names = list(names or S.SHOP_TABLES)
    for name in names:
        check_schema(spark, root, name)
    parts = [table_health(n, read_table(spark, root, n)) for n in names]
    return reduce(DataFrame.unionByName, parts)


ARCHIVE_COLUMNS = ["seq", "ts", "day", "channel", "op", "user_id", "product_id", "order_id", "payload"]


def archive_requests(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """Append new requests to a day-partitioned archive and read it back.

    Repeated deliveries collapse to one row, and seqs already archived are
    skipped, so running the job again on the same log adds nothing.
    """
    fresh = unique_requests(requests).withColumn("day", F.to_date("ts"))
    try:
        archived = spark.read.schema(_archive_schema(requests)).parquet(path).select("seq")
        fresh = fresh.join(archived, "seq", "left_anti")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
    # Range partitioning on (day, seq) keeps each day's rows in few tasks, so
    # the archive gets few files per day even when one day is very busy.
    fresh.repartitionByRange("day", "seq").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(_archive_schema(requests)).parquet(path).select(*ARCHIVE_COLUMNS)


def _archive_schema(requests: DataFrame):
    from pyspark.sql import types as T

    fields = list(requests.schema.fields) + [T.StructField("day", T.DateType(), True)]
    return T.StructType(fields)
