"""Versioned snapshots: several tables published together, readers see only committed versions.

A version writes each table under ``<root>/v=<n>/<table>`` and then a commit
record under ``<root>/_commits/v=<n>``. A version without a commit record is
ignored and overwritten by a retry, so a job that dies mid-write leaves
nothing half visible. Everything goes through Spark's writers, so the root
may be any file system the cluster shares.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

WRITES_AT_A_TIME = 4


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> list[dict]:
        """Committed versions with their metadata, oldest first."""
        try:
            rows = self.spark.read.text(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return []
        out = [json.loads(r.value) for r in rows if r.value.strip()]
        return sorted(out, key=lambda m: m["version"])

    def latest(self) -> dict | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def has(self, version: int) -> bool:
        return any(m["version"] == version for m in self.commits())

    def path(self, version: int, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def read(self, version: int, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(version, table))

    def publish(self, version: int, tables: dict[str, DataFrame], meta: dict) -> None:
        """Write every table of a version, then its commit record.

        Some tables are written at a time, as small ones leave most cores idle.
        """

        def write(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(self.path(version, name))

        with ThreadPoolExecutor(WRITES_AT_A_TIME) as pool:
            list(pool.map(inheritable_thread_target(self.spark)(write), tables))
        record = json.dumps({"version": version, **meta}, sort_keys=True)
        (
            self.spark.createDataFrame([(record,)], "value string")
            .coalesce(1)
            .write.mode("overwrite")
            .text(f"{self.root}/_commits/v={version}")
        )


def append_new_rows(spark: SparkSession, df: DataFrame, path: str, key: str, schema: StructType) -> None:
    """Append the rows of ``df`` whose key is not stored at ``path`` yet."""
    try:
        stored = spark.read.schema(schema).parquet(path).select(key)
        df = df.join(stored, key, "left_anti")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
    df.write.mode("append").parquet(path)


def first_row(df: DataFrame) -> dict:
    """The single row of a global aggregate as a dict."""
    return df.limit(1).collect()[0].asDict()
