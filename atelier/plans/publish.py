"""Where jobs publish their snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.session import run_folder
from atelier.sources.snapshots import SnapshotStore


def new_store(spark: SparkSession, job: str, root: str | None = None) -> SnapshotStore:
    """The snapshot store of a job: ``root`` when given, else a new run folder."""
    return SnapshotStore(spark, root or run_folder(spark, job))


def publish_one(spark: SparkSession, job: str, table: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Publish one table as the next version of a job's store and read it back."""
    store = new_store(spark, job, root)
    last = store.latest()
    version = (last["version"] + 1) if last else 1
    store.publish(version, {table: df}, {})
    return store.read(version, table, df.schema)
