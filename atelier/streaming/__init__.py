"""Structured Streaming jobs that keep snapshots current as requests arrive.

Each job reads the request log as a file stream with a declared schema and
applies every micro-batch with the operators of the batch job of the same name.
A micro-batch publishes one version tagged with its batch id, so a batch that is
delivered again is skipped, and the stream's checkpoint lets a restarted query
resume where it stopped.

Orders, stock and ratings publish only rows that changed. They remember the
last applied seq of each key, so a request counts as late only when a later one
for the same order, product or order line was applied before it. Late requests
go to the version's rejects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import orders as O
from atelier.operators import reviews as R
from atelier.plans.carts import refresh_carts_batch
from atelier.session import run_folder
from atelier.sources import schemas as S
from atelier.sources.snapshots import SnapshotStore, append_new_rows
from atelier.sources.tables import Shop, table_path, unique_requests


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files, read with the declared schema.

    A pattern that matches only ``source`` stands for a single file as well as for a folder.
    """
    reader = spark.readStream.schema(S.REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- progress per key


def _no_progress(spark: SparkSession, key: str, dtype: str) -> DataFrame:
    return spark.createDataFrame([], f"{key} {dtype}, seq long")


def split_late(events: DataFrame, progress: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Events after the last applied seq of their key, and the late ones."""
    applied = progress.withColumnRenamed("seq", "_applied")
    seen = events.join(applied, key, "left")
    is_late = F.coalesce(F.col("seq") <= F.col("_applied"), F.lit(False))
    return seen.filter(~is_late).select(*events.columns), seen.filter(is_late).select(*events.columns)


def next_progress(events: DataFrame, key: str) -> DataFrame:
    """The last applied seq of each key named by ``events``, as changed rows."""
    return events.groupBy(key).agg(F.max("seq").alias("seq")).withColumn("deleted", F.lit(False))


# ---------------------------------------------------------------- carts and wishlists


def _stream_carts(
    shop: Shop, source: str | None, work: str, files_per_batch: int | None
) -> SnapshotStore:
    """Apply cart and wishlist requests to both snapshots.

    New lines are numbered in seq order over all users, so here a request is
    late when any later one has been applied. Late ones go to a rejects folder
    of their batch, which a retry writes anew.
    """
    spark = shop.spark
    store = SnapshotStore(spark, f"{work}/snapshots")
    log_path = f"{work}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = store.latest()
        if any(m.get("batch_id") == batch_id for m in store.commits()):
            return
        requests = unique_requests(batch)
        if last:
            late = F.col("seq") <= last["last_seq"]
            requests.filter(late).write.mode("overwrite").parquet(f"{work}/rejects/batch={batch_id}")
            requests = requests.filter(~late)
        append_new_rows(spark, requests, log_path, "seq", S.REQUESTS)
        log = spark.read.schema(S.REQUESTS).parquet(log_path)
        refresh_carts_batch(shop, store, log, meta={"batch_id": batch_id})

    _run(request_stream(spark, source or table_path(shop.root, "shop_requests"), files_per_batch), handle, f"{work}/checkpoint")
    return store


def stream_changes(
    spark: SparkSession, root: str, source: str | None = None, work: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep member carts current from the request stream; returns the final cart."""
    shop = Shop(spark, root)
    store = _stream_carts(shop, source, work or run_folder(spark, "stream_changes"), files_per_batch)
    last = store.latest()
    return store.read(last["version"], "cart", S.CART) if last else shop.cart


def stream_favorites(
    spark: SparkSession, root: str, source: str | None = None, work: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep wishlists current from the request stream; returns the final pairs.

    Moves to the wishlist depend on the cart lines they name, so carts are kept along with them.
    """
    shop = Shop(spark, root)
    store = _stream_carts(shop, source, work or run_folder(spark, "stream_favorites"), files_per_batch)
    last = store.latest()
    return store.read(last["version"], "favorites", S.FAVORITES) if last else shop.favorites.distinct()
