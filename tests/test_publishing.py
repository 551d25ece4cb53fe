"""Snapshot publishing, restarts and streams."""

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from atelier import streaming
from atelier.plans import carts as cart_jobs
from atelier.plans import tables as table_jobs
from atelier.sources import schemas as S
from atelier.sources.tables import Shop

from tests.test_replays import rows


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return Shop(spark, sf001)


@pytest.fixture(scope="module")
def split_log(spark, shop, tmp_path_factory):
    """The request log written as three files by seq range, one per micro-batch."""
    folder = tmp_path_factory.mktemp("log")
    staging = tmp_path_factory.mktemp("staging")
    seqs = [r.seq for r in shop.raw_requests.select("seq").distinct().orderBy("seq").collect()]
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for i, (lo, hi) in enumerate(bounds):
        part = shop.raw_requests
        if lo is not None:
            part = part.filter(F.col("seq") > lo)
        if hi is not None:
            part = part.filter(F.col("seq") <= hi)
        # Each part is one Parquet file, so the stream sees three files.
        part.coalesce(1).write.parquet(str(staging / f"part{i}"))
        for f in glob.glob(str(staging / f"part{i}" / "*.parquet")):
            shutil.copy(f, str(folder / f"requests-{i}.parquet"))
    return str(folder)


def test_archive_rerun_adds_nothing(spark, shop, tmp_path):
    path = str(tmp_path / "archive")
    first = table_jobs.archive_requests(spark, shop.root, path).count()
    again = table_jobs.archive_requests(spark, shop.root, path).count()
    assert first == again == shop.raw_requests.select("seq").distinct().count()


def test_stream_favorites_equals_batch(spark, shop, split_log, tmp_path):
    got = streaming.stream_favorites(spark, shop.root, source=split_log, work=str(tmp_path / "f"), files_per_batch=1)
    assert rows(got, ["user_id", "product_id"]) == rows(cart_jobs.refresh_favorites(spark, shop.root), ["user_id", "product_id"])


def test_a_request_is_late_only_for_its_own_key(spark):
    progress = spark.createDataFrame([("a", 10)], "order_id string, seq long")
    events = spark.createDataFrame([("a", 9), ("a", 10), ("a", 11), ("b", 2), (None, 1)], "order_id string, seq long")
    fresh, late = streaming.split_late(events, progress, "order_id")
    assert {tuple(r) for r in fresh.collect()} == {("a", 11), ("b", 2), (None, 1)}
    assert {tuple(r) for r in late.collect()} == {("a", 9), ("a", 10)}


def test_scan_reports_every_table(spark, shop):
    got = {r.table_name: r for r in table_jobs.scan_tables(spark, shop.root).collect()}
    assert set(got) == set(S.SHOP_TABLES)
    assert got["shop_products"].rows == shop.products.count()
    assert got["shop_requests"].repeated_rows == shop.raw_requests.count() - shop.raw_requests.distinct().count()
