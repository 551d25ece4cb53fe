"""Related products of large categories, on products made up for the test."""

from pyspark.sql import functions as F

from atelier.operators import catalog


def test_a_large_category_is_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(catalog, "BLOCK_PRODUCTS", 16)
    rows = [(i, 1 if i < 600 else i % 7, i % 5 == 0) for i in range(700)] + [(700, None, True), (701, None, False), (3, 1, None), (5, 1, True)]
    products = spark.createDataFrame(rows, "id long, category_id long, best_seller boolean")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        got = catalog.related_products(products).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(threshold, before)
    want = [(a, b) for a, c, best in rows if best and c is not None for b, d, _ in rows if c == d and a != b]
    assert sorted((r.anchor_id, r.product_id) for r in got) == sorted(want)
    tasks = [r.task for r in got]
    assert max(map(tasks.count, set(tasks))) < len(tasks) / 3


def test_no_best_sellers(spark):
    products = spark.createDataFrame([(1, 1, False), (2, 1, None)], "id long, category_id long, best_seller boolean")
    assert catalog.related_products(products).collect() == []
