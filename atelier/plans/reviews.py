"""Review jobs over a shop folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.operators import reviews as R
from atelier.plans.publish import new_store, publish_one
from atelier.session import checkpoint_root
from atelier.sources.tables import Shop


def approved_reviews(spark: SparkSession, root: str) -> DataFrame:
    return R.approved_reviews(Shop(spark, root).order_items)


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return R.review_queue(shop.order_items, shop.products)


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return R.review_summary(shop.products, shop.order_items)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return R.rating_histogram(shop.products, shop.order_items)


def apply_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Apply reviews and decisions; publish the order lines and the quarantined reviews."""
    shop = Shop(spark, root)
    lines, rejected = R.apply_reviews(shop.order_items, shop.ops("review", "review_decision"))
    store = new_store(spark, "apply_reviews")
    store.publish(1, {"order_items": lines, "rejects": rejected}, {})
    return store.read(1, "order_items").select(
        "id", "product_id", "stars", "review", "is_reviewed", "is_approved"
    )


def refresh_ratings(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    ratings = R.refresh_ratings(shop.products, shop.order_items)
    publish_one(spark, "refresh_ratings", "products", R.with_ratings(shop.products, ratings))
    return ratings.select("id", "overall_rating")


def moderate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log's reviews, refresh ratings, and publish both snapshots together."""
    shop = Shop(spark, root)
    lines, rejected = R.apply_reviews(shop.order_items, shop.ops("review", "review_decision"))
    checkpoint_root(spark)
    lines = lines.checkpoint()
    ratings = R.refresh_ratings(shop.products, lines)
    store = new_store(spark, "moderate_reviews")
    products = R.with_ratings(shop.products, ratings)
    store.publish(1, {"order_items": lines, "products": products, "ratings": ratings, "rejects": rejected}, {})
    return store.read(1, "ratings")


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    return R.validate_required(Shop(spark, root).ops("review", "order_status"))
