"""Catalogue jobs over a shop folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import catalog as C
from atelier.operators import inventory as I
from atelier.plans.publish import publish_one
from atelier.sources.tables import Shop


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    return C.best_sellers(Shop(spark, root).products)


def price_list(spark: SparkSession, root: str) -> DataFrame:
    return C.price_list(Shop(spark, root).products)


def category_products(spark: SparkSession, root: str, names=("Belts", "Wallets"), wear_types=("belt", "wallet")) -> DataFrame:
    shop = Shop(spark, root)
    return C.category_products(shop.products, shop.categories, list(names), list(wear_types))


def facet_filter(
    spark: SparkSession, root: str, min_price=20, max_price=60, colours=("Black", "navy"), sizes=("M", "32"),
    in_stock_only=False,
) -> DataFrame:
    shop = Shop(spark, root)
    return C.facet_filter(
        shop.products, I.unique_stock(shop.stock), min_price, max_price, list(colours), list(sizes), in_stock_only
    )


def search_products(spark: SparkSession, root: str, term: str = "denim") -> DataFrame:
    shop = Shop(spark, root)
    return C.search_products(shop.products, shop.categories, term)


def search_names(spark: SparkSession, root: str, term: str = "  Slim-Fit   COTTON ") -> DataFrame:
    return C.search_names(Shop(spark, root).products, term)


def category_menus(spark: SparkSession, root: str, active_only: bool = True) -> DataFrame:
    return C.category_menus(Shop(spark, root).categories, active_only)


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return C.product_detail(shop.products, shop.categories)


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return C.catalog_listing(shop.products, shop.categories, shop.subcategories)


def related_products(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return C.related_products(Shop(spark, root).products, seed).select("anchor_id", "product_id")


def variant_siblings(spark: SparkSession, root: str) -> DataFrame:
    return C.variant_siblings(Shop(spark, root).products)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return C.category_counts(shop.categories, shop.products)


def newest_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return C.newest_products(Shop(spark, root).products, k)


def backfill_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Fill null slugs, publish the products snapshot, and report each product's slug."""
    shop = Shop(spark, root)
    publish_one(spark, "backfill_slugs", "products", C.with_backfilled_slugs(shop.products))
    return C.backfill_slugs(shop.products)


def content_excerpts(spark: SparkSession, root: str) -> DataFrame:
    return C.content_excerpts(Shop(spark, root).products)


def catalogue_page(
    spark: SparkSession, root: str, min_price=10, max_price=100, colours=(), sizes=("M", "32"),
    in_stock_only=True, term=" tee ", page=1, size=10,
) -> DataFrame:
    shop = Shop(spark, root)
    return C.catalogue_page(
        shop.products, I.unique_stock(shop.stock), min_price, max_price, list(colours), list(sizes),
        in_stock_only, term, page, size,
    )


def post_slugs(posts: DataFrame) -> DataFrame:
    return C.post_slugs(posts)


def suggest_keywords(queries: DataFrame) -> DataFrame:
    return C.suggest_keywords(queries)


