"""Customer and KPI jobs over a shop folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import customers as U
from atelier.plans.publish import publish_one
from atelier.session import run_folder
from atelier.sources.deltas import DeltaStore
from atelier.sources.tables import Shop

AS_OF = "2025-12-31 12:00:00"


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return U.sales_kpis(Shop(spark, root).orders)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    return U.repeat_customers(Shop(spark, root).orders)


def signups_by_day(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return U.signups_by_day(Shop(spark, root).users, as_of)


def signups_to_date(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return U.signups_to_date(Shop(spark, root).users, as_of)


def sales_dashboard(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    shop = Shop(spark, root)
    return U.sales_dashboard(shop.orders, shop.users, as_of)


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    return U.sales_by_day(Shop(spark, root).orders)


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return U.validate_signups(shop.ops("signup"), shop.users).select("seq", "email", "provider", "result")


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted signups to the users table; the other users are not written again."""
    shop = Shop(spark, root)
    store = DeltaStore(spark, run_folder(spark, "register_users"), {"shop_users": shop.users}, {"shop_users": ["id"]})
    new = U.register_users(shop.ops("signup"), shop.users)
    version = store.publish({"shop_users": U.user_rows(new).withColumn("deleted", F.lit(False))}, {}, {"registered": new})
    return store.read_other(version, "registered")


def default_address(spark: SparkSession, root: str) -> DataFrame:
    return U.default_address(Shop(spark, root).addresses)


def upsert_addresses(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out = U.upsert_addresses(shop.addresses, shop.ops("address_save", "address_delete"))
    return publish_one(spark, "upsert_addresses", "addresses", out)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return U.customer_summary(shop.users, shop.orders, shop.cart, shop.favorites, shop.addresses)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return U.product_performance(shop.products, shop.order_items, shop.cart, shop.favorites)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return U.customer_cohorts(Shop(spark, root).orders)
