"""Order jobs over a shop folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.operators import orders as O
from atelier.plans.publish import new_store
from atelier.session import run_folder
from atelier.sources.tables import Shop

AS_OF = "2025-12-31 12:00:00"


def order_eligibility(spark: SparkSession, root: str, as_of: str = AS_OF, return_days: int = 15) -> DataFrame:
    return O.order_eligibility(Shop(spark, root).orders, as_of, return_days)


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.order_headers(shop.orders, shop.addresses, shop.users)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.order_lines(shop.order_items, shop.products)


def order_list(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.order_list(shop.orders, shop.addresses, shop.order_items)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.order_history(shop.orders, shop.order_items, shop.products)


def order_gross_totals(spark: SparkSession, root: str) -> DataFrame:
    return O.order_gross_totals(Shop(spark, root).order_items)


def lookup_orders_by_owner(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.lookup_orders_by_owner(shop.orders, shop.ops("order_status"))


def apply_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Apply status requests and publish the next orders snapshot with its rejects."""
    shop = Shop(spark, root)
    out, rejects = O.apply_order_status(shop.orders, shop.ops("order_status"))
    store = new_store(spark, "apply_order_status")
    store.publish(1, {"orders": out, "rejects": rejects}, {})
    return store.read(1, "orders").select("order_id", "user_id", "status", "last_updated_at")


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.order_status_history(shop.orders, shop.ops("order_status"))


def audit_orders(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.audit_orders(shop.orders, shop.order_items)


def latest_status_request(spark: SparkSession, root: str) -> DataFrame:
    return O.latest_status_request(Shop(spark, root).ops("order_status"))


def paginate_orders(spark: SparkSession, root: str, page: int = 3, size: int = 10) -> DataFrame:
    return O.paginate_orders(Shop(spark, root).orders, page, size)


def search_rows(spark: SparkSession, root: str, term: str = "returned") -> DataFrame:
    return O.search_rows(Shop(spark, root).orders, term)


def export_orders_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the order list as CSV and read the written lines back."""
    path = path or run_folder(spark, "export_orders_csv")
    O.write_orders_csv(Shop(spark, root).orders, path)
    return O.read_csv_lines(spark, path)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.bought_together(shop.order_items, shop.products)


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return O.return_rates(shop.order_items, shop.orders)
