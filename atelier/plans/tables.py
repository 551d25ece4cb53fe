"""Table-level jobs over a shop folder: scans, the request archive and product writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import changes as C
from atelier.operators import products as P
from atelier.plans.publish import new_store, publish_one
from atelier.session import run_folder
from atelier.sources import scan as SC
from atelier.sources.tables import Shop


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return SC.scan_tables(spark, root)


def archive_requests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the request log to a day-partitioned archive and read it back."""
    path = path or run_folder(spark, "archive_requests")
    return SC.archive_requests(spark, Shop(spark, root).raw_requests, path)


def assign_variants(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out = P.assign_variants(shop.products, shop.ops("assign_variant"))
    return publish_one(spark, "assign_variants", "products", out).select("id", "variant_name")


def apply_product_changes(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out = P.apply_product_changes(shop.products, shop.ops("product_edit", "product_delete"))
    return publish_one(spark, "apply_product_changes", "products", out).select(
        "id", "title", "slug", "price", "discount_pct", "main_image", "best_seller"
    )


def apply_category_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply changes of the category menu, publish both tables and the rejects together, and list the menu."""
    shop = Shop(spark, root)
    out = C.category_changes(shop.categories, shop.subcategories, shop.edits)
    store = new_store(spark, "apply_category_changes")
    store.publish(1, out, {})
    categories = store.read(1, "categories").withColumns({"kind": F.lit("category"), "category_id": F.lit(None).cast("bigint")})
    parts = store.read(1, "subcategories").withColumn("kind", F.lit("subcategory"))
    return categories.unionByName(parts, allowMissingColumns=True).select(
        "kind", "id", "category_id", "name", "status", "image", "wear_type", "is_accessory", "created_at"
    )


def apply_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply profile forms and publish the users table with all its columns."""
    shop = Shop(spark, root)
    users, rejects = C.profile_changes(shop.users, shop.edits)
    store = new_store(spark, "apply_profile_changes")
    store.publish(1, {"users": users, "rejects": rejects}, {})
    return store.read(1, "users").select("id", *C.PROFILE_FIELDS)
