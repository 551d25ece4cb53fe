"""Reading the shop tables with their declared schemas.

A shop folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads never infer a schema: a column stored with another type fails the read,
and columns a job does not use are pruned by Catalyst at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources import schemas as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    schema = (S.SHOP_TABLES | S.OTHER_TABLES)[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored files lack a declared column or hold it with another type.

    A read with a declared schema alone would widen an int column and fill a
    missing one with nulls. Only file footers are read.
    """
    stored = {f.name: f.dataType for f in spark.read.option("mergeSchema", True).parquet(table_path(root, name)).schema}
    wrong = [
        f"{f.name}: {stored[f.name].simpleString() if f.name in stored else 'missing'} instead of {f.dataType.simpleString()}"
        for f in S.SHOP_TABLES[name]
        if stored.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"{name} doesn't have its declared schema: {'; '.join(wrong)}")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per seq: a request delivered several times counts once.

    Copies of a seq are identical, so any row of the group will do. The
    aggregate runs partially on the map side, so even a seq delivered a huge
    number of times collapses before the shuffle.
    """
    return requests.dropDuplicates(["seq"])


class Shop:
    """Lazy handles on every table of one shop folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("shop_categories")

    @cached_property
    def subcategories(self) -> DataFrame:
        return self.table("shop_subcategories")

    @cached_property
    def promos(self) -> DataFrame:
        return self.table("shop_promos")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @cached_property
    def stock(self) -> DataFrame:
        return self.table("shop_stock")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @cached_property
    def addresses(self) -> DataFrame:
        return self.table("shop_addresses")

    @cached_property
    def cart(self) -> DataFrame:
        return self.table("shop_cart")

    @cached_property
    def favorites(self) -> DataFrame:
        return self.table("shop_favorites")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("shop_order_items")

    @cached_property
    def raw_requests(self) -> DataFrame:
        return self.table("shop_requests")

    @cached_property
    def edits(self) -> DataFrame:
        """The log of profile and category forms with repeated deliveries removed."""
        return unique_requests(self.table("shop_edits"))

    @cached_property
    def requests(self) -> DataFrame:
        """The request log with repeated deliveries removed."""
        return unique_requests(self.raw_requests)

    def ops(self, *ops: str) -> DataFrame:
        """Unique requests of the given ops."""
        return unique_requests(self.raw_requests.filter(F.col("op").isin(*ops)))
