"""The nightly job over all shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import inventory as I
from atelier.operators.carts import max_id
from atelier.operators.shop import KEYS, replay_shop
from atelier.session import checkpoint_root, run_folder
from atelier.sources.deltas import DeltaStore, changed_rows, count_changes
from atelier.sources.tables import Shop


def shop_tables(shop: Shop) -> dict[str, DataFrame]:
    """The tables that requests change, each with one row per key."""
    tables = {name: shop.table(name) for name in KEYS}
    tables["shop_stock"] = I.unique_stock(tables["shop_stock"])
    tables["shop_favorites"] = tables["shop_favorites"].distinct()
    return tables


def shop_store(shop: Shop, root: str) -> DeltaStore:
    return DeltaStore(shop.spark, root, shop_tables(shop), KEYS)


def apply_next_batch(shop: Shop, store: DeltaStore, upto_seq: int | None = None) -> int | None:
    """Replay the requests after the last applied seq and commit all tables as one version.

    The commit record holds the last applied seq and the last cart line and
    address ids given out. A run that dies before it leaves no trace, and the
    next one starts at the same request. Returns the version, or None when no
    request was left.
    """
    history = shop.requests if upto_seq is None else shop.requests.filter(F.col("seq") <= upto_seq)
    last = store.latest()
    batch = history.filter(F.col("seq") > last["last_seq"]) if last else history
    top = batch.agg(F.max("seq")).first()[0]
    if top is None:
        return None
    # Nearly every table reads the batch, so repeated deliveries are dropped once.
    checkpoint_root(shop.spark)
    batch = batch.checkpoint()
    history = history if last else batch
    tables = {name: store.read(name) for name in KEYS}
    ids = {}
    for name in ("shop_cart", "shop_addresses"):
        ids[name] = last["last_ids"][name] if last else max_id(tables[name]).first()[0]
    after = {name: shop.spark.createDataFrame([(n,)], "_m long") for name, n in ids.items()}
    out = replay_shop(tables, batch, history, shop.promos, I.size_table(shop.spark), after["shop_cart"], after["shop_addresses"])
    ids["shop_cart"] += out.new_cart_lines.first()["n"]
    ids["shop_addresses"] += out.new_addresses.first()["n"]
    changes = {name: changed_rows(tables[name], out.tables[name], keys) for name, keys in KEYS.items()}
    return store.publish(changes, {"last_seq": top, "last_ids": ids}, {"rejects": out.rejects})


def refresh_shop(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Bring all shop tables up to date with the request log and count what changed in each.

    Returns table_name, inserted, changed, deleted and rows, comparing the
    folder's tables with the last published version.
    """
    shop = Shop(spark, root)
    store = shop_store(shop, store_root or run_folder(spark, "refresh_shop"))
    apply_next_batch(shop, store)
    counts = [
        count_changes(store.bases[name], store.read(name), keys).select(F.lit(name).alias("table_name"), "*")
        for name, keys in KEYS.items()
    ]
    return reduce(DataFrame.unionByName, counts)
