"""One replay of the request log over all shop tables.

Each request acts as its own job defines, on tables as all earlier requests
left them. Most tables are changed by few kinds of requests, so their own
set-based operators apply them in bulk. What one table takes from another is
passed on with the seq at which it happened: placed orders and their lines
exist from the checkout's seq on, a checkout removes the cart lines it ordered
and lowers the stock at its seq, and a deleted product takes no more counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators import carts as K
from atelier.operators import customers as U
from atelier.operators import inventory as I
from atelier.operators import orders as O
from atelier.operators import products as P
from atelier.operators import reviews as R
from atelier.operators.replay import replay_carts
from atelier.session import checkpoint_root

KEYS = {
    "shop_addresses": ["id"],
    "shop_cart": ["id"],
    "shop_favorites": ["user_id", "product_id"],
    "shop_order_items": ["id"],
    "shop_orders": ["order_id"],
    "shop_products": ["id"],
    "shop_stock": ["product_id", "size"],
    "shop_users": ["id"],
}


class Replayed(NamedTuple):
    """The tables after a batch, its rejected requests, and the number of new cart lines and addresses."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    new_cart_lines: DataFrame
    new_addresses: DataFrame


def ordered_lines_as_deletes(lines: DataFrame) -> DataFrame:
    """Placed order lines as deletes of the cart lines they took."""
    taken = lines.filter(F.col("cart_id").isNotNull()).select("seq", "user_id", "cart_id").distinct()
    return taken.withColumn("op", F.lit("cart_delete"))


def counts_of_existing(requests: DataFrame) -> DataFrame:
    """Stock counts made before their product was deleted, if it was."""
    deleted = requests.filter(F.col("op") == "product_delete").groupBy("product_id").agg(F.min("seq").alias("_gone"))
    counts = requests.filter(F.col("op") == "stock_count").join(deleted, "product_id", "left")
    return counts.filter(F.col("_gone").isNull() | (F.col("seq") < F.col("_gone"))).drop("_gone")


def _rejects(op: str, rows: DataFrame, reason: str = "reason") -> DataFrame:
    return rows.select("seq", F.lit(op).alias("op"), F.col(reason).alias("reason"))


def replay_shop(
    tables: Mapping[str, DataFrame], batch: DataFrame, history: DataFrame, promos: DataFrame, sizes: DataFrame,
    cart_ids: DataFrame, address_ids: DataFrame,
) -> Replayed:
    """Apply the unique requests of ``batch`` to all tables.

    ``history`` is the log up to the end of the batch, which guest carts,
    pending wishlist items and applied promos are read from. New cart lines and
    addresses are numbered after ``cart_ids`` and ``address_ids`` (one row ``_m``
    each), so ids of deleted rows never return.
    """
    checkpoint_root(batch.sparkSession)
    orders, items, products = tables["shop_orders"], tables["shop_order_items"], tables["shop_products"]

    # Six tables depend on the placed orders, so these are written once.
    checkouts = O.place_orders(batch.filter(F.col("op") == "checkout"), orders)
    placed, lines = checkouts["placed"].checkpoint(), checkouts["lines"].checkpoint()
    born = placed.select("order_id", F.col("seq").alias("placed_seq"))
    headers = O.order_headers_rows(O.checkout_orders(placed, lines, history, promos), placed.select("seq", "ts"))
    item_ids = K.max_id(items)
    new_items = O.order_item_rows(lines.join(placed.select("seq", "ts"), "seq"), item_ids)

    none = F.lit(None).cast("bigint")
    orders = orders.withColumn("placed_seq", none).unionByName(headers.join(born, "order_id"))
    orders, empty_statuses = O.apply_order_status(orders, batch)
    items = items.withColumn("placed_seq", none).unionByName(new_items.join(born, "order_id"))
    items, bad_reviews = R.apply_reviews(items, batch)
    items = items.drop("placed_seq").checkpoint()

    deletes = ordered_lines_as_deletes(lines)
    cart = replay_carts(tables["shop_cart"], batch.unionByName(deletes, allowMissingColumns=True), history, cart_ids)
    favorites = K.refresh_favorites(tables["shop_favorites"], batch, history, cart["moved"])

    stock = I.refresh_stock(tables["shop_stock"], counts_of_existing(batch), products, sizes, lines)
    changed = P.assign_variants(P.apply_product_changes(products, batch), batch)
    rated = R.with_ratings(changed, R.refresh_ratings(changed, items))

    users = tables["shop_users"]
    signups = U.validate_signups(batch, users)
    new_addresses = batch.filter((F.col("op") == "address_save") & F.col("address_id").isNull())
    rejects = _rejects("checkout", checkouts["rejects"])
    for op, rows, reason in (
        ("order_status", empty_statuses, "reason"), ("review", bad_reviews, "reason"),
        ("signup", signups.filter(F.col("result").isNotNull()), "result"),
    ):
        rejects = rejects.unionByName(_rejects(op, rows, reason))
    return Replayed(
        {
            "shop_addresses": U.upsert_addresses(tables["shop_addresses"], batch, address_ids),
            "shop_cart": cart["cart"],
            "shop_favorites": favorites,
            "shop_order_items": items,
            "shop_orders": orders.drop("placed_seq"),
            "shop_products": rated,
            "shop_stock": stock.drop("oversold"),
            "shop_users": users.unionByName(U.user_rows(U.register_users(batch, users))),
        },
        rejects,
        cart["inserted"],
        new_addresses.agg(F.count(F.lit(1)).alias("n")),
    )
