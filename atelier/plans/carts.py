"""Cart and wishlist jobs over a shop folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import carts as K
from atelier.operators import inventory as I
from atelier.operators.replay import replay_carts
from atelier.plans.publish import new_store, publish_one
from atelier.sources.snapshots import SnapshotStore
from atelier.sources.tables import Shop

CART_LOG_OPS = (
    "cart_add", "cart_quick_add", "cart_edit", "cart_delete", "move_to_cart", "move_to_wishlist", "login",
    "guest_add", "guest_quick_add", "guest_edit", "guest_delete",
)
FAVORITE_LOG_OPS = ("fav_toggle", "fav_add", "fav_remove", "fav_pending", "login", "move_to_cart", "move_to_wishlist")


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.cart_lines(shop.cart, shop.products, I.unique_stock(shop.stock))


def cart_availability(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.cart_availability(shop.cart, shop.products, I.unique_stock(shop.stock))


def favorite_flags(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.favorite_flags(shop.cart, shop.favorites)


def basket_counts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.basket_counts(shop.users, shop.cart, shop.favorites)


def top_cart_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    shop = Shop(spark, root)
    return K.top_cart_products(shop.cart, shop.products, k)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.customer_activity(shop.cart, shop.favorites, shop.products, shop.categories, shop.subcategories)


def wishlist_lines(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.wishlist_lines(shop.favorites, shop.products, I.unique_stock(shop.stock))


def resolve_promos(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.resolve_promos(shop.ops("promo_apply", "checkout"), shop.promos)


def price_member_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    applied = K.resolve_promos(shop.ops("promo_apply", "checkout"), shop.promos)
    return K.price_member_carts(shop.cart, shop.products, I.unique_stock(shop.stock), applied)


def build_guest_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return K.build_guest_carts(shop.ops("guest_add", "guest_quick_add", "guest_edit", "guest_delete", "login"))


def price_guest_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    guest = K.build_guest_carts(shop.ops("guest_add", "guest_quick_add", "guest_edit", "guest_delete", "login"))
    return K.price_guest_carts(guest, shop.products)


def upsert_cart(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return publish_one(spark, "upsert_cart", "cart", K.upsert_cart(shop.cart, shop.ops("cart_add")))


def quick_add_cart(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return publish_one(spark, "quick_add_cart", "cart", K.quick_add_cart(shop.cart, shop.ops("cart_quick_add")))


def edit_cart(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return publish_one(spark, "edit_cart", "cart", K.edit_cart(shop.cart, shop.ops("cart_edit", "cart_delete")))


def _publish_moves(spark: SparkSession, root: str) -> tuple[SnapshotStore, int]:
    shop = Shop(spark, root)
    moves = shop.ops("move_to_cart", "move_to_wishlist")
    store = new_store(spark, "moves")
    store.publish(1, {
        "cart": K.moves_cart(shop.cart, moves),
        "favorites": K.moves_favorites(shop.cart, shop.favorites, moves),
    }, {})
    return store, 1


def moves_cart(spark: SparkSession, root: str) -> DataFrame:
    store, v = _publish_moves(spark, root)
    return store.read(v, "cart")


def moves_favorites(spark: SparkSession, root: str) -> DataFrame:
    store, v = _publish_moves(spark, root)
    return store.read(v, "favorites")


def merge_guest_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    reqs = shop.ops("guest_add", "guest_quick_add", "guest_edit", "guest_delete", "login")
    return publish_one(spark, "merge_guest_carts", "cart", K.merge_guest_carts(shop.cart, reqs))


def toggle_favorites(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return publish_one(spark, "toggle_favorites", "favorites", K.toggle_favorites(shop.favorites, shop.ops("fav_toggle")))


def edit_favorites(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    reqs = shop.ops("fav_add", "fav_remove", "fav_pending", "login")
    return publish_one(spark, "edit_favorites", "favorites", K.edit_favorites(shop.favorites, reqs))


def refresh_carts_batch(
    shop: Shop, store: SnapshotStore, log: DataFrame, upto_seq: int | None = None, meta: dict | None = None
) -> int | None:
    """Apply the next batch of the request log to the cart and wishlist snapshots.

    ``log`` is the unique request log received so far. The batch is every
    request after the last committed seq, up to ``upto_seq`` when given. The
    version records the last applied seq and the next free line id, so a
    restart resumes right after the last committed batch and keeps numbering
    new lines where it left off. Returns the committed version, or None when
    nothing was left to apply.
    """
    spark = shop.spark
    last = store.latest()
    after = last["last_seq"] if last else None
    log = log.filter(F.col("op").isin(*(set(CART_LOG_OPS) | set(FAVORITE_LOG_OPS))))
    if upto_seq is not None:
        log = log.filter(F.col("seq") <= upto_seq)
    batch = log if after is None else log.filter(F.col("seq") > after)
    top = batch.agg(F.max("seq").alias("m")).collect()[0]["m"]
    if top is None:
        return None
    if last:
        cart = store.read(last["version"], "cart", shop.cart.schema)
        favs = store.read(last["version"], "favorites", shop.favorites.schema)
        next_id = int(last["next_id"])
    else:
        cart, favs = shop.cart, shop.favorites.select("user_id", "product_id").distinct()
        next_id = int(shop.cart.agg(F.coalesce(F.max("id"), F.lit(0))).collect()[0][0])
    id_base = spark.createDataFrame([(next_id,)], "_m long")
    out = replay_carts(cart, batch, history=log, id_base=id_base)
    favorites = K.refresh_favorites(favs, batch, log, out["moved"])
    inserted = int(out["inserted"].collect()[0]["n"])
    version = (last["version"] + 1) if last else 1
    store.publish(version, {"cart": out["cart"], "favorites": favorites},
                  {"last_seq": int(top), "next_id": next_id + inserted, **(meta or {})})
    return version


def run_refresh(spark: SparkSession, root: str, job: str, store_root: str | None = None, batches=None) -> SnapshotStore:
    """Run the cart and wishlist refresh over the whole log, optionally in seq batches."""
    shop = Shop(spark, root)
    store = new_store(spark, job, store_root)
    for upto in list(batches or []) + [None]:
        refresh_carts_batch(shop, store, shop.requests, upto)
    return store


def refresh_member_carts(spark: SparkSession, root: str) -> DataFrame:
    store = run_refresh(spark, root, "refresh_member_carts")
    last = store.latest()
    return store.read(last["version"], "cart")


def refresh_favorites(spark: SparkSession, root: str) -> DataFrame:
    store = run_refresh(spark, root, "refresh_favorites")
    last = store.latest()
    return store.read(last["version"], "favorites")
