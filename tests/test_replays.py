"""Change-log operators against a plain one-request-at-a-time replay."""

import pytest
from pyspark.sql import functions as F

from atelier.operators import carts as K
from atelier.operators import orders as O
from atelier.plans import carts as cart_jobs
from atelier.plans.publish import new_store
from atelier.sources.tables import Shop

from tests import sequential as SQ

CART_KEYS = ["id", "user_id", "product_id", "selected_size", "quantity", "created_at"]


def rows(df, cols):
    return sorted((tuple(SQ.nn(r[c]) for c in cols) for r in df.select(*cols).collect()), key=SQ.sort_key)


def seq_rows(dicts, cols):
    return sorted((tuple(SQ.nn(d[c]) for c in cols) for d in dicts), key=SQ.sort_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark, data_root):
    return Shop(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def local(shop):
    log = SQ.unique_log(shop.raw_requests.toPandas())
    return {
        "log": log,
        "cart": SQ.records(shop.cart.toPandas()),
        "favorites": SQ.records(shop.favorites.toPandas()),
        "orders": SQ.records(shop.orders.toPandas()),
    }


@pytest.mark.parametrize(
    "ops,fn",
    [
        ({"cart_add"}, lambda c, r: K.upsert_cart(c, r)),
        ({"cart_quick_add"}, lambda c, r: K.quick_add_cart(c, r)),
        ({"cart_edit", "cart_delete"}, lambda c, r: K.edit_cart(c, r)),
        ({"move_to_cart", "move_to_wishlist"}, lambda c, r: K.moves_cart(c, r)),
        ({"login"}, lambda c, r: K.merge_guest_carts(c, r)),
    ],
)
def test_single_op_cart_jobs(shop, local, ops, fn):
    got = fn(shop.cart, shop.requests)
    want = SQ.replay_cart(local["cart"], local["log"], ops)
    assert rows(got, CART_KEYS) == seq_rows(want, CART_KEYS)


ALL_CART = {"cart_add", "cart_quick_add", "cart_edit", "cart_delete", "move_to_cart", "move_to_wishlist", "login"}


def test_refresh_in_batches_equals_one_run(spark, shop, local, tmp_path):
    seqs = sorted(r["seq"] for r in local["log"])
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    store = cart_jobs.run_refresh(spark, shop.root, "refresh", str(tmp_path / "store"), batches=cuts)
    last = store.latest()
    assert len(store.commits()) == 3
    got = store.read(last["version"], "cart")
    want = SQ.replay_cart(local["cart"], local["log"], ALL_CART)
    assert rows(got, CART_KEYS) == seq_rows(want, CART_KEYS)
    favs = store.read(last["version"], "favorites")
    want_f = SQ.replay_favorites(local["favorites"], local["cart"], local["log"], ALL_CART | {
        "fav_toggle", "fav_add", "fav_remove", "fav_pending", "cart"})
    assert rows(favs, ["user_id", "product_id"]) == want_f
    # A restart with nothing new to apply commits nothing.
    assert cart_jobs.refresh_carts_batch(shop, store, shop.requests) is None


def test_guest_carts(shop, local):
    got = K.build_guest_carts(shop.requests)
    cols = ["session_id", "product_id", "selected_size", "quantity", "last_seq"]
    assert rows(got, cols) == seq_rows(SQ.guest_carts(local["log"]), cols)


@pytest.mark.parametrize(
    "ops,fn",
    [
        ({"fav_toggle"}, lambda s: K.toggle_favorites(s.favorites, s.requests)),
        ({"fav_add", "fav_remove", "fav_pending", "login"}, lambda s: K.edit_favorites(s.favorites, s.requests)),
        ({"move_to_cart", "move_to_wishlist"}, lambda s: K.moves_favorites(s.cart, s.favorites, s.requests)),
    ],
)
def test_favorite_jobs(shop, local, ops, fn):
    want = SQ.replay_favorites(local["favorites"], local["cart"], local["log"], ops)
    assert rows(fn(shop), ["user_id", "product_id"]) == want


def test_resolve_promos(shop, local):
    applied, at_checkout = SQ.resolve_promos(local["log"], shop.promos.toPandas())
    got = K.resolve_promos(shop.requests, shop.promos)
    want = sorted(((u, p["code"], p["discount_pct"], s) for u, (p, s) in applied.items()), key=SQ.sort_key)
    assert rows(got, ["user_id", "code", "discount_pct", "applied_seq"]) == want
    checkouts = shop.requests.filter(F.col("op") == "checkout").select("seq", "user_id")
    pct = K.promo_at_checkout(checkouts, shop.requests, shop.promos)
    assert {r["seq"]: r["promo_pct"] for r in pct.collect()} == at_checkout


def test_apply_order_status(shop, local):
    got, _ = O.apply_order_status(shop.orders, shop.requests)
    want = SQ.apply_order_status(local["orders"], local["log"]).values()
    cols = ["order_id", "user_id", "status", "last_updated_at"]
    assert rows(got, cols) == seq_rows(want, cols)
