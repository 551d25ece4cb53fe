"""Keyed changes, baskets, order audits and schema checks on rows made up for these tests."""

import collections
import datetime
import itertools
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atelier.functions.money import DELIVERY
from atelier.operators import changes as C
from atelier.operators import orders as O
from atelier.plans import orders as order_jobs
from atelier.plans import tables as table_jobs
from atelier.sources import schemas as S
from atelier.sources.tables import Shop

from tests.sequential import sort_key

T = datetime.datetime(2025, 1, 2)


def edits(spark, rows):
    return spark.createDataFrame([(i, T, "staff", *r) for i, r in enumerate(rows, 1)], S.EDITS)


def test_category_menu(spark):
    cats = spark.createDataFrame([(4, "Old", "active", "old.jpg", "top", False, T), (7, "Gone", "active", "g.jpg", None, None, T)], S.CATEGORIES)
    subs = spark.createDataFrame([(2, 4, "Shirts", "active", T)], S.SUBCATEGORIES)
    out = C.category_changes(cats, subs, edits(spark, [
        ("category_edit", None, 8, '{"category_name": "Too early", "status": "x", "category_image": "e.jpg"}'),
        ("category_add", None, None, '{"category_name": "New", "status": "active", "category_image": "n.jpg"}'),
        ("category_add", None, None, '{"category_name": "No image", "status": "active", "category_image": ""}'),
        ("category_edit", None, 8, '{"category_name": "Newer", "status": 5, "category_image": null}'),
        ("category_edit", None, 4, '{"category_name": "Edited", "status": "inactive", "category_image": "e.jpg"}'),
        ("category_edit", None, 4, '{"category_name": "Edited", "status": "inactive"} x'),
        ("category_delete", None, 7, None),
        ("category_edit", None, 7, '{"category_name": "Too late"}'),
        ("subcategory_add", None, None, '{"subcategory_name": "Loose", "status": ""}'),
        ("subcategory_add", None, 7, "[]"),
        ("category_add", None, None, '{"category_name": "Last", "status": "active", "category_image": "l.jpg"}'),
        ("category_delete", None, 9, None),
    ]))
    assert sorted(map(tuple, out["categories"].collect())) == [
        (4, "Edited", "inactive", "e.jpg", "top", False, T), (8, "Newer", None, "n.jpg", None, None, T)]
    assert sorted(map(tuple, out["subcategories"].collect())) == [(2, 4, "Shirts", "active", T), (3, None, "Loose", "", T)]
    assert sorted((r.seq, r.reason) for r in out["rejects"].collect()) == [(3, "no image"), (6, "not a form"), (10, "not a form")]


def test_profiles(spark):
    users = spark.createDataFrame([(1, "A", "a@x.org", "1", None, "active", True, T), (2, "B", "b@x.org", "2", "3", "active", None, T)], S.USERS)
    out, rejects = C.profile_changes(users, edits(spark, [
        ("profile_save", 1, None, '{"name": " Ann ", "email": "", "phone": 5}'),
        ("profile_save", 1, None, '{"name": "Lost", "phone": "5"}'),
        ("profile_save", 9, None, '{"name": "Nobody", "email": "n"}'),
        ("profile_save", 2, None, None),
    ]))
    assert sorted(map(tuple, out.collect())) == [(1, " Ann ", "", None, None, "active", True, T), (2, "B", "b@x.org", "2", "3", "active", None, T)]
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [(2, "no email"), (4, "not a form")]


@pytest.mark.parametrize("part", [3, 1000])
def test_bought_together(spark, monkeypatch, part):
    monkeypatch.setattr(O, "BASKET_PART", part)
    baskets = {"o1": [1, 2, 2, 3, 99], "o2": [1, 2], "o3": range(1, 20), "o4": [5]}
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id string, product_id long")
    held, pairs = collections.Counter(), collections.Counter()
    for products in baskets.values():
        known = set(products) - {99}
        held.update(known)
        pairs.update(itertools.permutations(known, 2))
    wanted = []
    for a in held:
        partners = sorted((-n, b) for (x, b), n in pairs.items() if x == a)
        wanted += [(a, b, -n, -n / held[a], i) for i, (n, b) in enumerate(partners, 1)]
    assert sorted(map(tuple, O.bought_together(items, spark.range(1, 20)).collect())) == sorted(wanted)


def test_order_audit(spark):
    money = [Decimal(x) for x in ("30.00", "3.00", "27.00", "5.40", "25.00", "50.00")]
    orders = spark.createDataFrame([("a", 1, None, None, *money, "x", T, T), ("empty", 1, None, None, None, *money[1:], "x", T, T)], S.ORDERS)
    line = lambda i, o, q, p, pct: (i, o, 1, None, 1, q, p and Decimal(p), pct and Decimal(pct), None, None, None, None, None, None, T)
    items = spark.createDataFrame([line(1, "a", 2, "10.01", None), line(2, "a", 1, "10.00", "30"), line(3, "a", None, "5.00", None), line(4, "lost", 1, "2.00", None)], S.ORDER_ITEMS)
    d = lambda *v: tuple(x and Decimal(x) for x in v)
    assert sorted(map(tuple, O.audit_orders(orders, items).collect())) == [
        ("a", True, 3, *d("57.42", "-0.02", "0.00", "-0.02", "-0.00", "-7.42")),
        ("empty", True, 0, *d("25.00", None, "3.00", "27.00", "5.40", "25.00")),
        ("lost", False, 1, *d("27.40", None, None, None, None, None)),
    ]


def test_status_history_ends_with_the_applied_status(spark, odd):
    shop = Shop(spark, odd)
    steps = order_jobs.order_status_history(spark, odd)
    last = steps.groupBy("order_id").agg(F.max_by("status", "step").alias("status"), F.count("*").alias("n"), F.max("step").alias("top"))
    applied, _ = O.apply_order_status(shop.orders, shop.requests)
    key = ["order_id", "status"]
    assert sorted(map(tuple, last.select(*key).collect())) == sorted(map(tuple, applied.select(*key).collect()))
    assert last.filter("n <> top + 1").isEmpty() and not last.filter("top > 0").isEmpty()


@pytest.mark.parametrize("payload,reason", [
    ('[{"product_id": 1, "quantity": 1, "product_price": "10.5"}] x', "not a JSON array"),
    ('[{"product_id": 1, "quantity": 1, "product_price": 10.5}]', "bad line"),
    ('[{"product_id": 1, "quantity": 0, "product_price": "10.5"}]', "bad line"),
    ('[{"product_id": 1, "quantity": 1, "product_price": "10.5"}, 3]', "line not an object"),
    ('[{"product_id": 1, "quantity": 1, "product_price": "10.5", "selected_size": 5, "colour": "x"}]', None),
])
def test_cart_payloads(spark, payload, reason):
    sent = spark.createDataFrame([(1, 2, "COMPLETED", payload)], "seq long, user_id long, status string, payload string")
    lines, rejects = O.parse_cart_payloads(sent)
    assert [r.reason for r in rejects.collect()] == ([reason] if reason else [])
    assert [(r["size"], r.colour) for r in lines.collect()] == ([] if reason else [(None, "x")])


def test_scan_refuses_other_types_and_missing_columns(spark, tmp_path):
    spark.sql("select cast(1 as int) as user_id").write.parquet(f"{tmp_path}/shop_favorites.parquet")
    with pytest.raises(ValueError, match="user_id: int instead of bigint; product_id: missing"):
        table_jobs.SC.scan_tables(spark, str(tmp_path), ["shop_favorites"])


def test_lost_checkouts(spark):
    def request(seq, op, user, status=None, products=(), code=None):
        lines = [{"product_id": p, "quantity": q, "product_price": price, "selected_size": "m"} for p, q, price in products]
        given = {"seq": seq, "ts": T, "channel": "web", "op": op, "user_id": user, "status": status, "code": code, "payload": json.dumps(lines)}
        return tuple(given.get(c) for c in S.REQUESTS.names)

    two = [(1, 2, "10.00"), (2, 1, "5.00"), (1, 1, "0.00")]
    log = spark.createDataFrame([
        request(1, "promo_apply", 7, code="ten"), request(2, "checkout", 7, "FAILED", two), request(3, "checkout", 7, None, two[:1]),
        request(4, "checkout", 8, "COMPLETED", two), request(5, "checkout", 7, "COMPLETED", two[1:2]), request(6, "checkout", 7, "COMPLETED", two[:1]),
        request(7, "checkout", 7, "PENDING", two), request(8, "checkout", None, "FAILED", two[:1]), request(9, "checkout", None, "COMPLETED", two),
        request(10, "checkout", 7, "FAILED"),
    ], S.REQUESTS)
    promo = {"code": "TEN", "discount_pct": Decimal(10), "status": "active", "remaining": 5}
    promos = spark.createDataFrame([tuple(promo.get(c) for c in S.PROMOS.names)], S.PROMOS)
    got = {r.seq: (r.total, r.products, r.bought_later, r.paid_seq) for r in O.lost_checkouts(log.filter("op = 'checkout'"), log, promos).collect()}
    # goods, 20% VAT and delivery, less the promo of the first attempt
    worth = lambda goods, promo="0": Decimal(goods) * Decimal("1.2") + Decimal(DELIVERY) - Decimal(promo)
    assert got == {2: (worth("25", "2.50"), 2, 2, 5), 3: (worth("20"), 1, 1, 6), 7: (worth("25"), 2, 0, None), 8: (worth("20"), 1, 0, None)}
