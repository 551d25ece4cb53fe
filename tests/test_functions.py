"""Hand-worked cases for the column helpers and small operators."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from atelier.functions import text as X
from atelier.functions.money import sale_price
from atelier.functions.sequence import asof_next, asof_previous, number_rows
from atelier.operators import carts as K
from atelier.operators import customers as U
from atelier.operators import inventory as I
from atelier.operators import orders as O
from atelier.sources import schemas as S


def test_sale_price_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.01"), Decimal("50.00")), (Decimal("10.00"), None)], "price decimal(12,2), discount_pct decimal(5,2)")
    assert [r[0] for r in df.select(sale_price()).collect()] == [Decimal("1.01"), Decimal("10.00")]


def test_strict_slug(spark):
    df = spark.createDataFrame([("Men's Slim-Fit Tee & Cap",), ("  Café  Straße ",), (None,)], "t string")
    got = [r[0] for r in df.select(X.strict_slug("t")).collect()]
    assert got == ["mens-slim-fit-tee-and-cap", "cafe-strasse", None]


def test_form_quantity(spark):
    vals = ["3", " 12 ", "0", "-1", "3.5", "abc", "", None, "+4"]
    df = spark.createDataFrame([(v,) for v in vals], "q string")
    assert [r[0] for r in df.select(X.form_quantity("q")).collect()] == [3, 10, 1, 1, 1, 1, 1, 1, 4]


def test_order_ids(spark):
    df = spark.createDataFrame([(1,), (999999,), (1000000,)], "n long")
    got = [r[0] for r in df.select(X.format_order_id("n")).collect()]
    assert got == ["ALOI000001", "ALOI999999", "ALOI1000000"]
    ids = spark.createDataFrame([("ALOI000010",), ("ALOI999",), ("X12",)], "order_id string")
    assert [r[0] for r in ids.select(X.order_number("order_id")).collect()] == [10, 999, None]


def _cart_case(spark):
    products = spark.createDataFrame(
        [(1, Decimal("40.00"), Decimal("10.00"), "top"), (2, Decimal("59.99"), Decimal("15.00"), "shoes"),
         (3, Decimal("20.00"), None, "belt"), (4, Decimal("15.00"), Decimal("0.00"), "wallet")],
        "id long, price decimal(12,2), discount_pct decimal(5,2), wear_type string",
    )
    stock = spark.createDataFrame(
        [(1, "m", "top", 3, 1), (2, "9", "shoes", 4, 4), (3, "l", "belt", 3, 0), (3, "m", "belt", 2, 3)],
        S.STOCK,
    )
    cart = spark.createDataFrame(
        [(1, 7, 1, "M", 2, None), (2, 7, 2, "9", 1, None), (3, 7, 3, "L", 1, None), (4, 7, 4, "S", 1, None)],
        S.CART,
    )
    return products, stock, cart


def test_member_cart_pricing(spark):
    products, stock, cart = _cart_case(spark)
    none = spark.createDataFrame([], "user_id long, discount_pct decimal(5,2)")
    r = K.price_member_carts(cart, products, stock, none).collect()[0]
    assert (r.lines, r.priced_lines) == (4, 2)
    assert (r.gross, r.discount, r.subtotal, r.promo, r.vat, r.total) == (
        Decimal("139.99"), Decimal("17.00"), Decimal("122.99"), Decimal("0.00"), Decimal("24.60"), Decimal("172.59"))
    promo = spark.createDataFrame([(7, Decimal("10.00"))], "user_id long, discount_pct decimal(5,2)")
    r = K.price_member_carts(cart, products, stock, promo).collect()[0]
    assert (r.promo, r.total) == (Decimal("12.30"), Decimal("160.29"))
    avail = {x.id: x.in_stock for x in K.cart_availability(cart, products, stock).collect()}
    assert avail == {1: True, 2: True, 3: True, 4: False}


def test_guest_cart_pricing(spark):
    products, _, cart = _cart_case(spark)
    guest = cart.select(F.lit("s1").alias("session_id"), "product_id", "quantity")
    r = K.price_guest_carts(guest, products).collect()[0]
    assert (r.gross, r.subtotal, r.vat, r.total) == (
        Decimal("174.99"), Decimal("157.99"), Decimal("31.60"), Decimal("214.59"))


def test_size_summary_skips_unknown_quantities(spark):
    products = spark.createDataFrame([(9, "wallet")], "id long, wear_type string")
    stock = spark.createDataFrame([(9, "s", "wallet", 1, 2), (9, "m", "wallet", 2, None), (9, "l", "wallet", 3, 0)], S.STOCK)
    assert I.size_summary(products, stock, ["wallet"]).collect()[0].sizes == "s:2:l:0"


def test_stock_wide_round_trip(spark):
    stock = spark.createDataFrame([(5, "7", "shoes", 2, 1), (5, "9", "shoes", 4, None), (6, "13", "shoes", 8, 0)], S.STOCK)
    wide = I.stock_wide(stock, "shoes")
    back = I.wide_to_long(wide, "shoes")
    present = back.join(stock.select("product_id", "size"), ["product_id", "size"], "left_semi")
    assert sorted(present.collect()) == sorted(stock.select(*back.columns).collect())


def test_order_eligibility_counts_whole_days(spark):
    orders = spark.createDataFrame(
        [("A", "shipped", dt.datetime(2025, 12, 16, 13, 0)), ("B", "shipped", dt.datetime(2025, 12, 16, 12, 0)),
         ("C", "Shipped", dt.datetime(2025, 12, 30, 0, 0)), ("D", "processing", None)],
        "order_id string, status string, last_updated_at timestamp_ntz",
    )
    got = {r.order_id: (r.days_since_update, r.returnable, r.cancellable)
           for r in O.order_eligibility(orders, "2025-12-31 12:00:00").collect()}
    assert got == {"A": (14, True, False), "B": (15, False, False), "C": (1, False, False), "D": (None, False, True)}


def test_signups_to_date_week_crosses_new_year(spark):
    users = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 29, 9)), (2, dt.datetime(2024, 12, 30, 9)), (3, dt.datetime(2025, 1, 2, 9)), (4, None)],
        "id long, created_at timestamp_ntz",
    )
    r = U.signups_to_date(users, "2025-01-02 12:00:00").collect()[0]
    assert (r.signups_month, r.signups_week, r.signups_day) == (1, 2, 1)
    days = {x.day: x.signups for x in U.signups_by_day(users, "2025-01-02 12:00:00").collect()}
    assert days == {dt.date(2024, 12, 29): 1, dt.date(2024, 12, 30): 1, dt.date(2025, 1, 2): 1}


def test_payload_validation(spark):
    # Made-up checkout payloads, one per way a payload can be unusable.
    payloads = [
        (1, '[{"product_id": 3, "quantity": 2, "product_price": "10.50", "discount_on_product": 12.5, "cart_id": 5}]'),
        (2, '[{"product_id": "x"}]'), (3, '[{"product_id": 3'), (4, ""), (5, None), (6, "[]"),
        (7, '{"product_id": 3, "quantity": 2, "product_price": "1"}'), (8, "[1, 2]"),
        (9, '[{"product_id": 3.5, "quantity": 2, "product_price": "10.50"}]'),
        (10, '[{"product_id": 3, "quantity": 0, "product_price": "10.50"}]'),
    ]
    df = spark.createDataFrame([(s, 1, p) for s, p in payloads], "seq long, user_id long, payload string")
    lines, rejects = O.parse_cart_payloads(df.withColumn("status", F.lit("COMPLETED")))
    assert [r.seq for r in lines.collect()] == [1]
    line = lines.collect()[0]
    assert (line.line_no, line.cart_id, line.price, line.discount_pct) == (1, 5, Decimal("10.50"), Decimal("12.50"))
    assert sorted(r.seq for r in rejects.collect()) == list(range(2, 11))


def test_toggle_parity(spark):
    favs = spark.createDataFrame([(1, 1)], S.FAVORITES)
    reqs = spark.createDataFrame(
        [(s, "fav_toggle", 2, 9) for s in (1, 2, 3)] + [(4, "fav_toggle", 1, 1)],
        "seq long, op string, user_id long, product_id long",
    )
    assert sorted(tuple(r) for r in K.toggle_favorites(favs, reqs).collect()) == [(2, 9)]


def test_number_rows_is_gap_free_per_group(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, 3]), s) for s in rnd.sample(range(0, 5_000_000), 400)]
    df = spark.createDataFrame(rows, "g long, seq long")
    got = number_rows(df, ["seq"], name="k", by=["g"], width=1 << 16).collect()
    for g in (1, 2, 3):
        mine = sorted((r.seq, r.k) for r in got if r.g == g)
        assert [k for _, k in mine] == list(range(1, len(mine) + 1))


def test_asof_matches_brute_force(spark):
    rnd = random.Random(11)
    events = [(rnd.choice("ab"), s) for s in rnd.sample(range(0, 3_000_000), 300)]
    marks = [(rnd.choice("ab"), s, s * 10) for s in rnd.sample(range(0, 3_000_000), 60)]
    ev = spark.createDataFrame(events, "k string, seq long")
    mk = spark.createDataFrame(marks, "k string, seq long, v long")
    prev = {(r.k, r.seq): (r.p.seq if r.p else None) for r in asof_previous(ev, mk, ["k"], ["v"], name="p", width=1 << 15).collect()}
    nxt = {(r.k, r.seq): (r.n.seq if r.n else None) for r in asof_next(ev, mk, ["k"], ["v"], name="n", width=1 << 15).collect()}
    for k, s in events:
        before = [m for mk_, m, _ in marks if mk_ == k and m < s]
        after = [m for mk_, m, _ in marks if mk_ == k and m > s]
        assert prev[(k, s)] == (max(before) if before else None)
        assert nxt[(k, s)] == (min(after) if after else None)
