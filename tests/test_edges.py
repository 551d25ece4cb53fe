"""Hand-worked edge cases of signups, CSV exports, slugs, stock counts, cart chains and late checkouts."""

from pyspark.sql import functions as F

from atelier.functions.text import strict_slug
from atelier.operators.customers import is_email
from atelier.operators.inventory import stock_count_forms
from atelier.operators.orders import place_orders, read_csv_lines, write_orders_csv


def test_email_rule(spark):
    # made-up addresses for the test
    cases = {
        "a@b.c": True, "a.b@c.d.e": True, "a@b": False, "@b.c": False, "a@@b.c": False, "a@b@c.d": False, "a@.c": False,
        "a@b.": False, "a b@c.d": False, "a@b.c\n": False, "a@b. c": False, "": False, None: False,
    }
    rows = spark.createDataFrame(list(cases.items()), "email string, want boolean")
    assert rows.filter(is_email(F.col("email")) != F.col("want")).collect() == []


def test_stock_count_may_begin_with_space(spark):
    rows = spark.createDataFrame([(1, "stock_count", ' \n{"s": 1}'), (2, "stock_count", "[1]")], "seq long, op string, payload string")
    assert [r.seq for r in stock_count_forms(rows).collect()] == [1]


def test_payloads_are_read_once(spark):
    # made-up checkouts for the test
    payload = '[{"product_id": 5, "quantity": 2, "product_price": "3.50"}]'
    rows = [(1, 7, 9, "COMPLETED", payload), (2, 7, 9, "COMPLETED", "[]"), (3, 8, 9, "PENDING", payload)]
    checkouts = spark.createDataFrame(rows, "seq long, user_id long, address_id long, status string, payload string").withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    out = place_orders(checkouts, spark.createDataFrame([], "order_id string"))
    plans = [out[name]._jdf.queryExecution().optimizedPlan().toString() for name in ("placed", "lines", "rejects")]
    assert [r.seq for r in out["placed"].collect()] == [1]
    assert [(r.seq, r.product_id, r.quantity) for r in out["lines"].collect()] == [(1, 5, 2)]
    assert [(r.seq, r.reason) for r in out["rejects"].collect()] == [(2, "empty cart")]
    assert not any("parse" in plan.lower() for plan in plans)


def test_csv_lines_keep_spaces_quotes_and_breaks(spark, tmp_path):
    # made-up names for the test
    names = {
        "  Bob ": "  Bob ", "": "", None: "", "a,b": '"a,b"', 'the "x"': '"the ""x"""', "two\nlines": '"two\nlines"', "\r\n": '"\r\n"',
        "#1": "#1", "back\\slash": "back\\slash",
    }
    rows = [(f"O{i}", i, name, None, None, None) for i, name in enumerate(names)]
    schema = "order_id string, user_id long, user_name string, status string, total_payable decimal(18,2), created_at timestamp_ntz"
    write_orders_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    got = {r.order_id: r.line for r in read_csv_lines(spark, str(tmp_path / "out")).collect()}
    assert got == {f"O{i}": f"O{i},{i},{text},,," for i, text in enumerate(names.values())}


def test_slug_letters_and_spaces(spark):
    cases = {"sm\u01ffr": "smor", "\u01fdon": "aeon", "red\u00a0hat": "red-hat", " \u2003Caf\u00e9 & bar ": "cafe-and-bar"}
    rows = spark.createDataFrame(list(cases.items()), "title string, want string")
    assert {r.want: r.slug for r in rows.select("want", strict_slug("title").alias("slug")).collect()} == {w: w for w in cases.values()}
