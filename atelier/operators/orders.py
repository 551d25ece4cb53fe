"""Orders: checkout placement, order reads, status changes and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import json as J
from atelier.functions import text as X
from atelier.functions.money import checkout_totals, discounted, line_discount, round2
from atelier.functions.sequence import asof_next, number_rows
from atelier.operators.carts import promo_at_checkout
from atelier.operators.common import count_by, paginate, with_scalars, zero_if_null
from atelier.session import checkpoint_root
from atelier.sources.schemas import MONEY, PCT, TOTAL

LINE_COLUMNS = [
    "seq", "line_no", "user_id", "cart_id", "product_id", "quantity", "price", "discount_pct",
    "size", "colour", "wear_type",
]


def _line(x: Column) -> Column:
    """One element of a cart payload; a field of another JSON type than expected is null."""
    return F.struct(
        J.is_object(x).alias("is_object"),
        *[J.integer_field(x, c).alias(c) for c in ("cart_id", "product_id", "quantity")],
        J.number_field(x, "discount_on_product").alias("discount_on_product"),
        *[J.text_field(x, c).alias(c) for c in ("product_price", "selected_size", "colour", "wear_type_bottom_or_top")],
    )


def _line_ok(x: Column) -> Column:
    return (
        x["product_id"].isNotNull()
        & F.coalesce(x["quantity"].between(1, 2147483647), F.lit(False))
        & x["product_price"].try_cast(MONEY).isNotNull()
    )


def checkout_payloads(checkouts: DataFrame) -> DataFrame:
    """Checkout requests with their typed payload and the reason it cannot be used, if any."""
    reason = (
        F.when(F.col("payload").isNull() | (X.strip_ws("payload") == ""), F.lit("empty payload"))
        .when(F.col("_typed").isNull(), F.lit("not a JSON array"))
        .when(F.size("_typed") == 0, F.lit("empty cart"))
        .when(~F.forall("_typed", lambda x: x["is_object"]), F.lit("line not an object"))
        .when(~F.forall("_typed", _line_ok), F.lit("bad line"))
    )
    typed = F.transform(J.elements(J.json_value("payload")), _line)
    return checkouts.withColumn("_typed", typed).withColumn("reason", reason)


def parse_cart_payloads(checkouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed lines of every valid checkout payload, and one reject row per invalid one."""
    return split_payloads(checkout_payloads(checkouts))


def split_payloads(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines and rejects of checkouts with typed payloads."""
    rejects = parsed.filter(F.col("reason").isNotNull()).select("seq", "user_id", "status", "reason")
    good = parsed.filter(F.col("reason").isNull())
    lines = good.select("seq", "user_id", F.posexplode("_typed").alias("_pos", "x")).select(
        "seq",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "user_id",
        F.col("x.cart_id").alias("cart_id"),
        F.col("x.product_id").alias("product_id"),
        F.col("x.quantity").cast("int").alias("quantity"),
        F.col("x.product_price").try_cast(MONEY).alias("price"),
        F.col("x.discount_on_product").try_cast(PCT).alias("discount_pct"),
        F.col("x.selected_size").alias("size"),
        F.col("x.colour").alias("colour"),
        F.lower("x.wear_type_bottom_or_top").alias("wear_type"),
    )
    return lines, rejects


def max_order_number(orders: DataFrame) -> DataFrame:
    """One row: the largest number after the order prefix, compared as numbers; 0 if none."""
    return orders.agg(F.coalesce(F.max(X.order_number("order_id")), F.lit(0)).cast("bigint").alias("_n"))


def place_orders(checkouts: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Number and split completed checkouts with usable payloads.

    Returns ``placed`` (seq, user_id, address_id, order_number, order_id),
    ``lines`` (their payload lines with the order id) and ``rejects``
    (completed checkouts whose payload cannot be used, with the reason).
    Order numbers continue from the largest existing one without gaps; the
    numbering is bucketed on seq so no single task sorts all checkouts.
    """
    completed = checkouts.filter(F.col("status") == "COMPLETED")
    # Reading payloads is most of the work, and orders, lines and rejects all need them.
    checkpoint_root(checkouts.sparkSession)
    parsed = checkout_payloads(completed).drop("payload").checkpoint()
    lines, rejects = split_payloads(parsed)
    good = parsed.filter(F.col("reason").isNull()).select("seq", "ts", "user_id", "address_id")
    numbered = with_scalars(number_rows(good, ["seq"], name="_k"), max_order_number(orders))
    placed = numbered.select(
        "seq", "ts", "user_id", "address_id", (F.col("_n") + F.col("_k")).alias("order_number")
    ).withColumn("order_id", X.format_order_id("order_number"))
    order_lines = lines.join(placed.select("seq", "order_id"), "seq")
    return {"placed": placed, "lines": order_lines, "rejects": rejects}


def checkout_orders(placed: DataFrame, lines: DataFrame, requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Order headers of placed checkouts, priced from their payload lines with the promo in force."""
    sums = lines.groupBy("seq").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.sum(F.col("price") * F.col("quantity")).alias("_gross"),
        F.sum(line_discount("price", "discount_pct", "quantity")).alias("_discount"),
    )
    with_pct = promo_at_checkout(placed.select("seq", "user_id"), requests, promos)
    t = checkout_totals(F.col("_gross"), F.col("_discount"), F.col("promo_pct"))
    return (
        placed.join(sums, "seq")
        .join(with_pct.select("seq", "promo_pct"), "seq", "left")
        .select(
            "seq", "order_id", "user_id", "address_id", "lines",
            t["gross"].alias("gross"), t["discount"].alias("discount"), t["subtotal"].alias("subtotal"),
            t["promo"].alias("promo"), t["vat"].alias("vat"), t["delivery"].alias("delivery"),
            t["total"].alias("total_payable"), F.lit("order placed").alias("status"),
        )
    )


def checkout_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines of placed checkouts, freezing price, discount, size and colour."""
    return lines.select(
        "order_id", "line_no", "seq", "user_id", "product_id", "cart_id", "quantity", "price",
        "discount_pct", "size", "colour", "wear_type",
    )


def clear_ordered_cart(cart: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the cart lines an order took, matched by line id and owner."""
    taken = lines.filter(F.col("cart_id").isNotNull()).select(F.col("cart_id").alias("id"), "user_id")
    return cart.join(taken, ["id", "user_id"], "left_anti")


def order_headers_rows(headers: DataFrame, ts: DataFrame | None = None) -> DataFrame:
    """Placed headers shaped as rows of the orders table."""
    cols = headers
    if ts is not None:
        cols = cols.join(ts, "seq", "left")
    return cols.select(
        "order_id", "user_id", F.lit(None).cast("string").alias("user_name"), "address_id",
        "gross", "discount", "subtotal", "vat", "delivery", "total_payable", "status",
        F.col("ts").alias("created_at"), F.col("ts").alias("last_updated_at"),
    )


def order_item_rows(lines: DataFrame, first_id: DataFrame) -> DataFrame:
    """Placed lines shaped as rows of the order lines table, with new ids after ``first_id``."""
    numbered = with_scalars(number_rows(lines, ["seq", "line_no"], name="_k"), first_id)
    return numbered.select(
        (F.col("_m") + F.col("_k")).alias("id"), "order_id", "user_id",
        F.lit(None).cast("string").alias("user_name"), "product_id", "quantity", "price",
        "discount_pct", "size", "colour", F.lit(None).cast("int").alias("stars"),
        F.lit(None).cast("string").alias("review"), F.lit(False).alias("is_reviewed"),
        F.lit(None).cast("boolean").alias("is_approved"), F.col("ts").alias("created_at"),
    )


# ---------------------------------------------------------------- reads


def order_eligibility(orders: DataFrame, as_of: str, return_days: int = 15) -> DataFrame:
    """Returnable and cancellable flags by status and whole 24-hour days since the last update."""
    micros = F.timestamp_diff("MICROSECOND", F.col("last_updated_at"), F.lit(as_of).cast("timestamp_ntz"))
    days = F.floor(micros / F.lit(86_400_000_000.0)).cast("bigint")
    df = orders.select("order_id", "status", days.alias("days_since_update"))
    returnable = F.coalesce((F.col("status") == "shipped") & (F.col("days_since_update") < return_days), F.lit(False))
    cancellable = F.coalesce(F.col("status").isin("order placed", "processing", "out for delivery"), F.lit(False))
    return df.select("order_id", "status", "days_since_update", returnable.alias("returnable"),
                     cancellable.alias("cancellable"))


def order_headers(orders: DataFrame, addresses: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with their delivery address (inner join) and the account email."""
    addr = addresses.select(
        F.col("id").alias("address_id"), F.col("name").alias("address_name"), "full_address", "city", "postcode"
    )
    mail = users.select(F.col("id").alias("user_id"), "email")
    return (
        orders.join(addr, "address_id")
        .join(mail, "user_id", "left")
        .select(
            "order_id", "user_id", "status", "total_payable",
            F.date_format("created_at", "MMMM d, yyyy").alias("order_date"),
            "address_name", "full_address", "city", "postcode", "email",
        )
    )


def order_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product data; unit price and amount rounded from the exact value."""
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "main_image")
    net = discounted("price", "discount_pct")
    return order_items.join(prods, "product_id").select(
        "id", "order_id", "product_id", "product_name", "main_image", "quantity", "size", "colour",
        round2(net, MONEY).alias("unit_price"),
        round2(net * F.col("quantity"), TOTAL).alias("amount"),
    )


def order_list(orders: DataFrame, addresses: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders with their address city and the number of lines, zero when none."""
    lines = count_by(order_items, ["order_id"], "lines")
    addr = addresses.select(F.col("id").alias("address_id"), "city")
    return (
        orders.join(addr, "address_id")
        .join(lines, "order_id", "left")
        .select("order_id", "user_id", "status", "total_payable", "created_at", "city", zero_if_null("lines"))
    )


def order_history(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's orders by ascending number, with nested lines and a first-line preview.

    The position is numbered inside (user, number bucket) partitions, so a
    reseller with a huge history is not sorted in one task.
    """
    names = products.select(F.col("id").alias("product_id"), "name")
    items = (
        order_items.join(names, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("id", "product_id", "name", "quantity", "price", "size"))
            ).alias("items")
        )
    )
    numbered = number_rows(
        orders.select("user_id", "order_id", "status", "total_payable").withColumn(
            "_num", F.coalesce(X.order_number("order_id"), F.lit(-1))
        ),
        ["_num", "order_id"],
        name="position",
        by=["user_id"],
    )
    out = numbered.join(items, "order_id", "left").withColumn(
        "items", F.coalesce("items", F.array().cast(items.schema["items"].dataType))
    )
    return out.select(
        "user_id", "order_id", F.col("position").cast("int").alias("position"), "status", "total_payable",
        "items", F.get("items", 0)["product_id"].alias("preview_product_id"),
        F.get("items", 0)["name"].alias("preview_name"),
    )


def order_gross_totals(order_items: DataFrame) -> DataFrame:
    """Sum of quantity times frozen list price per order, and its line count."""
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("decimal(28,2)").alias("gross"),
    )


def lookup_orders_by_owner(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Orders named by member status requests that belong to the requesting user."""
    keys = requests.filter((F.col("op") == "order_status") & (F.col("channel") == "member")).select(
        "order_id", "user_id"
    ).distinct()
    return orders.join(keys, ["order_id", "user_id"], "left_semi").select(
        "order_id", "user_id", "status", "created_at"
    )


def status_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("op") == "order_status")


def acting_statuses(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Status requests that change an order: (order_id, seq, status, channel, user_id, ts).

    Staff may name any order, members their own. An order with a
    ``placed_seq`` exists only after that request.
    """
    reqs = status_requests(requests).filter(F.col("status") != "")
    placed = F.col("placed_seq") if "placed_seq" in orders.columns else F.lit(None).cast("bigint")
    held = orders.select("order_id", F.col("user_id").alias("_owner"), placed.alias("_placed"))
    may = (F.col("channel") == "staff") | ((F.col("channel") == "member") & (F.col("user_id") == F.col("_owner")))
    exists = F.col("_placed").isNull() | (F.col("seq") > F.col("_placed"))
    return reqs.join(held, "order_id").filter(may & exists).select("order_id", "seq", "status", "channel", "user_id", "ts")


def changed_statuses(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Only the orders that a status request acts on, with their new status and stamp.

    The last acting request by seq decides the status, the last one of staff
    the time of the update.
    """
    staff_seq = F.when(F.col("channel") == "staff", F.col("seq"))
    last = acting_statuses(orders, requests).groupBy("order_id").agg(
        F.max_by("status", "seq").alias("_status"),
        F.max_by(F.struct("ts"), staff_seq).alias("_stamp"),
    )
    stamp = F.when(F.col("_stamp").isNotNull(), F.col("_stamp.ts")).otherwise(F.col("last_updated_at"))
    changed = orders.join(last, "order_id").withColumns({"status": F.col("_status"), "last_updated_at": stamp})
    return changed.select(*orders.columns)


def rejected_statuses(requests: DataFrame) -> DataFrame:
    """Status requests without a status, whoever sent them."""
    empty = F.col("status").isNull() | (F.col("status") == "")
    return status_requests(requests).filter(empty).select("seq", "order_id", F.lit("empty status").alias("reason"))


def apply_order_status(orders: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply status changes and return (orders with all their columns, rejected requests)."""
    changed = changed_statuses(orders, requests)
    kept = orders.join(changed.select("order_id"), "order_id", "left_anti").select(*orders.columns)
    return kept.unionByName(changed), rejected_statuses(requests)


def order_status_history(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Every status of every order: step 0 as stored, then one step for each acting request.

    The steps of an order are numbered inside (order, seq bucket) partitions,
    so even an order with a huge history is no single task.
    """
    steps = number_rows(acting_statuses(orders, requests), ["seq"], name="step", by=["order_id"])
    stored = orders.select(
        "order_id", F.lit(0).alias("step"), "status", F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("set_by"), F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("timestamp_ntz").alias("set_at"),
    )
    return stored.unionByName(steps.select(
        "order_id", F.col("step").cast("int").alias("step"), "status", "seq", F.col("channel").alias("set_by"),
        "user_id", F.col("ts").alias("set_at"),
    ))


def audit_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Stored order totals minus those computed from the order's own lines.

    Lines are summed per order before the join, and the join keeps headers
    without lines and lines without a header.
    """
    whole = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    zero = F.lit(0).cast("decimal(12,2)")
    sums = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(whole, F.col("price") * F.col("quantity"))).alias("_gross"),
        F.sum(F.when(whole, line_discount("price", "discount_pct", "quantity"))).alias("_discount"),
    )
    t = checkout_totals(F.coalesce("_gross", zero), F.coalesce("_discount", zero))
    joined = orders.withColumn("has_header", F.lit(True)).join(sums, "order_id", "full")
    diffs = {"gross": "gross", "discount": "discount", "subtotal": "subtotal", "vat": "vat", "total_payable": "total"}
    return joined.select(
        "order_id", F.coalesce("has_header", F.lit(False)).alias("has_header"), zero_if_null("_lines").alias("lines"),
        t["total"].alias("due"),
        *[(F.col(c) - t[k]).cast(TOTAL).alias(f"{k}_diff") for c, k in diffs.items()],
    )


def latest_status_request(requests: DataFrame) -> DataFrame:
    """The highest-seq status request per order; its time plays no part."""
    reqs = status_requests(requests).filter(F.col("order_id").isNotNull())
    last = reqs.groupBy("order_id").agg(
        F.max_by(F.struct("seq", "ts", "channel", "user_id", "status"), "seq").alias("_r")
    )
    return last.select("order_id", "_r.seq", "_r.ts", "_r.channel", "_r.user_id", "_r.status")


def paginate_orders(orders: DataFrame, page: int, size: int = 10) -> DataFrame:
    """One page of orders, newest first, ties by order id."""
    order = [F.col("created_at").desc(), F.col("order_id").asc()]
    return paginate(orders.select("order_id", "created_at", "status"), order, page, size).select(
        "serial", "order_id", "created_at", "status", "pages"
    )


def order_confirmation(
    headers: DataFrame, lines: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Newly placed orders with their address and nested lines, as the confirmation shows."""
    names = products.select(F.col("id").alias("product_id"), "name")
    items = (
        lines.join(names, "product_id", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "product_id", "name", "quantity", "price", "size"))).alias("_i"))
        .select(
            "order_id",
            F.transform(
                "_i",
                lambda r: F.struct(
                    r["product_id"].alias("product_id"), r["name"].alias("name"),
                    r["quantity"].alias("quantity"), r["price"].alias("price"), r["size"].alias("size"),
                ),
            ).alias("items"),
        )
    )
    addr = addresses.select(F.col("id").alias("address_id"), "city", "full_address")
    return (
        headers.join(addr, "address_id", "left")
        .join(items, "order_id", "left")
        .select("order_id", "user_id", "total_payable", "city", "full_address", "items")
    )


def search_rows(orders: DataFrame, term: str) -> DataFrame:
    """Orders whose whole row, as tab-joined text, contains the term ignoring case."""
    cols = ["order_id", "user_id", "user_name", "status", "total_payable"]
    text = F.lower(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]))
    return orders.filter(F.instr(text, F.lit(term.lower())) > 0).select(*cols)


def export_rows(orders: DataFrame) -> DataFrame:
    """The staff order list as the text columns of its CSV export."""
    return orders.select(
        "order_id",
        F.col("user_id").cast("string").alias("user_id"),
        "user_name",
        "status",
        F.col("total_payable").cast("string").alias("total_payable"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
    )


# Spaces stay as they are; null and empty text are both an empty field.
_CSV = {
    "header": False, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n",
}


def write_orders_csv(orders: DataFrame, path: str) -> None:
    """Write the order list as header-less CSV; fields with commas, quotes or breaks are quoted."""
    export_rows(orders).write.mode("overwrite").options(**_CSV).csv(path)


def read_csv_lines(spark, path: str) -> DataFrame:
    """Read an exported CSV folder back as (order_id, line); a field may hold line breaks."""
    fields = ["order_id", "user_id", "user_name", "status", "total_payable", "created_at"]
    rows = spark.read.options(**_CSV, multiLine=True).schema(", ".join(f"{f} string" for f in fields)).csv(path)
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    spelled = [F.when(F.col(f).rlike('[,"\r\n]'), quoted(F.col(f))).otherwise(F.coalesce(f, F.lit(""))) for f in fields]
    return rows.select("order_id", F.concat_ws(",", *spelled).alias("line"))


# Products of one order that a task pairs with as many others.
BASKET_PART = 1000


def bought_together(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Products that share orders, the most frequent partner first.

    A basket is the set of existing products in one order. Its products are
    dealt out to parts, and every two parts are paired on their own, so a huge
    order makes many tasks of bounded size instead of one.
    """
    existing = products.select(F.col("id").alias("product_id"))
    held = order_items.select("order_id", "product_id").distinct().join(existing, "product_id", "left_semi")
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("_parts"))
    own = F.pmod(F.xxhash64("product_id"), F.col("_parts")).cast("int")
    dealt = held.join(sizes, "order_id").withColumn("_own", own)
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    left = dealt.select("order_id", "product_id", F.col("_own").alias("_a"), every.alias("_b"))
    right = dealt.select("order_id", F.col("product_id").alias("other_id"), F.col("_own").alias("_b"), every.alias("_a"))
    pairs = left.join(right, ["order_id", "_a", "_b"]).filter(F.col("product_id") < F.col("other_id"))
    counts = count_by(pairs, ["product_id", "other_id"], "baskets")
    both = counts.unionByName(counts.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "baskets"))
    order = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "other_id")
    return both.join(count_by(held, ["product_id"], "_orders"), "product_id").select(
        "product_id", "other_id", "baskets", (F.col("baskets") / F.col("_orders")).alias("share"), F.row_number().over(order).alias("rank")
    )


def return_rates(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold, cancelled and returned of each product size, and what the returns cost.

    The order's status decides about all of its lines. Lines are summed per
    order, product and size before they meet their order, and the refund is
    rounded once, after it is summed exactly.
    """
    # price times percent paid, in hundredths
    paid = F.col("price") * (F.lit(100).cast(PCT) - F.coalesce("discount_pct", F.lit(0).cast(PCT)))
    lines = order_items.groupBy("order_id", "product_id", X.norm_key("size").alias("size")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.sum((paid * F.col("quantity")).cast("decimal(32,4)")).alias("paid")
    )
    status = F.lower("status")
    known = lines.join(orders.select("order_id", status.alias("status")), "order_id")
    cancelled, returned = F.col("status") == "cancelled by user", F.col("status") == "returned by user"
    units = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("units"))), F.lit(0)).cast("bigint")
    sums = known.groupBy("product_id", "size").agg(
        units(F.coalesce(~cancelled, F.lit(True))).alias("sold"), units(cancelled).alias("cancelled"), units(returned).alias("returned"),
        F.coalesce(F.sum(F.when(returned, F.col("paid"))), F.lit(0)).cast("decimal(34,4)").alias("paid"),
    )
    refund = F.round(F.col("paid") * F.lit("0.01").cast("decimal(2,2)"), 2).cast("decimal(28,2)")
    rate = F.when(F.col("sold") > 0, F.col("returned") / F.col("sold"))
    return sums.select("product_id", "size", "sold", "cancelled", "returned", rate.alias("return_rate"), refund.alias("refund"))


def lost_checkouts(checkouts: DataFrame, requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Checkouts whose payment failed or stayed pending, their worth, and what was bought later.

    Each product of such a checkout looks for the customer's next completed
    checkout that holds it, whatever the size. Several attempts may be settled
    by one later order. Customers who weren't signed in have no later orders.
    """
    paid = F.coalesce(F.col("status") == "COMPLETED", F.lit(False))
    lost = checkouts.filter(~paid)
    lines, _ = parse_cart_payloads(lost)
    headers = lost.select("seq", F.lit(None).cast("string").alias("order_id"), "user_id", "address_id")
    totals = checkout_orders(headers, lines, requests, promos).select("seq", "total_payable")

    bought, _ = parse_cart_payloads(checkouts.filter(paid & F.col("user_id").isNotNull()))
    key = ["seq", "user_id", "product_id"]
    later = asof_next(lines.select(*key).distinct(), bought.select(*key).distinct(), ["user_id", "product_id"], [], name="later")
    found = later.groupBy("seq").agg(
        F.count(F.lit(1)).alias("products"), F.count("later").alias("bought_later"), F.min("later.seq").alias("paid_seq")
    )
    return lost.select("seq", "user_id", F.col("ts").alias("at"), "status").join(totals, "seq").join(found, "seq").select(
        "seq", "user_id", "at", "status", F.col("total_payable").alias("total"), "products", "bought_later", "paid_seq"
    )
