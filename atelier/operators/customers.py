"""Customers and the back-office figures: signups, addresses, KPIs and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import text as X
from atelier.functions.sequence import number_rows
from atelier.operators.common import count_by, with_scalars, zero_if_null
from atelier.sources.schemas import ADDRESSES, USERS

SUM28 = "decimal(28,2)"

SIGNUP = "struct<email:string,name:string,family_name:string,provider:string,password_length:int>"
ADDRESS_FORM = (
    "struct<name:string,phone:string,email:string,pincode:string,address:string,locality:string,"
    "city:string,state:string,address_type:string,checkbox:string>"
)


def is_email(email) -> F.Column:
    """Exactly one ``@`` after a non-empty part, a dot inside what follows it, and no white space at all."""
    parts = F.split(email, "@")
    host = F.get(parts, F.lit(1))
    inside = F.substr(host, F.lit(2), F.greatest(F.char_length(host) - 2, F.lit(0)))
    shape = (F.size(parts) == 2) & (F.get(parts, F.lit(0)) != "") & F.contains(inside, F.lit("."))
    return F.coalesce(shape & ~email.rlike(r"(?U)\s"), F.lit(False))


def _ts(as_of: str) -> F.Column:
    return F.lit(as_of).cast("timestamp_ntz")


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, VAT and order count over all orders of every status."""
    return orders.agg(
        F.coalesce(F.sum("total_payable"), F.lit(0)).cast(SUM28).alias("revenue"),
        F.sum("vat").cast(SUM28).alias("vat"),
        F.count(F.lit(1)).alias("orders"),
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Number of users with more than one order."""
    per_user = count_by(orders, ["user_id"], "_n")
    return per_user.agg(F.count_if(F.col("_n") > 1).alias("repeat_customers"))


def signups_by_day(users: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Signups per day from midnight ``days`` before ``as_of``'s date onward; no upper bound."""
    start = F.date_sub(F.to_date(_ts(as_of)), days).cast("timestamp_ntz")
    return (
        users.filter(F.col("created_at") >= start)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def signups_to_date(users: DataFrame, as_of: str) -> DataFrame:
    """Signups in the calendar month, Monday-based week and day of ``as_of``, in one scan."""
    now = _ts(as_of)
    c = F.col("created_at")
    return users.agg(
        F.count_if(F.date_trunc("month", c) == F.date_trunc("month", now)).alias("signups_month"),
        F.count_if(F.date_trunc("week", c) == F.date_trunc("week", now)).alias("signups_week"),
        F.count_if(F.to_date(c) == F.to_date(now)).alias("signups_day"),
    )


def sales_dashboard(orders: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """The dashboard row: KPIs, repeat customers and signups to date."""
    return with_scalars(with_scalars(sales_kpis(orders), repeat_customers(orders)), signups_to_date(users, as_of))


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Orders, revenue and VAT per day, with cancelled and returned orders counted apart."""
    st = F.lower("status")
    return (
        orders.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_payable").cast(SUM28).alias("revenue"),
            F.sum("vat").cast(SUM28).alias("vat"),
            F.count_if(st == "cancelled by user").alias("cancelled"),
            F.count_if(st == "returned by user").alias("returned"),
        )
    )


def signups(requests: DataFrame) -> DataFrame:
    """Signup requests with their payload fields."""
    return requests.filter(F.col("op") == "signup").withColumn("_p", F.from_json("payload", SIGNUP)).select(
        "seq", "ts", F.col("_p.email").alias("email"), F.col("_p.name").alias("name"),
        F.col("_p.family_name").alias("family_name"), F.col("_p.provider").alias("provider"),
        F.col("_p.password_length").alias("password_length"),
    )


def validate_signups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The first rule each signup fails, or null when accepted.

    An email is taken when a user has it (trimmed, lower-cased) or an
    earlier signup with it was accepted; among signups that pass the first
    two rules with an untaken email, the earliest per email is accepted and
    the rest fail, so the sequential rule is one aggregate.
    """
    s = signups(requests).withColumn("_e", X.norm_key("email"))
    shape = is_email(F.col("email"))
    pw = (F.col("provider") == "local") & ~F.coalesce(F.col("password_length").between(6, 16), F.lit(False))
    s = s.withColumn("_rule", F.when(~shape, F.lit("bad_email")).when(pw, F.lit("bad_password")))
    known = users.select(X.norm_key("email").alias("_e")).distinct().withColumn("_known", F.lit(True))
    s = s.join(known, "_e", "left")
    firsts = (
        s.filter(F.col("_rule").isNull() & F.col("_known").isNull())
        .groupBy("_e")
        .agg(F.min("seq").alias("_first"))
    )
    s = s.join(firsts, "_e", "left")
    taken = F.col("_known") | (F.col("_first").isNotNull() & (F.col("seq") != F.col("_first")))
    result = F.when(F.col("_rule").isNotNull(), F.col("_rule")).when(
        F.coalesce(taken, F.lit(False)), F.lit("already_registered")
    )
    return s.select("seq", "ts", "email", "name", "family_name", "provider", result.alias("result"))


def register_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """New users for accepted signups, numbered after the largest user id in seq order."""
    ok = validate_signups(requests, users).filter(F.col("result").isNull())
    name = F.when(
        F.col("provider") == "google",
        F.when(F.col("family_name").isNotNull(), F.concat_ws(" ", "name", "family_name")).otherwise(F.col("name")),
    ).otherwise(F.col("name"))
    name = F.when(name.isNull() | (name == ""), F.lit("Anonymous")).otherwise(name)
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_m"))
    numbered = with_scalars(number_rows(ok, ["seq"], name="_k"), top)
    return numbered.select(
        "seq", (F.col("_m") + F.col("_k")).alias("id"), "email", name.alias("name"),
        F.col("provider").isin("google", "facebook").alias("verified"), F.col("ts").alias("created_at"),
    )


def user_rows(registered: DataFrame) -> DataFrame:
    """Registered signups as rows of the users table."""
    none = F.lit(None).cast("string")
    rows = registered.withColumns({"phone": none, "alt_phone": none, "status": F.lit("active")})
    return rows.select(*USERS.fieldNames())


def default_address(addresses: DataFrame) -> DataFrame:
    """Each user's smallest address id, its city and postcode, and the address count."""
    return addresses.groupBy("user_id").agg(
        F.min_by(F.struct("id", "city", "postcode"), "id").alias("_d"),
        F.count(F.lit(1)).alias("addresses"),
    ).select(
        "user_id", F.col("_d.id").alias("default_address_id"), F.col("_d.city").alias("city"),
        F.col("_d.postcode").alias("postcode"), "addresses", (F.col("addresses") <= 1).alias("may_add_more"),
    )


def _form_columns(form: str) -> list[F.Column]:
    p = F.col(form)
    return [
        p["name"].alias("name"), p["phone"].alias("phone"), p["email"].alias("email"),
        p["pincode"].alias("postcode"), p["address"].alias("full_address"), p["locality"].alias("locality"),
        p["city"].alias("city"), p["state"].alias("state"), p["address_type"].alias("address_type"),
        F.coalesce(p["checkbox"] == "on", F.lit(False)).alias("billing_same"),
    ]


FORM_FIELDS = ["name", "phone", "email", "postcode", "full_address", "locality", "city", "state",
               "address_type", "billing_same"]


def upsert_addresses(addresses: DataFrame, requests: DataFrame, id_base: DataFrame | None = None) -> DataFrame:
    """Apply address saves and deletes in seq order.

    Ids of new addresses follow ``id_base`` (one row ``_m``), by default the
    largest existing id. An address exists
    from its insert (or always, for the snapshot) until its first delete;
    saves naming it in that span overwrite the form columns, the last one
    winning. Requests outside the span do nothing.
    """
    cols = [f.name for f in ADDRESSES.fields]
    reqs = requests.filter(F.col("op").isin("address_save", "address_delete")).withColumn(
        "_f", F.from_json("payload", ADDRESS_FORM)
    )
    inserts = reqs.filter((F.col("op") == "address_save") & F.col("address_id").isNull())
    top = id_base if id_base is not None else addresses.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_m"))
    new = with_scalars(number_rows(inserts, ["seq"], name="_k"), top).select(
        (F.col("_m") + F.col("_k")).alias("id"), "user_id", *_form_columns("_f"),
        F.lit(None).cast("string").alias("country"), F.col("ts").alias("created_at"),
        F.col("seq").alias("_born"),
    )
    universe = addresses.withColumn("_born", F.lit(None).cast("bigint")).select(*cols, "_born").unionByName(
        new.select(*cols, "_born")
    )
    born = universe.select("id", "_born")
    named = reqs.filter(F.col("address_id").isNotNull()).select(
        F.col("address_id").alias("id"), "seq", "op", "_f"
    ).join(born, "id").filter(F.col("_born").isNull() | (F.col("seq") > F.col("_born")))
    deleted = named.filter(F.col("op") == "address_delete").groupBy("id").agg(F.min("seq").alias("_del"))
    saves = named.filter(F.col("op") == "address_save").join(deleted, "id", "left").filter(
        F.col("_del").isNull() | (F.col("seq") < F.col("_del"))
    )
    last = saves.groupBy("id").agg(F.max_by(F.struct(*_form_columns("_f")), "seq").alias("_s"))
    out = universe.join(deleted, "id", "left_anti").join(last, "id", "left")
    hit = F.col("_s").isNotNull()
    return out.select(
        *[
            F.when(hit, F.col("_s")[c]).otherwise(F.col(c)).alias(c) if c in FORM_FIELDS else F.col(c)
            for c in cols
        ]
    )


def customer_summary(
    users: DataFrame, orders: DataFrame, cart: DataFrame, favorites: DataFrame, addresses: DataFrame
) -> DataFrame:
    """One row per user: orders, spending, order dates, basket, wishlist and default address."""
    o = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_payable").cast(SUM28).alias("spent"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    c = count_by(cart, ["user_id"], "cart_lines")
    f = favorites.select("user_id", "product_id").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("favorites")
    )
    a = addresses.groupBy("user_id").agg(F.min("id").alias("default_address_id"))
    return (
        users.select(F.col("id").alias("user_id"), X.norm_key("email").alias("email"))
        .join(o, "user_id", "left")
        .join(c, "user_id", "left")
        .join(f, "user_id", "left")
        .join(a, "user_id", "left")
        .select(
            "user_id", "email", zero_if_null("orders"),
            F.coalesce("spent", F.lit(0).cast(SUM28)).alias("spent"),
            "first_order_at", "last_order_at", zero_if_null("cart_lines"), zero_if_null("favorites"),
            "default_address_id",
        )
    )


def product_performance(
    products: DataFrame, order_items: DataFrame, cart: DataFrame, favorites: DataFrame
) -> DataFrame:
    """One row per product: units, gross, orders, approved reviews, cart lines, wishlist users."""
    approved = F.col("is_approved") & F.col("stars").isNotNull()
    items = order_items.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast(SUM28).alias("gross"),
        F.count_if(approved).alias("approved_reviews"),
        F.sum(F.when(approved, F.col("stars"))).alias("_stars"),
    )
    orders = order_items.select("product_id", "order_id").distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    c = count_by(cart, ["product_id"], "cart_lines")
    w = favorites.select("product_id", "user_id").distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("wishlist_users")
    )
    mean = F.when(
        F.col("approved_reviews") > 0,
        F.round(F.col("_stars").cast("decimal(20,0)") / F.col("approved_reviews").cast("decimal(20,0)"), 2),
    ).cast("decimal(3,2)")
    return (
        products.select(F.col("id").alias("product_id"))
        .join(items, "product_id", "left")
        .join(orders, "product_id", "left")
        .join(c, "product_id", "left")
        .join(w, "product_id", "left")
        .select(
            "product_id", zero_if_null("units"), F.coalesce("gross", F.lit(0).cast(SUM28)).alias("gross"),
            zero_if_null("orders"), zero_if_null("approved_reviews"), mean.alias("mean_stars"),
            zero_if_null("cart_lines"), zero_if_null("wishlist_users"),
        )
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue by month since the first order, for each month of first orders.

    Orders shrink to one row per user and month before any user's first month
    is looked up, and everyone in a cohort ordered in its first month, so the
    cohort's size is that month's number of customers.
    """
    month = F.trunc("created_at", "month")
    monthly = orders.filter(F.col("created_at").isNotNull()).groupBy("user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_payable").alias("revenue")
    )
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    sums = joined.groupBy("cohort", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM28).alias("revenue")
    )
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_later"))
    return sums.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue"
    )
