"""Member and guest carts: line reads, pricing, promos and cart changes.

Changes arrive as a request log ordered by a unique ``seq``. Each operator
returns the cart as if the requests had been applied one at a time in seq
order, but computes it with aggregates and joins over whole tables: the
first or last event per key, anti joins for inserts, and gap-free numbering
for new line ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import text as X
from atelier.functions.money import checkout_totals, line_discount, sale_price
from atelier.functions.sequence import asof_next, asof_previous, number_rows
from atelier.operators.common import count_by, join_null_safe, with_scalars, zero_if_null
from atelier.session import checkpoint_root

# Closing seq given to a guest span that no login has closed yet.
OPEN_SPAN = (1 << 62) - 1

CART_COLUMNS = ["id", "user_id", "product_id", "selected_size", "quantity", "created_at"]


# ---------------------------------------------------------------- reads


def cart_lines(cart: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Cart lines with their product's price data and the stock of the selected size."""
    prods = products.select(
        F.col("id").alias("product_id"), "price", "discount_pct",
        X.norm_key("wear_type").alias("wear_type"),
    )
    st = stock.select("product_id", F.col("size").alias("_size"), F.col("qty").alias("size_qty"))
    lines = cart.select(*CART_COLUMNS[:5]).join(prods, "product_id")
    lines = lines.withColumn("_size", X.norm_key("selected_size"))
    return lines.join(st, ["product_id", "_size"], "left").select(
        "id", "user_id", "product_id", "selected_size", "quantity", "price", "discount_pct",
        "wear_type", "size_qty",
    )


def cart_availability(cart: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """In stock when any size of the product has stock above zero."""
    positive = stock.filter(F.col("qty") > 0).select("product_id").distinct().withColumn(
        "in_stock", F.lit(True)
    )
    lines = cart.select("id", "user_id", "product_id").join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    return lines.join(positive, "product_id", "left").select(
        "id", "user_id", "product_id", F.coalesce("in_stock", F.lit(False)).alias("in_stock")
    )


def favorite_flags(cart: DataFrame, favorites: DataFrame) -> DataFrame:
    """For each distinct cart (user, product) pair, whether it is also a favourite."""
    favs = favorites.select("user_id", "product_id").distinct().withColumn("is_favorite", F.lit(True))
    pairs = cart.select("user_id", "product_id").distinct()
    return pairs.join(favs, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", F.coalesce("is_favorite", F.lit(False)).alias("is_favorite")
    )


def basket_counts(users: DataFrame, cart: DataFrame, favorites: DataFrame) -> DataFrame:
    """Cart lines and wishlist rows per user, as rows rather than units."""
    c = count_by(cart, ["user_id"], "cart_lines")
    f = count_by(favorites, ["user_id"], "favorites")
    return (
        users.select(F.col("id").alias("user_id"))
        .join(c, "user_id", "left")
        .join(f, "user_id", "left")
        .select("user_id", zero_if_null("cart_lines"), zero_if_null("favorites"))
    )


def top_cart_products(cart: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products in the most cart lines; the limit comes before the product lookup.

    Counting is a partial aggregate and the top k is a ``TakeOrderedAndProject``,
    so only k rows per partition reach the final sort.
    """
    counts = count_by(cart, ["product_id"], "cart_lines")
    order = [F.col("cart_lines").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = products.select(F.col("id").alias("product_id"), "name")
    return ranked.join(names, "product_id").select("rank", "product_id", "name", "cart_lines")


def customer_activity(
    cart: DataFrame,
    favorites: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    subcategories: DataFrame,
) -> DataFrame:
    """Cart and wishlist items with product, category and subcategory names (inner joins)."""
    rows = cart.select(
        F.lit("cart").alias("kind"), "user_id", F.col("id").alias("cart_id"), "product_id",
        "selected_size", "quantity",
    ).unionByName(
        favorites.select(
            F.lit("favorite").alias("kind"), "user_id", F.lit(None).cast("bigint").alias("cart_id"),
            "product_id", F.lit(None).cast("string").alias("selected_size"),
            F.lit(None).cast("int").alias("quantity"),
        )
    )
    prods = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price",
        "category_id", "subcategory_id",
    )
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    subs = subcategories.select(F.col("id").alias("subcategory_id"), F.col("name").alias("subcategory"))
    return (
        rows.join(prods, "product_id")
        .join(cats, "category_id")
        .join(subs, "subcategory_id")
        .select(
            "kind", "user_id", "cart_id", "product_id", "selected_size", "quantity",
            "product_name", "price", "category", "subcategory",
        )
    )


def wishlist_lines(favorites: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Wishlist items with product data and the sizes whose stock is not zero."""
    sizes = (
        stock.filter(F.col("qty").isNotNull() & (F.col("qty") != 0))
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("ord", "size"))).alias("_s"))
        .select("product_id", F.transform("_s", lambda s: s["size"]).alias("sizes"))
    )
    prods = products.select(
        F.col("id").alias("product_id"), "name", "title", "price", "discount_pct",
        sale_price().alias("sale_price"), "main_image",
    )
    return (
        favorites.select("user_id", "product_id").distinct()
        .join(prods, "product_id")
        .join(sizes, "product_id", "left")
        .select(
            "user_id", "product_id", "name", "title", "price", "discount_pct", "sale_price",
            "main_image", F.coalesce("sizes", F.array().cast("array<string>")).alias("sizes"),
        )
    )


# ---------------------------------------------------------------- promos and pricing


def promo_markers(requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Per-user events that set or clear the applied promo.

    A valid attempt (known code ignoring case and surrounding space, active,
    count above 0) sets it; any checkout clears it. Invalid attempts are not
    events at all, so they leave the earlier promo in place. Returns
    (user_id, seq, kind, code, discount_pct) with kind 'set' or 'clear'.
    """
    live = (
        promos.filter((F.lower("status") == "active") & (F.col("remaining") > 0))
        .groupBy(F.lower("code").alias("_code"))
        .agg(F.min_by(F.struct("code", "discount_pct"), "code").alias("_p"))
    )
    attempts = (
        requests.filter((F.col("op") == "promo_apply") & F.col("code").isNotNull())
        .select("user_id", "seq", X.norm_key("code").alias("_code"))
        .join(live, "_code")
        .select(
            "user_id", "seq", F.lit("set").alias("kind"), F.col("_p.code").alias("code"),
            F.col("_p.discount_pct").alias("discount_pct"),
        )
    )
    clears = requests.filter(F.col("op") == "checkout").select(
        "user_id", "seq", F.lit("clear").alias("kind"), F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("decimal(5,2)").alias("discount_pct"),
    )
    return attempts.unionByName(clears).filter(F.col("user_id").isNotNull())


def resolve_promos(requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Each user's applied promo after the whole log: the last set, unless a checkout followed."""
    m = promo_markers(requests, promos)
    last = m.groupBy("user_id").agg(F.max_by(F.struct("kind", "code", "discount_pct", "seq"), "seq").alias("_l"))
    return last.filter(F.col("_l.kind") == "set").select(
        "user_id", F.col("_l.code").alias("code"), F.col("_l.discount_pct").alias("discount_pct"),
        F.col("_l.seq").alias("applied_seq"),
    )


def promo_at_checkout(checkouts: DataFrame, requests: DataFrame, promos: DataFrame) -> DataFrame:
    """The promo percentage in force just before each checkout, 0 when none."""
    m = promo_markers(requests, promos)
    out = asof_previous(checkouts, m, ["user_id"], ["kind", "discount_pct"], name="_pm")
    pct = F.when(F.col("_pm.kind") == "set", F.col("_pm.discount_pct"))
    return out.withColumn("promo_pct", F.coalesce(pct, F.lit(0).cast("decimal(5,2)"))).drop("_pm")


def _priced_sums(lines: DataFrame, keys: list[str], priced) -> DataFrame:
    p = F.col("price") * F.col("quantity")
    d = line_discount("price", "discount_pct", "quantity")
    zero = F.lit(0).cast("decimal(12,2)")
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count_if(priced).cast("int").alias("priced_lines"),
        F.coalesce(F.sum(F.when(priced, p)), zero).alias("_gross"),
        F.coalesce(F.sum(F.when(priced, d)), zero).alias("_discount"),
    )


def price_member_carts(
    cart: DataFrame, products: DataFrame, stock: DataFrame, applied: DataFrame
) -> DataFrame:
    """Price every member cart as checkout does.

    Only lines whose selected size has stock above zero are charged;
    ``applied`` holds each user's promo (user_id, discount_pct). Sums are
    partial aggregates by user, so a reseller with a huge cart is summed in
    parallel before the shuffle.
    """
    lines = cart_lines(cart, products, stock)
    priced = F.col("quantity").isNotNull() & (F.coalesce(F.col("size_qty"), F.lit(0)) > 0)
    sums = _priced_sums(lines, ["user_id"], priced)
    sums = sums.join(applied.select("user_id", F.col("discount_pct").alias("_pct")), "user_id", "left")
    t = checkout_totals(F.col("_gross"), F.col("_discount"), F.col("_pct"))
    return sums.select(
        "user_id", "lines", "priced_lines", t["gross"].alias("gross"), t["discount"].alias("discount"),
        t["subtotal"].alias("subtotal"), t["promo"].alias("promo"), t["vat"].alias("vat"),
        t["delivery"].alias("delivery"), t["total"].alias("total"),
    )


def price_guest_carts(guest_cart: DataFrame, products: DataFrame) -> DataFrame:
    """Price every guest session's cart: no stock test and no promo."""
    prods = products.select(F.col("id").alias("product_id"), "price", "discount_pct")
    lines = guest_cart.join(prods, "product_id")
    sums = _priced_sums(lines, ["session_id"], F.col("quantity").isNotNull())
    t = checkout_totals(F.col("_gross"), F.col("_discount"))
    return sums.select(
        "session_id", "lines", t["gross"].alias("gross"), t["discount"].alias("discount"),
        t["subtotal"].alias("subtotal"), t["vat"].alias("vat"), t["delivery"].alias("delivery"),
        t["total"].alias("total"),
    )


# ---------------------------------------------------------------- cart changes


def _numbered_inserts(inserts: DataFrame, cart: DataFrame, order_by: list[str]) -> DataFrame:
    """Give inserted lines ids M+k, M the cart's largest id and k counting inserts in order."""
    numbered = number_rows(inserts, order_by, name="_k")
    return with_scalars(numbered, max_id(cart)).withColumn("id", F.col("_m") + F.col("_k")).drop("_m", "_k")


def _new_lines(inserts: DataFrame, cart: DataFrame, order_by: list[str]) -> DataFrame:
    return _numbered_inserts(inserts, cart, order_by).select(*CART_COLUMNS)


def max_id(df: DataFrame, column: str = "id") -> DataFrame:
    """One row: the largest id, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_m"))


def upsert_cart(cart: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply member adds: a matching (user, product, size) takes the new quantity, else insert.

    Sizes match trimmed and ignoring case; a null size matches nothing, so
    each such add inserts its own line. For a key with no existing line the
    first add inserts and later adds only replace its quantity.
    """
    adds = requests.filter(F.col("op") == "cart_add").select(
        "seq", "ts", "user_id", "product_id", F.col("size").alias("selected_size"),
        X.form_quantity("quantity").alias("qty"), X.norm_key("size").alias("_k"),
    )
    keyed = adds.filter(F.col("_k").isNotNull())
    per_key = keyed.groupBy("user_id", "product_id", "_k").agg(
        F.min_by(F.struct("seq", "ts", "selected_size"), "seq").alias("_first"),
        F.max_by("qty", "seq").alias("_qty"),
    )
    lines = cart.select(*CART_COLUMNS).withColumn("_k", X.norm_key("selected_size"))
    updated = lines.join(
        per_key.select("user_id", "product_id", "_k", "_qty"), ["user_id", "product_id", "_k"], "left"
    ).select(
        "id", "user_id", "product_id", "selected_size",
        F.coalesce("_qty", "quantity").alias("quantity"), "created_at",
    )
    existing_keys = lines.filter(F.col("_k").isNotNull()).select("user_id", "product_id", "_k").distinct()
    fresh = per_key.join(existing_keys, ["user_id", "product_id", "_k"], "left_anti").select(
        F.col("_first.seq").alias("seq"), "user_id", "product_id",
        F.col("_first.selected_size").alias("selected_size"), F.col("_qty").alias("quantity"),
        F.col("_first.ts").alias("created_at"),
    )
    unsized = adds.filter(F.col("_k").isNull()).select(
        "seq", "user_id", "product_id", "selected_size", F.col("qty").alias("quantity"),
        F.col("ts").alias("created_at"),
    )
    inserts = fresh.unionByName(unsized)
    return updated.unionByName(_new_lines(inserts, cart, ["seq"]))


def quick_add_cart(cart: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply quick adds: a size-less line of quantity 1 unless the product is already in the cart."""
    adds = requests.filter(F.col("op") == "cart_quick_add")
    first = adds.groupBy("user_id", "product_id").agg(F.min_by(F.struct("seq", "ts"), "seq").alias("_f"))
    held = cart.select("user_id", "product_id").distinct()
    inserts = first.join(held, ["user_id", "product_id"], "left_anti").select(
        F.col("_f.seq").alias("seq"), "user_id", "product_id",
        F.lit(None).cast("string").alias("selected_size"), F.lit(1).alias("quantity"),
        F.col("_f.ts").alias("created_at"),
    )
    return cart.select(*CART_COLUMNS).unionByName(_new_lines(inserts, cart, ["seq"]))


def edit_cart(cart: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply edits and deletes by line id and owner; quantities clamp to 1..10.

    Requests after a line's first delete do nothing; otherwise the line takes
    the last sent quantity and the last sent size.
    """
    reqs = requests.filter(F.col("op").isin("cart_edit", "cart_delete")).select(
        "seq", "op", F.col("cart_id").alias("id"), "user_id", "size", "quantity"
    )
    owned = reqs.join(cart.select("id", "user_id"), ["id", "user_id"], "left_semi")
    deletes = owned.filter(F.col("op") == "cart_delete").groupBy("id").agg(F.min("seq").alias("_del"))
    edits = owned.filter(F.col("op") == "cart_edit").join(deletes, "id", "left").filter(
        F.col("_del").isNull() | (F.col("seq") < F.col("_del"))
    )
    changes = edits.groupBy("id").agg(
        F.max_by(F.when(F.col("quantity").isNotNull(), X.form_quantity("quantity")), F.when(
            F.col("quantity").isNotNull(), F.col("seq"))).alias("_q"),
        F.max_by(F.col("size"), F.when(F.col("size").isNotNull(), F.col("seq"))).alias("_s"),
    )
    kept = cart.join(deletes, "id", "left_anti")
    return kept.join(changes, "id", "left").select(
        "id", "user_id", "product_id", F.coalesce("_s", "selected_size").alias("selected_size"),
        F.coalesce("_q", "quantity").alias("quantity"), "created_at",
    )


def _moves(cart: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines inserted by moves to the cart, and the moves to the wishlist that act.

    A move to the wishlist acts when its line exists at that moment and
    belongs to the requester: the line is in the snapshot or was inserted by
    an earlier move, and no earlier move took it. Only the first such move of
    a line acts.
    """
    to_cart = requests.filter(F.col("op") == "move_to_cart").select(
        "seq", "user_id", "product_id", F.col("size").alias("selected_size"),
        X.form_quantity("quantity").alias("quantity"), F.col("ts").alias("created_at"),
    )
    inserted = _numbered_inserts(to_cart, cart, ["seq"])
    born = cart.select("id", "user_id", "product_id", F.lit(None).cast("bigint").alias("_born"))
    born = born.unionByName(inserted.select("id", "user_id", "product_id", F.col("seq").alias("_born")))
    to_wish = requests.filter(F.col("op") == "move_to_wishlist").select(
        "seq", F.col("cart_id").alias("id"), "user_id"
    )
    hits = to_wish.join(born, ["id", "user_id"]).filter(
        F.col("_born").isNull() | (F.col("_born") < F.col("seq"))
    )
    first = hits.groupBy("id").agg(F.min_by(F.struct("seq", "user_id", "product_id"), "seq").alias("_m"))
    effective = first.select(
        "id", F.col("_m.seq").alias("seq"), F.col("_m.user_id").alias("user_id"),
        F.col("_m.product_id").alias("product_id"),
    )
    return inserted.select(*CART_COLUMNS), effective


def moves_cart(cart: DataFrame, requests: DataFrame) -> DataFrame:
    """Cart after moves: a move to the cart always inserts, a move to the wishlist deletes."""
    inserted, effective = _moves(cart, requests)
    lines = cart.select(*CART_COLUMNS).unionByName(inserted)
    return lines.join(effective.select("id"), "id", "left_anti")


def moves_favorites(cart: DataFrame, favorites: DataFrame, requests: DataFrame) -> DataFrame:
    """Wishlist after moves: to the cart removes the pair, to the wishlist adds it."""
    _, effective = _moves(cart, requests)
    removes = requests.filter(F.col("op") == "move_to_cart").select(
        "user_id", "product_id", "seq", F.lit(False).alias("present")
    )
    adds = effective.select("user_id", "product_id", "seq", F.lit(True).alias("present"))
    return apply_set_events(favorites, removes.unionByName(adds))


def apply_set_events(favorites: DataFrame, events: DataFrame, toggles: DataFrame | None = None) -> DataFrame:
    """Wishlist pairs after absolute add/remove events and optional toggles.

    The last absolute event of a pair decides its presence, else its initial
    presence; toggles after that event flip it once each. Every input is
    reduced per pair by partial aggregates, then one full outer join.
    """
    start = favorites.select("user_id", "product_id").distinct().withColumn("_init", F.lit(True))
    last = events.groupBy("user_id", "product_id").agg(
        F.max_by("present", "seq").alias("_present"), F.max("seq").alias("_last")
    )
    pairs = start.join(last, ["user_id", "product_id"], "full")
    state = F.coalesce(F.col("_present"), F.coalesce(F.col("_init"), F.lit(False)))
    if toggles is not None:
        t = toggles.select("user_id", "product_id", "seq")
        flips = (
            t.join(last.select("user_id", "product_id", "_last"), ["user_id", "product_id"], "left")
            .filter(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("_flips"))
        )
        pairs = pairs.join(flips, ["user_id", "product_id"], "full")
        odd = F.coalesce(F.col("_flips"), F.lit(0)) % 2 == 1
        state = F.coalesce(F.col("_present"), F.coalesce(F.col("_init"), F.lit(False))) != odd
    return pairs.filter(state).select("user_id", "product_id")


def toggle_favorites(favorites: DataFrame, requests: DataFrame) -> DataFrame:
    """Heart toggles: a pair ends present when its start and toggle parity disagree."""
    toggles = requests.filter(F.col("op") == "fav_toggle").select("user_id", "product_id", "seq")
    none = toggles.limit(0).select("user_id", "product_id", "seq", F.lit(True).alias("present"))
    return apply_set_events(favorites, none, toggles)


def pending_adds(requests: DataFrame) -> DataFrame:
    """Adds a guest asked for, released at the login of that session.

    For each login, the latest of the session's pending items and logins
    before it decides: a pending item is added for the login's user, an
    earlier login means it was already released.
    """
    logins = requests.filter((F.col("op") == "login") & F.col("session_id").isNotNull()).select(
        "seq", "session_id", "user_id"
    )
    marks = requests.filter(
        F.col("op").isin("fav_pending", "login") & F.col("session_id").isNotNull()
    ).select("seq", "session_id", "op", F.col("product_id").alias("pending"))
    out = asof_previous(logins, marks, ["session_id"], ["op", "pending"], name="_p")
    return out.filter((F.col("_p.op") == "fav_pending") & F.col("_p.pending").isNotNull()).select(
        "user_id", F.col("_p.pending").alias("product_id"), "seq", F.lit(True).alias("present")
    )


def favorite_events(requests: DataFrame) -> DataFrame:
    """Absolute wishlist events of explicit adds, removes and released pending items."""
    explicit = requests.filter(F.col("op").isin("fav_add", "fav_remove")).select(
        "user_id", "product_id", "seq", (F.col("op") == "fav_add").alias("present")
    )
    return explicit.unionByName(pending_adds(requests))


def edit_favorites(favorites: DataFrame, requests: DataFrame) -> DataFrame:
    """Explicit adds and removes, and pending guest adds released at login."""
    return apply_set_events(favorites, favorite_events(requests))


def refresh_favorites(favorites: DataFrame, batch: DataFrame, log: DataFrame, moved: DataFrame) -> DataFrame:
    """The wishlist after one batch: toggles, explicit and pending adds, and moves.

    ``moved`` are the moves to the wishlist that took a line, from the cart
    replay of the same batch; pending adds read the whole log for the
    session's earlier pending item.
    """
    events = favorite_events(log)
    events = events.join(batch.select("seq"), "seq", "left_semi")
    removes = batch.filter(F.col("op") == "move_to_cart").select(
        "user_id", "product_id", "seq", F.lit(False).alias("present")
    )
    adds = moved.select("user_id", "product_id", "seq", F.lit(True).alias("present"))
    toggles = batch.filter(F.col("op") == "fav_toggle").select("user_id", "product_id", "seq")
    return apply_set_events(favorites, events.unionByName(removes).unionByName(adds), toggles)


# ---------------------------------------------------------------- guest carts


def guest_lines(requests: DataFrame) -> DataFrame:
    """Guest cart lines per (session, product, closing login).

    A login empties its session's cart, so every guest event belongs to the
    span ending at the session's next login (``login_seq``, null while the
    span is open). Inside a span a delete resets the line; the first add or
    quick add after it inserts; later adds change the size, later edits the
    quantity or size, and later quick adds nothing.
    """
    ev = requests.filter(
        F.col("op").isin("guest_add", "guest_quick_add", "guest_edit", "guest_delete")
        & F.col("session_id").isNotNull()
    ).select("seq", "session_id", "product_id", "op", "size", "quantity")
    logins = requests.filter((F.col("op") == "login") & F.col("session_id").isNotNull()).select(
        "seq", "session_id"
    )
    # An open span gets a sentinel closing seq so it joins like any other key.
    open_span = F.lit(OPEN_SPAN).cast("bigint")
    ev = asof_next(ev, logins, ["session_id"], [], name="_login").withColumn(
        "login_seq", F.coalesce(F.col("_login.seq"), open_span)
    ).drop("_login")
    key = ["session_id", "login_seq", "product_id"]
    is_insert = F.col("op").isin("guest_add", "guest_quick_add")
    marks = ev.groupBy(*key).agg(F.max(F.when(F.col("op") == "guest_delete", F.col("seq"))).alias("_del"))
    live = join_null_safe(ev, marks, key, "left").filter(F.col("_del").isNull() | (F.col("seq") > F.col("_del")))
    first = live.groupBy(*key).agg(F.min(F.when(is_insert, F.col("seq"))).alias("_ins"))
    live = join_null_safe(live, first, key).filter(F.col("_ins").isNotNull() & (F.col("seq") >= F.col("_ins")))
    at_insert = F.col("seq") == F.col("_ins")
    size_sent = (
        (F.col("op") == "guest_add")
        | (at_insert & (F.col("op") == "guest_quick_add"))
        | ((F.col("op") == "guest_edit") & F.col("size").isNotNull())
    )
    size_val = F.when(F.col("op") == "guest_quick_add", F.lit(None).cast("string")).otherwise(F.col("size"))
    qty_sent = at_insert | ((F.col("op") == "guest_edit") & F.col("quantity").isNotNull())
    qty_val = F.when(F.col("op") == "guest_quick_add", F.lit(1)).otherwise(X.form_quantity("quantity"))
    changed = size_sent | qty_sent
    out = live.groupBy(*key).agg(
        F.max_by(F.struct(size_val.alias("v")), F.when(size_sent, F.col("seq")))["v"].alias("selected_size"),
        F.max_by(qty_val, F.when(qty_sent, F.col("seq"))).cast("int").alias("quantity"),
        F.max(F.when(changed, F.col("seq"))).alias("last_seq"),
    )
    return out.withColumn("login_seq", F.when(F.col("login_seq") != open_span, F.col("login_seq")))


def build_guest_carts(requests: DataFrame) -> DataFrame:
    """Every guest session's current cart: the lines of its open span."""
    return guest_lines(requests).filter(F.col("login_seq").isNull()).select(
        "session_id", "product_id", "selected_size", "quantity", "last_seq"
    )


def merge_guest_carts(cart: DataFrame, requests: DataFrame) -> DataFrame:
    """At each login, copy the guest lines whose (product, size) the member lacks.

    Existing member lines win. A null guest size matches nothing and is
    always copied; otherwise only the first login carrying a (user, product,
    size) inserts it. New ids follow (login seq, product_id).
    """
    logins = requests.filter((F.col("op") == "login") & F.col("session_id").isNotNull()).select(
        F.col("seq").alias("login_seq"), "session_id", "user_id", F.col("ts").alias("created_at")
    )
    # The guest lines at each login feed two branches and the id numbering, so
    # they are written once to the checkpoint folder instead of recomputed.
    checkpoint_root(cart.sparkSession)
    merged = (
        guest_lines(requests)
        .filter(F.col("login_seq").isNotNull())
        .join(logins, ["session_id", "login_seq"])
        .withColumn("_k", X.norm_key("selected_size"))
        .checkpoint()
    )
    held = cart.select("user_id", "product_id", X.norm_key("selected_size").alias("_k")).filter(
        F.col("_k").isNotNull()
    ).distinct()
    keyed = merged.filter(F.col("_k").isNotNull()).join(held, ["user_id", "product_id", "_k"], "left_anti")
    firsts = keyed.groupBy("user_id", "product_id", "_k").agg(
        F.min_by(F.struct("login_seq", "selected_size", "quantity", "created_at"), "login_seq").alias("_f")
    ).select(
        F.col("_f.login_seq").alias("seq"), "user_id", "product_id",
        F.col("_f.selected_size").alias("selected_size"), F.col("_f.quantity").alias("quantity"),
        F.col("_f.created_at").alias("created_at"),
    )
    unsized = merged.filter(F.col("_k").isNull()).select(
        F.col("login_seq").alias("seq"), "user_id", "product_id", "selected_size", "quantity", "created_at"
    )
    inserts = firsts.unionByName(unsized)
    return cart.select(*CART_COLUMNS).unionByName(_new_lines(inserts, cart, ["seq", "product_id"]))
