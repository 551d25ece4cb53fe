"""Stock by size: reshaping, summaries, size pickers and stock changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions import text as X
from atelier.sources import schemas as S


def size_table(spark: SparkSession) -> DataFrame:
    """(wear_type, size, ord, wide_key) for every size; a fixed table of 35 rows."""
    rows = [(w, s, o, S.wide_column(w, s)) for w, s, o in S.size_rows()]
    return spark.createDataFrame(rows, "wear_type string, size string, ord int, wide_key string")


def unique_stock(stock: DataFrame) -> DataFrame:
    """One row per (product_id, size); repeated rows of a key are copies."""
    return stock.dropDuplicates(["product_id", "size"])


def size_summary(products: DataFrame, stock: DataFrame, wear_types: Sequence[str]) -> DataFrame:
    """One 'size:qty:size:qty' string per product of the given wear types.

    Pairs follow the size order; a row with an unknown quantity is left out
    whole, and the string is null when no pair remains. A product has at
    most one row per size, so each collected list is short.
    """
    prods = products.select("id", X.norm_key("wear_type").alias("wear_type")).filter(
        F.col("wear_type").isin([w.lower() for w in wear_types])
    )
    pairs = (
        stock.filter(F.col("qty").isNotNull())
        .groupBy(F.col("product_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("ord", "size", "qty"))).alias("_p"))
        .select(
            "id",
            F.concat_ws(
                ":", F.transform("_p", lambda p: F.concat(p["size"], F.lit(":"), p["qty"].cast("string")))
            ).alias("sizes"),
        )
    )
    return prods.join(pairs, "id", "left").select(
        "id", "wear_type", F.when(F.col("sizes") != "", F.col("sizes")).alias("sizes")
    )


def stock_wide(stock: DataFrame, wear_type: str) -> DataFrame:
    """One row per product of a wear type, one column per size, from long stock rows."""
    sizes = S.SIZES[wear_type]
    wide = (
        stock.filter(F.col("wear_type") == wear_type)
        .groupBy("product_id")
        .pivot("size", sizes)
        .agg(F.first("qty"))
    )
    return wide.select(
        "product_id", *[F.col(f"`{s}`").cast("int").alias(S.wide_column(wear_type, s)) for s in sizes]
    )


def wide_to_long(wide: DataFrame, wear_type: str, key: str = "product_id") -> DataFrame:
    """Undo ``stock_wide``: one row per size column, nulls kept."""
    sizes = S.SIZES[wear_type]
    cols = [S.wide_column(wear_type, s) for s in sizes]
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("size"), F.lit(i + 1).alias("ord"), F.col(f"`{c}`").alias("qty"))
                for i, (s, c) in enumerate(zip(sizes, cols))
            ]
        )
    )
    return wide.select(key, stack.alias("_r")).select(
        key, F.col("_r.size").alias("size"), F.lit(wear_type).alias("wear_type"),
        F.col("_r.ord").alias("ord"), F.col("_r.qty").alias("qty"),
    )


def stock_count_forms(requests: DataFrame) -> DataFrame:
    """Staff stock-count requests whose payload is a JSON object, as key -> raw value maps."""
    return (
        requests.filter(F.col("op") == "stock_count")
        .withColumn("form", F.from_json("payload", "map<string,string>"))
        .filter(F.col("form").isNotNull() & F.col("payload").rlike(r"^\s*\{"))
    )


def _int_value(raw) -> F.Column:
    return F.when(raw.rlike(r"^-?[0-9]{1,10}$"), raw.try_cast("int"))


def stock_long(requests: DataFrame, products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Wide stock-count forms as long (seq, product, size, qty) rows, nulls kept.

    The size is the key lower-cased without its ``size_`` prefix; ord is its
    place in the product's wear-type size list, null when it is not listed.
    """
    forms = stock_count_forms(requests).select(
        "seq", "product_id", F.explode("form").alias("key", "raw")
    )
    prods = products.select(F.col("id").alias("product_id"), X.norm_key("wear_type").alias("wear_type"))
    rows = forms.select(
        "seq", "product_id",
        F.regexp_replace(F.lower("key"), "^size_", "").alias("size"),
        _int_value(F.col("raw")).alias("qty"),
    ).join(prods, "product_id", "left")
    return rows.join(sizes.select("wear_type", "size", "ord"), ["wear_type", "size"], "left").select(
        "seq", "product_id", "size", "qty", "wear_type", "ord"
    )


def size_options(products: DataFrame, stock: DataFrame) -> DataFrame:
    """The size picker: display label, whether each size can be chosen, and whether any can."""
    rows = stock.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    label = F.when(F.col("wear_type") == "shoes", F.concat(F.upper("size"), F.lit(" UK"))).otherwise(
        F.upper("size")
    )
    selectable = F.coalesce(F.col("qty") > 0, F.lit(False))
    rows = rows.select("product_id", "size", "ord", label.alias("label"), selectable.alias("selectable"))
    anyrow = rows.groupBy("product_id").agg(F.bool_or("selectable").alias("any_selectable"))
    return rows.join(anyrow, "product_id")


def inventory_report(products: DataFrame, stock: DataFrame, wear_type: str) -> DataFrame:
    """Products of one wear type with a column per size; products without stock kept."""
    sizes = S.SIZES[wear_type]
    wide = stock.groupBy("product_id").pivot("size", sizes).agg(F.first("qty"))
    wide = wide.select(
        F.col("product_id").alias("id"),
        *[F.col(f"`{s}`").cast("int").alias(S.wide_column(wear_type, s)) for s in sizes],
    )
    prods = products.filter(X.norm_key("wear_type") == wear_type).select("id", "name")
    return prods.join(wide, "id", "left")


def latest_counts(requests: DataFrame, products: DataFrame, sizes: DataFrame) -> DataFrame:
    """The latest valid stock count of each product, expanded to every size of its type.

    Returns (seq, product_id, size, wear_type, ord, qty); a count for a missing
    product or an unknown wear type is dropped.
    """
    forms = stock_count_forms(requests)
    last = forms.groupBy("product_id").agg(F.max_by(F.struct("seq", "form"), "seq").alias("_c"))
    prods = products.select(F.col("id").alias("product_id"), X.norm_key("wear_type").alias("wear_type"))
    counted = last.join(prods, "product_id")
    return counted.join(sizes, "wear_type").select(
        F.col("_c.seq").alias("seq"),
        "product_id",
        "size",
        "wear_type",
        "ord",
        _int_value(F.element_at(F.col("_c.form"), F.col("wide_key"))).alias("qty"),
    )


def upsert_stock(stock: DataFrame, requests: DataFrame, products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Apply staff counts: the latest count of a product replaces all its stock rows."""
    counts = latest_counts(requests, products, sizes)
    kept = stock.join(counts.select("product_id").distinct(), "product_id", "left_anti")
    return kept.select("product_id", "size", "wear_type", "ord", "qty").unionByName(
        counts.select("product_id", "size", "wear_type", "ord", "qty")
    )


def ordered_units(lines: DataFrame) -> DataFrame:
    """Units per (product_id, size) of order lines, sizes trimmed and lower-cased."""
    return (
        lines.filter(F.col("size").isNotNull())
        .groupBy("product_id", X.norm_key("size").alias("size"))
        .agg(F.sum("quantity").alias("units"))
    )


def decrement_stock(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Subtract ordered units from each (product, size); no floor, oversold flagged."""
    units = ordered_units(lines)
    out = stock.join(units, ["product_id", "size"], "left").select(
        "product_id", "size", "wear_type", "ord",
        F.col("qty").alias("qty_before"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )
    out = out.withColumn("qty", (F.col("qty_before") - F.col("units")).cast("int"))
    return out.withColumn("oversold", F.col("qty") < 0)


def refresh_stock(
    stock: DataFrame,
    requests: DataFrame,
    products: DataFrame,
    sizes: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Replay counts and placed orders in seq order.

    A count resets its product's rows, so only order lines after the
    product's latest count subtract from it. That makes the replay two
    aggregates and two joins rather than a loop: the latest count per
    product, and the units per (product, size) of lines placed after it.
    ``lines`` are order lines carrying the placing ``seq``.
    """
    counts = latest_counts(requests, products, sizes)
    count_seq = counts.groupBy("product_id").agg(F.max("seq").alias("_cs"))
    base = (
        stock.join(count_seq, "product_id", "left_anti")
        .select("product_id", "size", "wear_type", "ord", "qty")
        .unionByName(counts.select("product_id", "size", "wear_type", "ord", "qty"))
    )
    later = (
        lines.join(count_seq, "product_id", "left")
        .filter(F.col("_cs").isNull() | (F.col("seq") > F.col("_cs")))
    )
    units = ordered_units(later)
    out = base.join(units, ["product_id", "size"], "left").select(
        "product_id", "size", "wear_type", "ord",
        (F.col("qty") - F.coalesce(F.col("units"), F.lit(0))).cast("int").alias("qty"),
    )
    return out.withColumn("oversold", F.col("qty") < 0)


def variant_family(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Each batch's products with nested stock by size, images and the batch size."""
    prods = products.filter(F.col("batch_id").isNotNull())
    nested = stock.groupBy("product_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("ord", "size", "qty"))),
            lambda r: F.struct(r["size"].alias("size"), r["qty"].alias("qty")),
        ).alias("stock")
    )
    family = prods.groupBy("batch_id").agg(F.count(F.lit(1)).alias("family_size"))
    images = F.array_compact(
        F.concat(F.array("main_image"), F.coalesce("gallery", F.array().cast("array<string>")))
    )
    return (
        prods.select("batch_id", "id", "colour", "variant_name", "price", images.alias("images"))
        .join(nested.withColumnRenamed("product_id", "id"), "id", "left")
        .join(family, "batch_id")
        .select("batch_id", "id", "colour", "variant_name", "price", "stock", "images", "family_size")
    )


def stock_cover(stock: DataFrame, order_items: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """How many days each product size lasts at the pace of the last ``days`` days' orders.

    Orders of every status count, as a cancelled or returned order puts nothing
    back into stock. Sizes without sales or with an unknown quantity have no
    figure; oversold ones have none left.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    recent = order_items.filter((F.col("created_at") >= now - F.expr(f"interval {days} days")) & (F.col("created_at") < now))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    left = F.greatest(F.col("qty"), F.lit(0)).cast("double") * days / F.col("units")
    return stock.join(ordered_units(recent), ["product_id", "size"], "left").select(
        "product_id", "size", "qty", units.alias("units"),
        F.when(F.col("qty").isNotNull() & (F.col("units") > 0), left).alias("days_left"),
    )
