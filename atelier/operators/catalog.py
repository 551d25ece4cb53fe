"""Catalogue reads: listings, facets, search, product pages, menus and slugs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import text as X
from atelier.functions.money import sale_price
from atelier.operators.common import count_by, paginate, zero_if_null

# Related products are paired in blocks of about so many anchors by so many candidates.
BLOCK_PRODUCTS = 4096
PAIRS_PER_TASK = 1 << 28


def best_sellers(products: DataFrame) -> DataFrame:
    """Products whose stored best-seller flag is true; sales play no part."""
    return products.filter(F.col("best_seller")).select(
        "id", "name", "title", "price", "discount_pct", "main_image"
    )


def price_list(products: DataFrame) -> DataFrame:
    """Sale price of every product, rounded half up from the exact decimal."""
    return products.select("id", "price", "discount_pct", sale_price().alias("sale_price"))


def category_products(
    products: DataFrame,
    categories: DataFrame,
    names: Sequence[str],
    wear_types: Sequence[str] | None = None,
) -> DataFrame:
    """Products of the named categories (case ignored), optionally of some wear types.

    Each row carries the number of selected products of its category. The
    count is a grouped aggregate joined back, so a category holding most of
    the catalogue is counted with partial aggregation, not in one window.
    """
    wanted = categories.filter(F.lower("name").isin([n.lower() for n in names])).select(
        F.col("id").alias("category_id"), F.col("name").alias("category")
    )
    rows = products.select("id", "name", "price", "wear_type", "category_id")
    if wear_types is not None:
        rows = rows.filter(X.norm_key("wear_type").isin([w.lower() for w in wear_types]))
    rows = rows.join(wanted, "category_id")
    counts = count_by(rows, ["category_id"], "category_count")
    return rows.join(counts, "category_id").select(
        "id", "name", "price", "wear_type", "category_id", "category", "category_count"
    )


def facet_filter(
    products: DataFrame,
    stock: DataFrame,
    min_price,
    max_price,
    colours: Sequence[str] = (),
    sizes: Sequence[str] = (),
    in_stock_only: bool = False,
) -> DataFrame:
    """Listing facets: sale-price range, colour and size.

    A size matches when the product has a stock row of that size with a known
    quantity, even zero, unless ``in_stock_only`` asks for a positive one.
    Empty lists pass everything. The size test is a semi join, so a product
    appears once however many sizes match.
    """
    df = products.select("id", "name", "colour", "price", "discount_pct").withColumn(
        "sale_price", sale_price()
    )
    df = df.filter(F.col("sale_price").between(F.lit(min_price), F.lit(max_price)))
    if colours:
        df = df.filter(F.lower("colour").isin([c.lower() for c in colours]))
    if sizes:
        st = stock.filter(F.lower("size").isin([s.lower() for s in sizes]) & F.col("qty").isNotNull())
        if in_stock_only:
            st = st.filter(F.col("qty") > 0)
        df = df.join(st.select(F.col("product_id").alias("id")), "id", "left_semi")
    return df.select("id", "name", "colour", "price", "sale_price")


def search_products(products: DataFrame, categories: DataFrame, term: str) -> DataFrame:
    """Site search on name or description, ignoring case.

    ``%`` and ``_`` in the term keep their wildcard meaning. An empty term
    is refused.
    """
    if term is None or term == "":
        raise ValueError("an empty search term is refused")
    pattern = f"%{term}%"
    hit = F.col("name").ilike(pattern) | F.col("description").ilike(pattern)
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (
        products.filter(hit)
        .select("id", "name", "description", "main_image", "category_id")
        .join(cats, "category_id")
        .select("id", "name", "description", "main_image", "category")
    )


def search_names(products: DataFrame, term: str) -> DataFrame:
    """Literal substring search on names after normalising white space and case."""
    needle = " ".join(term.lower().split()) if term is not None else ""
    named = products.filter(F.col("name").isNotNull())
    if needle:
        named = named.filter(F.instr(X.collapse_ws("name"), F.lit(needle)) > 0)
    return named.select("id", "name")


def category_menus(categories: DataFrame, active_only: bool = False) -> DataFrame:
    """Categories split into the apparel and accessories menus; a null flag is apparel."""
    df = categories
    if active_only:
        df = df.filter(F.lower("status") == "active")
    menu = F.when(F.col("is_accessory"), F.lit("accessories")).otherwise(F.lit("apparel"))
    return df.select("id", "name", menu.alias("menu"))


def gallery_or_main(gallery: Column, main_image: Column) -> Column:
    """The gallery without nulls, or the main image alone when the gallery is empty."""
    g = F.array_compact(gallery)
    main = F.when(main_image.isNotNull(), F.array(main_image)).otherwise(F.array().cast("array<string>"))
    return F.when(F.coalesce(F.size(g), F.lit(0)) > 0, g).otherwise(main)


def product_detail(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product page rows: category (inner join), sale price and image gallery."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return products.join(cats, "category_id").select(
        "id",
        "title",
        "description",
        "price",
        sale_price().alias("sale_price"),
        "category",
        gallery_or_main(F.col("gallery"), F.col("main_image")).alias("images"),
    )


def catalog_listing(products: DataFrame, categories: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Every product with its category and subcategory names, orphans kept."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    subs = subcategories.select(
        F.col("id").alias("subcategory_id"), F.col("name").alias("subcategory")
    )
    return (
        products.select("id", "name", "price", "category_id", "subcategory_id")
        .join(cats, "category_id", "left")
        .join(subs, "subcategory_id", "left")
        .select("id", "name", "price", "category", "subcategory")
    )


def _pairs_in_category(anchors: DataFrame, cands: DataFrame) -> DataFrame:
    """Every anchor with every candidate of its category, in tasks of bounded size.

    A category's pairs form a rectangle of anchors by candidates. It is cut into
    blocks, so that a large category is shared by many tasks: each anchor goes to all
    blocks of its row, and each candidate to all blocks of its column.
    """
    sizes = count_by(anchors, ["category_id"], "_anchors").join(count_by(cands, ["category_id"], "_cands"), "category_id")
    pairs = sizes.agg(F.sum(F.col("_anchors").cast("double") * F.col("_cands"))).first()[0] or 0
    tasks = max(int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(pairs // PAIRS_PER_TASK) + 1)
    rows, columns = (F.ceil(F.col(c) / BLOCK_PRODUCTS).cast("bigint") for c in ("_anchors", "_cands"))
    blocks = sizes.select("category_id", rows.alias("_rows"), columns.alias("_columns"))

    def deal(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        placed = side.join(blocks, "category_id").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")))
        spread = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1)))
        return spread.select(key, "category_id", "_row", "_column").repartition(tasks, "category_id", "_row", "_column")

    left, right = deal(anchors, "anchor_id", "_row", "_column"), deal(cands, "product_id", "_column", "_row")
    return left.join(right, ["category_id", "_row", "_column"])


def related_products(products: DataFrame, seed: int = 0, k: int | None = None) -> DataFrame:
    """For each best seller, the other products of its category.

    The candidate order is a seeded hash of (seed, anchor, candidate), so it
    is random but repeatable; ``rank`` reports it. With ``k`` only the first
    k candidates per anchor are kept, which Spark plans as a group limit.
    """
    anchors = products.filter(F.col("best_seller") & F.col("category_id").isNotNull()).select(
        F.col("id").alias("anchor_id"), "category_id"
    )
    cands = products.filter(F.col("category_id").isNotNull()).select(
        F.col("id").alias("product_id"), "category_id"
    )
    pairs = _pairs_in_category(anchors, cands).filter(F.col("anchor_id") != F.col("product_id"))
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("anchor_id"), F.col("product_id")))
    pairs = pairs.withColumn("_o", order)
    if k is not None:
        w = Window.partitionBy("anchor_id").orderBy("_o", "product_id")
        pairs = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        return pairs.select("anchor_id", "product_id", "rank")
    return pairs.select("anchor_id", "product_id", F.col("_o").alias("order_key"))


def variant_siblings(products: DataFrame) -> DataFrame:
    """Ordered pairs of products with the same non-null batch id, self pairs included."""
    left = products.filter(F.col("batch_id").isNotNull()).select(
        "batch_id", F.col("id").alias("product_id")
    )
    right = products.filter(F.col("batch_id").isNotNull()).select(
        "batch_id",
        F.col("id").alias("sibling_id"),
        F.col("colour").alias("sibling_colour"),
        F.col("variant_name").alias("sibling_variant"),
    )
    return left.join(right, "batch_id").select(
        "product_id", "sibling_id", "sibling_colour", "sibling_variant"
    )


def category_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products per category, zero for empty ones; orphan products are not reported."""
    counts = count_by(products.select("category_id"), ["category_id"], "products")
    return (
        categories.select(F.col("id").alias("category_id"), "name")
        .join(counts, "category_id", "left")
        .select("category_id", "name", zero_if_null("products"))
    )


def newest_products(products: DataFrame, k: int = 5) -> DataFrame:
    """The k most recently created products, ties by larger id, null dates last."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = products.select("id", "title", "created_at").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "title", "created_at"
    )


def backfill_slugs(products: DataFrame) -> DataFrame:
    """Fill null slugs from the title with a strict slug; stored slugs stay."""
    filled = F.col("slug").isNull()
    return products.select(
        "id",
        F.when(filled, X.strict_slug("title")).otherwise(F.col("slug")).alias("slug"),
        filled.alias("filled"),
    )


def with_backfilled_slugs(products: DataFrame) -> DataFrame:
    """The products table with null slugs filled, every other column unchanged."""
    return products.withColumn("slug", F.coalesce(F.col("slug"), X.strict_slug("title")))


def content_excerpts(df: DataFrame, column: str = "description", key: str = "id") -> DataFrame:
    """Short (20 characters) and long (40 tokens) excerpts, each ending in an ellipsis."""
    return df.select(
        key,
        X.excerpt_chars(column).alias("excerpt_short"),
        X.excerpt_words(column).alias("excerpt_long"),
    )


def post_slugs(posts: DataFrame) -> DataFrame:
    """Lower-case, trimmed, non-strict slugs of post titles."""
    return posts.select("id", "title", X.loose_slug("title").alias("slug"))


# The fixed admin search suggestions, in the order the admin screens list them.
ADMIN_KEYWORDS = [
    "Casual shirts", "Dress shirts", "T-shirts", "Polo shirts", "Button-up shirts",
    "Slim-fit jeans", "Skinny jeans", "Regular-fit jeans", "Chinos", "Cargo pants",
    "Leather jackets", "Bomber jackets", "Denim jackets", "Trench coats", "Parkas",
    "Business suits", "Blazers", "Suit jackets", "Tuxedos",
    "Sneakers", "Dress shoes", "Casual loafers", "Boots", "Sandals",
    "Running shoes", "Gym shorts", "Sports shirts", "Track pants", "Sweatshirts",
    "Belts", "Hats and caps", "Wallets", "Sunglasses", "Scarves",
    "Boxer briefs", "Briefs", "Athletic socks", "Dress socks",
    "Raincoats", "Windbreakers", "Down jackets",
    "Suede shoes", "Work boots", "Summer suits", "Winter coats",
]


def suggest_keywords(queries: DataFrame, keywords: Sequence[str] = ADMIN_KEYWORDS) -> DataFrame:
    """For each typed query of two or more characters, the keywords containing it.

    The keyword list is fixed and small, so it is held as one array literal
    and each query is matched against it with a higher-order filter; there
    is no join. ``queries`` has ``query_id`` and ``query``.
    """
    kw = F.array(*[F.lit(k) for k in keywords])
    q = F.lower(X.strip_ws("query"))
    return (
        queries.filter(F.length(X.strip_ws("query")) >= 2)
        .withColumn("_q", q)
        .select(
            "query_id",
            "query",
            F.posexplode(F.filter(kw, lambda k: F.instr(F.lower(k), F.col("_q")) > 0)).alias(
                "position", "keyword"
            ),
        )
        .withColumn("position", (F.col("position") + 1).cast("int"))
    )


def catalogue_page(
    products: DataFrame,
    stock: DataFrame,
    min_price,
    max_price,
    colours: Sequence[str],
    sizes: Sequence[str],
    in_stock_only: bool,
    term: str,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """The listing page as one plan: facets, then name search, then one page by id."""
    faceted = facet_filter(products, stock, min_price, max_price, colours, sizes, in_stock_only)
    named = search_names(products, term).select("id")
    hits = faceted.join(named, "id", "left_semi").select("id", "name", "sale_price")
    return paginate(hits, [F.col("id").asc()], page, size).select(
        "serial", "id", "name", "sale_price", "pages"
    )
