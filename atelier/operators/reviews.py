"""Reviews live on order lines: moderation, summaries, histograms and stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.common import zero_if_null
from atelier.sources.schemas import RATING

STARS = [5, 4, 3, 2, 1]


def approved_reviews(order_items: DataFrame) -> DataFrame:
    """Order lines whose review staff approved."""
    return order_items.filter(F.col("is_approved")).select(
        "id", "product_id", "user_name", "stars", "review", "created_at"
    )


def review_queue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every submitted review with its product name and approval state."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return order_items.filter(F.col("is_reviewed")).join(names, "product_id").select(
        "id", "product_id", "product_name", "user_name", "stars", "review", "is_approved"
    )


def exact_mean(total: F.Column, n: F.Column, places: int, dtype: str) -> F.Column:
    """Mean of integer stars in exact decimals, rounded half up."""
    return F.round(total.cast("decimal(20,0)") / n.cast("decimal(20,0)"), places).cast(dtype)


def review_summary(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Count and mean stars of approved reviews per product; 0 and null when none."""
    approved = order_items.filter(F.col("is_approved") & F.col("stars").isNotNull())
    agg = approved.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("_sum")
    )
    return (
        products.select(F.col("id").alias("product_id"))
        .join(agg, "product_id", "left")
        .select(
            "product_id", zero_if_null("reviews"),
            exact_mean(F.col("_sum"), F.col("reviews"), 2, "decimal(3,2)").alias("mean_stars"),
        )
    )


def rating_histogram(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Approved reviews per star, 5 down to 1, zero-filled, with each star's share."""
    approved = order_items.filter(F.col("is_approved") & F.col("stars").between(1, 5))
    counts = approved.groupBy("product_id").agg(
        *[F.count_if(F.col("stars") == s).alias(f"_s{s}") for s in STARS]
    )
    rows = products.select(F.col("id").alias("product_id")).join(counts, "product_id", "left")
    total = sum((F.coalesce(F.col(f"_s{s}"), F.lit(0)) for s in STARS), F.lit(0))
    stack = F.explode(
        F.array(*[F.struct(F.lit(s).alias("star"), F.coalesce(F.col(f"_s{s}"), F.lit(0)).alias("reviews")) for s in STARS])
    )
    out = rows.select("product_id", total.alias("_total"), stack.alias("_r"))
    return out.select(
        "product_id",
        F.col("_r.star").cast("int").alias("star"),
        F.col("_r.reviews").cast("bigint").alias("reviews"),
        F.when(F.col("_total") > 0, F.col("_r.reviews") * F.lit(100.0) / F.col("_total")).alias("share"),
    )


def review_changes(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split review requests into (valid reviews, rejected reviews, usable decisions)."""
    reviews = requests.filter(F.col("op") == "review")
    bad = F.col("stars").isNull() | F.col("review").isNull() | (F.col("review") == "")
    rejected = reviews.filter(bad).select(
        "seq", "item_id",
        F.when(F.col("stars").isNull(), F.lit("missing stars")).otherwise(F.lit("missing review")).alias("reason"),
    )
    valid = reviews.filter(~bad)
    decisions = requests.filter((F.col("op") == "review_decision") & F.col("approved").isNotNull())
    return valid, rejected, decisions


def apply_reviews(order_items: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply reviews and moderation decisions to order lines; returns (lines, rejected).

    A review acts on the line whose id, order, product and user all match
    and keeps its approval; a decision sets approval by line id. The two
    touch different columns, so the last of each per line decides. A line
    with a ``placed_seq`` exists only after that request.
    """
    valid, rejected, decisions = review_changes(requests)
    keys = order_items.select("id", "order_id", "product_id", "user_id")
    if "placed_seq" in order_items.columns:
        new = order_items.filter(F.col("placed_seq").isNotNull()).select(F.col("id").alias("item_id"), "placed_seq")
        in_time = F.col("placed_seq").isNull() | (F.col("seq") > F.col("placed_seq"))
        valid, decisions = (r.join(new, "item_id", "left").filter(in_time).drop("placed_seq") for r in (valid, decisions))
    matched = valid.select(
        F.col("item_id").alias("id"), "order_id", "product_id", "user_id", "seq", "stars", "review"
    ).join(keys, ["id", "order_id", "product_id", "user_id"], "left_semi")
    last_review = matched.groupBy("id").agg(F.max_by(F.struct("stars", "review"), "seq").alias("_rv"))
    last_decision = decisions.groupBy(F.col("item_id").alias("id")).agg(
        F.max_by("approved", "seq").alias("_ap")
    )
    out = order_items.join(last_review, "id", "left").join(last_decision, "id", "left")
    hit = F.col("_rv").isNotNull()
    lines = out.select(
        *[c for c in order_items.columns if c not in ("stars", "review", "is_reviewed", "is_approved")],
        F.when(hit, F.col("_rv.stars")).otherwise(F.col("stars")).alias("stars"),
        F.when(hit, F.col("_rv.review")).otherwise(F.col("review")).alias("review"),
        F.when(hit, F.lit(True)).otherwise(F.col("is_reviewed")).alias("is_reviewed"),
        F.coalesce(F.col("_ap"), F.col("is_approved")).alias("is_approved"),
    ).select(*order_items.columns)
    return lines, rejected


def submitted_ratings(order_items: DataFrame) -> DataFrame:
    """Count and exact mean of submitted stars per product, approved or not."""
    sub = order_items.filter(F.col("is_reviewed") & F.col("stars").isNotNull())
    return sub.groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        exact_mean(F.sum("stars"), F.count(F.lit(1)), 4, "decimal(5,4)").alias("_rating"),
    )


def refresh_ratings(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Products with overall_rating set to the mean of submitted reviews; none keeps the stored one.

    Returns (id, reviews, overall_rating).
    """
    r = submitted_ratings(order_items)
    return products.select("id", "overall_rating").join(r, "id", "left").select(
        "id", zero_if_null("reviews"),
        F.coalesce(F.col("_rating"), F.col("overall_rating")).cast(RATING).alias("overall_rating"),
    )


def with_ratings(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """The products table with refreshed ratings, every other column unchanged."""
    cols = products.columns
    return products.drop("overall_rating").join(
        ratings.select("id", "overall_rating"), "id", "left"
    ).select(*cols)


def validate_required(requests: DataFrame) -> DataFrame:
    """Review and staff status requests missing a required field, with the fields named."""
    def missing(c: str) -> F.Column:
        col = F.col(c)
        if c == "stars":
            return col.isNull()
        return col.isNull() | (col == "")

    review = F.col("op") == "review"
    staff = (F.col("op") == "order_status") & (F.col("channel") == "staff")
    names = F.when(
        review,
        F.array_compact(F.array(F.when(missing("stars"), F.lit("stars")), F.when(missing("review"), F.lit("review")))),
    ).when(
        staff,
        F.array_compact(
            F.array(F.when(missing("order_id"), F.lit("order_id")), F.when(missing("status"), F.lit("status")))
        ),
    )
    return (
        requests.filter(review | staff)
        .select("seq", "op", names.alias("missing"))
        .filter(F.size("missing") > 0)
    )
