"""Inserts, edits and deletes of table rows by id, as if applied one at a time.

An edit names the fields it sends. A row exists from its insert, or from the
start, until its first delete; of the edits in that span, the last one that sent
a field decides it. So each field is one partial aggregate, and no row's history
is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions import json as J
from atelier.functions.sequence import number_rows
from atelier.operators.common import with_scalars


def sent(value: Column, when: Column | None = None) -> Column:
    """A field's new value, which may be null, or nothing when the edit doesn't send it."""
    held = F.struct(value.alias("value"))
    return held if when is None else F.when(when, held)


def apply_changes(
    table: DataFrame, edits: DataFrame, fields: Sequence[str], deletes: DataFrame | None = None, inserts: DataFrame | None = None
) -> DataFrame:
    """The table after all changes.

    ``edits`` hold id, seq and one ``sent`` column per field, ``deletes`` id and
    seq, and ``inserts`` seq and the other columns of the table. New ids follow
    the table's largest one in seq order. Changes of missing rows do nothing.
    """
    columns = table.columns
    if inserts is not None:
        largest = table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_m"))
        new = with_scalars(number_rows(inserts, ["seq"], name="_k"), largest).withColumn("id", F.col("_m") + F.col("_k"))
        table = table.withColumn("_born", F.lit(None).cast("bigint")).unionByName(new.select(*columns, F.col("seq").alias("_born")))
        born = new.select("id", F.col("seq").alias("_since"))
        in_time = F.col("_since").isNull() | (F.col("seq") > F.col("_since"))
        edits = edits.join(born, "id", "left").filter(in_time)
        deletes = deletes.join(born, "id", "left").filter(in_time) if deletes is not None else None
    if deletes is not None:
        gone = deletes.groupBy("id").agg(F.min("seq").alias("_gone"))
        table = table.join(gone, "id", "left_anti")
    # edits after the delete belong to a row that is no longer there
    last = edits.groupBy("id").agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_{f}") for f in fields])
    changed = table.join(last, "id", "left")
    return changed.select(*[
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in columns
    ])


def category_changes(categories: DataFrame, subcategories: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    """Apply staff changes to the category menu.

    Returns the next ``categories`` and ``subcategories`` and the ``rejects``:
    additions and edits whose form is no JSON object, and categories added
    without an image. An edit without an image keeps the old one.
    """
    form = F.col("form")
    forms = edits.withColumn("form", J.json_value("payload")).withColumn("ok", J.is_object(form))
    image = J.text_field(form, "category_image")
    has_image = F.coalesce(image != "", F.lit(False))
    reason = F.when(~F.col("ok"), F.lit("not a form")).when((F.col("op") == "category_add") & ~has_image, F.lit("no image"))
    forms = forms.withColumn("reason", F.when(F.col("op").isin("category_add", "category_edit", "subcategory_add"), reason))
    good = forms.filter(F.col("reason").isNull())
    name, status = J.text_field(form, "category_name"), J.text_field(form, "status")
    none = F.lit(None)
    added = good.filter(F.col("op") == "category_add").select(
        "seq", name.alias("name"), status.alias("status"), image.alias("image"), none.cast("string").alias("wear_type"),
        none.cast("boolean").alias("is_accessory"), F.col("ts").alias("created_at"),
    )
    edited = good.filter(F.col("op") == "category_edit").select(
        F.col("category_id").alias("id"), "seq", sent(name).alias("name"), sent(status).alias("status"), sent(image, has_image).alias("image")
    )
    deleted = good.filter(F.col("op") == "category_delete").select(F.col("category_id").alias("id"), "seq")
    parts = good.filter(F.col("op") == "subcategory_add").select(
        "seq", "category_id", J.text_field(form, "subcategory_name").alias("name"), status.alias("status"), F.col("ts").alias("created_at")
    )
    no_edits = edited.limit(0).select("id", "seq")
    return {
        "categories": apply_changes(categories, edited, ["name", "status", "image"], deleted, added),
        "subcategories": apply_changes(subcategories, no_edits.withColumn("name", sent(F.lit(""))), ["name"], None, parts),
        "rejects": forms.filter(F.col("reason").isNotNull()).select("seq", "op", "reason"),
    }


PROFILE_FIELDS = ["name", "email", "phone", "alt_phone"]


def profile_changes(users: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply customers' profile forms: all four fields are overwritten as sent.

    Returns the next users and the rejected saves: no JSON object, or no email.
    """
    form = F.col("form")
    saves = edits.filter(F.col("op") == "profile_save").withColumn("form", J.json_value("payload"))
    reason = F.when(~J.is_object(form), F.lit("not a form")).when(J.text_field(form, "email").isNull(), F.lit("no email"))
    saves = saves.withColumn("reason", reason)
    good = saves.filter(F.col("reason").isNull())
    sets = good.select(F.col("user_id").alias("id"), "seq", *[sent(J.text_field(form, f)).alias(f) for f in PROFILE_FIELDS])
    return apply_changes(users, sets, PROFILE_FIELDS), saves.filter(F.col("reason").isNotNull()).select("seq", "op", "reason")
