"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. ``run`` applies them to the
documents of a corpus folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import line_templates, mixing, ngram_join, packing, quality_rules
from atelier.llm.words import save


def _sheltered(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage to ids and texts while all other columns bear names that no operator uses."""
    names = [c if c in ("doc_id", "text") else f"_input_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def _resized(docs: DataFrame) -> DataFrame:
    """Bring the lengths up to date, if the documents have them."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def _without_blank(cut: DataFrame) -> DataFrame:
    """Leave out documents that lost all their words with the dropped lines."""
    return cut.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _sheltered(docs, lambda rows: quality_rules.judge(rows, labels).filter("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur in many documents, and documents that consist of nothing else.

    Long lines that only a few documents share stay until near copies are
    gone. Without them a near copy would be a fragment that resembles nothing.
    """
    drop = lambda rows: line_templates.drop_recurring(rows, long_documents=line_templates.MIN_DOCUMENTS)
    return _resized(_sheltered(docs, lambda rows: _without_blank(drop(rows))))


def _first_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group of near copies."""
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns]))
    found = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).filter("n_shingles > 0")
    found = found.groupBy(F.col("doc_id").alias("_row"), "component_id").agg(F.count(F.lit(1)).alias("n"))
    found = save(spark, found.join(rows.select("_row", "doc_id").distinct(), "_row"), "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first")
    groups = found.groupBy("component_id").agg(first, F.sum("n").alias("held")).filter("held > 1")
    members = save(spark, found.join(groups, "component_id").select("_row", "n", (F.col("_row") == F.col("first")).alias("is_first")), "copies")
    # a first row that occurs several times leaves with the copies and comes back once
    gone = rows.join(members.filter("n > 1 or not is_first").select("_row"), "_row", "left_anti")
    back = rows.join(members.filter("n > 1 and is_first").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return gone.unionByName(back).drop("_row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Rows are told apart by all they hold, as ids may be null or repeat. Long lines that different documents still share then stay in one of them.
    """
    return _resized(_sheltered(docs, lambda rows: _without_blank(line_templates.drop_passages(_first_copies(spark, rows)))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources meet their target weights; some occur twice."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut, tokenize and place all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
