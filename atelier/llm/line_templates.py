"""Line dedup by log templates: recurring lines are found even where a few fields vary.

Lines are sorted into a tree of fixed depth, first by their number of words
and then by their leading words, where a word holding a digit counts as a
variable field. Under each leaf, a word that few lines share at its place is a
variable field too, and what remains is the line's template. A template found
in many documents is boilerplate, and so is a line that many documents hold
word for word, whatever fields it has. It is dropped everywhere but in the
document with the smallest id, so no content is lost altogether.

A long line hardly repeats by chance, so it is dropped in the same way as soon
as two documents hold it. A line of one word, such as a closing brace or a
heading, is part of a text's structure and stays however often it occurs.

Only lines under leaves that enough documents reach are spelled out in words.
Every step is a grouped aggregate that is combined before the shuffle, so a
line held by a third of all documents is one row from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.words import save, word_count

FIELD = "<*>"
LEADING = 3
# A template must keep this share of its words, or unlike lines would meet in it.
CONSTANT_SHARE = 0.7
MIN_DOCUMENTS = 10
# Lines of so many words recur from so many documents on.
LONG_WORDS, LONG_DOCUMENTS = 20, 2


def _masked(line: Column) -> Column:
    """The line with each word that holds a digit set to a wild card."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", FIELD)).otherwise(line)


def _clean_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda x: F.trim(x))


def _identity(text: str) -> Column:
    """The document id; documents without one get a number by their text, above all ids."""
    return F.coalesce("doc_id", F.lit(1 << 62) + F.pmod(F.xxhash64(text), F.lit(1 << 61)))


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Distinct lines of two or more words of each document with a hash and their leaf of the tree."""
    lines = docs.select(_identity(text).alias("doc_id"), F.explode(F.array_distinct(_clean_lines(F.col(text)))).alias("raw"))
    line = F.col("raw")
    words = F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit("")))
    leaf = F.xxhash64(words, _masked(F.substring_index(line, " ", LEADING)))
    return lines.filter(F.contains(line, F.lit(" "))).withColumns({"leaf": leaf, "line": F.xxhash64("raw")})


def _count_lines(docs: DataFrame, text: str) -> DataFrame:
    """Number of documents ``n`` and smallest document id ``first_id`` of each distinct line, and whether it ``is_long``."""
    # so many words need so many characters, which spares counting words in short lines
    is_long = (F.char_length("raw") >= 2 * LONG_WORDS - 1) & (word_count(F.col("raw")) >= LONG_WORDS)
    lines = _lines(docs, text).select("doc_id", "leaf", "line", is_long.alias("is_long"))
    counts = lines.groupBy("leaf", "line", "is_long").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    return save(docs.sparkSession, counts, "line-counts")


def find_templates(docs: DataFrame, counts: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines of recurring templates: ``leaf``, ``line``, ``template``, ``n_documents``, ``first_id``.

    ``first_id`` is the smallest document id that holds the template, a number
    above all ids if only documents without one do. ``counts`` are those of ``_count_lines``.
    """
    busy = counts.groupBy("leaf").agg(F.sum("n").alias("held")).filter(F.col("held") >= min_documents)
    held = _lines(docs, text).drop("line").join(save(docs.sparkSession, busy.select("leaf"), "busy-leaves"), "leaf")
    found = held.groupBy("leaf", "raw").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    found = save(docs.sparkSession, found.withColumn("line", F.xxhash64("raw")), "busy-lines")

    places = found.select("leaf", "line", "n", F.posexplode(F.split(_masked(F.col("raw")), " ")).alias("at", "word"))
    shared = places.groupBy("leaf", "at", "word").agg(F.sum("n").alias("same"))
    constant = shared.filter((F.col("same") >= min_documents) & (F.col("word") != FIELD)).drop("same")
    marked = places.join(constant.withColumn("constant", F.lit(1)), ["leaf", "at", "word"], "left")
    word = F.when(F.col("constant") == 1, F.col("word")).otherwise(F.lit(FIELD))
    shapes = marked.groupBy("leaf", "line").agg(
        F.sort_array(F.collect_list(F.struct("at", word.alias("word")))).alias("shape"), F.count("constant").alias("constants")
    )
    kept = shapes.filter(F.col("constants") >= CONSTANT_SHARE * F.size("shape"))
    members = found.join(kept.select("leaf", "line", F.array_join(F.col("shape")["word"], " ").alias("template")), ["leaf", "line"])
    totals = members.groupBy("leaf", "template").agg(F.sum("n").alias("n_documents"), F.min("first_id").alias("first_id"))
    recurring = totals.filter(F.col("n_documents") >= min_documents)
    return members.select("leaf", "line", "template").join(recurring, ["leaf", "template"])


def drop_recurring(
    docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS, long_documents: int = LONG_DOCUMENTS
) -> DataFrame:
    """Documents without the lines that recur, and ``n_dropped``, their number.

    A line recurs if ``min_documents`` hold its template or the very line, or if
    it is long and ``long_documents`` hold it. A null or empty text and an empty
    table stay as they are. Rows that repeat a document id are cut alike, and so
    are rows without an id that repeat a text.
    Columns named ``n_dropped`` or ``_drop`` are replaced.
    """
    counts = _count_lines(docs, text)
    repeated = counts.filter(F.col("n") >= F.when(F.col("is_long"), long_documents).otherwise(min_documents))
    found = find_templates(docs, counts, text, min_documents).select("leaf", "line", "first_id")
    # the first document of a template comes no later than that of one of its lines
    every = found.union(repeated.select("leaf", "line", "first_id")).groupBy("leaf", "line").agg(F.min("first_id").alias("first_id"))
    return _drop_lines(docs, text, every)


def drop_passages(docs: DataFrame, text: str = "text", long_documents: int = LONG_DOCUMENTS) -> DataFrame:
    """Like ``drop_recurring``, for long lines alone."""
    repeated = _count_lines(docs, text).filter(F.col("is_long") & (F.col("n") >= long_documents))
    return _drop_lines(docs, text, repeated.select("leaf", "line", "first_id"))


def _drop_lines(docs: DataFrame, text: str, found: DataFrame) -> DataFrame:
    """Drop the lines found (leaf, line, first_id) from all documents but the first."""
    lines = _lines(docs, text).select("doc_id", "leaf", "line")
    hits = lines.join(save(docs.sparkSession, found, "recurring-lines"), ["leaf", "line"])
    later = hits.filter(F.col("doc_id") != F.col("first_id"))
    drops = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drop"))
    joined = docs.drop("_drop", "n_dropped").join(drops, _identity(text) == F.col("_id"), "left").drop("_id")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("_drop"), F.xxhash64(F.trim(x))))
    cut = joined.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    return cut.withColumns(
        {
            "n_dropped": F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long"),
            text: F.when(F.col("_drop").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")),
        }
    ).drop("_drop", "_kept")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop recurring lines from every document of a corpus folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_recurring(docs).select("doc_id", "n_dropped", "text")
