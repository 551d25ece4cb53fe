"""Quality rules: text statistics, and a hashed n-gram likelihood ratio against trusted documents.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one over trusted documents and one
over the whole corpus, and a document scores the mean log ratio of its
n-grams' probabilities. Documents that read like the corpus at large or like
the trusted part score near zero or above; junk falls far below. The lowest
score accepted lies well below the spread of the trusted documents' own
scores, and every document meets the same threshold.

Everything is DataFrame expressions: the corpus is read once to count and
once to score, and only bucket counts (a fixed number of rows) leave the
executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.words import word_list

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 10_000
# The threshold lies this many times as far below the median trusted score as the lowest half percent begins.
LOW_SHARE, FENCE = 0.005, 2.0
MIN_WORDS = 50
SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """Evaluate a value once and use it several times in an expression."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the text."""

    def windows(w: Column) -> Column:
        n = F.size(w)
        return F.when(
            n >= 3,
            F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.xxhash64(*[F.element_at(w, i + k) for k in range(3)])),
        ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i - 1)))
        return _let(_let(F.sort_array(hashes), ordered), lambda twice: union_length(places(hashes, twice)))

    def places(hashes: Column, twice: Column) -> Column:
        """Positions of the windows whose hash is among ``twice``."""
        every = F.sequence(F.lit(0), F.size(hashes) - 1)
        few = lambda: F.filter(every, lambda i: F.array_contains(twice, F.get(hashes, i)))
        # a long list is not searched for every window; sorting brings equal windows together
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s: lambda x, j: F.coalesce(
            (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), F.lit(False)
        )
        many = lambda: _let(placed, lambda s: F.sort_array(F.transform(F.filter(s, same(s)), lambda x: x["i"])))
        return F.when(F.size(twice) <= 100, few()).otherwise(many())

    def union_length(places: Column) -> Column:
        # each window adds the words that the window before it has not covered
        gaps = _let(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get(p, i - 1), F.lit(-3)))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    hashes = _let(words, windows)
    return _let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
    )


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("_words")
    out = docs.withColumn("_words", word_list(F.col(text))).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.char_length(body) - F.char_length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(words),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def _word_hashes(text: Column) -> Column:
    """A hash of each word, ignoring case."""
    return F.transform(word_list(F.lower(text)), lambda w: F.xxhash64(w))


def _buckets(word: Column, following: Column) -> list[Column]:
    """The buckets of a word and of its pair with the following one."""
    return [F.pmod(word, F.lit(BUCKETS)).cast("int"), F.pmod(F.xxhash64(word, following), F.lit(BUCKETS)).cast("int")]


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic; of more than ``limit``, those with the smallest hashes."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    ids = good.filter(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


class LikelihoodRatio:
    """Log ratios per bucket and the lowest accepted score, fitted on a corpus."""

    def __init__(self, ratios: list[float], threshold: float):
        self.ratios = ratios
        self.threshold = threshold

    def score(self, text: Column) -> Column:
        """Mean log ratio over the words and word pairs of a text; null without words."""
        # one text literal, which the optimizer folds into a constant array
        table = F.split(F.lit(",".join(map(repr, self.ratios))), ",").cast("array<double>")

        def mean(h: Column) -> Column:
            pair = lambda x, i: sum(F.get(table, b) for b in _buckets(x, F.get(h, i + 1)))
            total = F.aggregate(F.transform(h, pair), F.lit(0.0), lambda a, x: a + x)
            return F.when(F.size(h) > 0, total / F.size(h))

        return _let(_word_hashes(text), mean)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text") -> LikelihoodRatio:
    """Count both multinomials over all documents and set the threshold.

    ``labels`` (doc_id, quality, toxic) names the trusted documents; at most
    ``TRUSTED_DOCUMENTS`` ids are used, so they fit a broadcast. Without any
    trusted document every ratio is zero and every score passes.
    """
    trusted = F.broadcast(trusted_ids(labels).withColumn("_trusted", F.lit(1)))
    marked = docs.select("doc_id", F.col(text).alias("_text")).join(trusted, "doc_id", "left")
    following = lambda h: F.transform(h, lambda x, i: F.struct(x.alias("word"), F.get(h, i + 1).alias("following")))
    words = marked.select("_trusted", F.inline(_let(_word_hashes(F.col("_text")), following)))
    buckets = words.select("_trusted", F.explode(F.array(*_buckets(F.col("word"), F.col("following")))).alias("bucket"))
    counted = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("good")).collect()
    raw, good = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counted:
        raw[row.bucket] += row.raw
        good[row.bucket] += row.good
    if sum(good) == BUCKETS:
        return LikelihoodRatio([0.0] * BUCKETS, 0.0)
    shift = math.log(sum(raw)) - math.log(sum(good))
    model = LikelihoodRatio([math.log(g) - math.log(r) + shift for g, r in zip(good, raw, strict=True)], 0.0)
    scores = marked.filter("_trusted = 1").select(model.score(F.col("_text")).alias("s"))
    low, middle = scores.agg(F.percentile("s", F.array(F.lit(LOW_SHARE), F.lit(0.5))).alias("p")).first().p or (0.0, 0.0)
    model.threshold = min(0.0, middle - FENCE * (middle - low))
    return model


def judge(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics, ``target_score`` and ``kept`` to every document.

    A null or blank text has no words, so it fails the base rules. Repeated
    rows are judged alike. Columns of the input with the names of added
    columns are replaced.
    """
    model = fit(docs, labels, text)
    out = text_statistics(docs, text).withColumn("target_score", model.score(F.col(text)))
    kept = ~F.col("base_failed") & (F.col("target_score") >= F.lit(model.threshold))
    return out.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_words")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of a corpus folder by the rules and the likelihood ratio."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic")
    return judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "target_score"
    )
