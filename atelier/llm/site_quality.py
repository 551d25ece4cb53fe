"""Quality of documents from their text and from the sites they come from.

A linear classifier over hashed words gives each text a chance of being good.
The chances are summed per site and per section of a site, over all documents.
A section's quality is drawn toward its site's, and a site's toward that of
the whole corpus, the more so the fewer documents it has. A document's chance
is then shifted by how far its section departs from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.words import hash_words, save

FEATURES = 1 << 18
# The classifier is fitted on at most so many labelled documents, those with the smallest hashes.
LABELLED_DOCUMENTS = 20_000
STEPS, PENALTY, STEP = 300, 1e-6, 2.0
# Documents' worth of evidence that the level above counts for.
PRIOR_DOCUMENTS = 50.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word features of each text in one array, and their number per text."""
    words, bounds = hash_words(texts)
    places = (words & np.uint64(FEATURES - 1)).astype(np.int32)
    rows = [np.unique(places[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([*rows, np.zeros(0, np.int32)]), np.array([len(r) for r in rows], np.int64)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat, counts = _features(batch.column("text"))
        rows = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), flat)
        yield pa.record_batch([batch.column("good"), rows], ["good", "features"])


def _margins(weights: np.ndarray, flat: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bias plus the summed weights of each row, scaled by the root of its length."""
    total = np.bincount(rows, weights[flat], minlength=len(counts))
    return weights[-1] + total / np.sqrt(np.maximum(counts, 1))


def fit_words(sample: pd.DataFrame) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; rows hold ``good`` (0 or 1) and ``features``.

    The last weight is the bias. Without rows of both kinds only the bias is
    set, toward the kind there is.
    """
    weights = np.zeros(FEATURES + 1)
    good = sample["good"].to_numpy(float)
    if len(set(good)) < 2:
        weights[-1] = 0.0 if not len(good) else 4.0 * (2 * good[0] - 1)
        return weights
    counts = sample["features"].str.len().to_numpy()
    flat, rows = np.concatenate(sample["features"].to_list()).astype(np.int64), np.repeat(np.arange(len(good)), counts)
    # both kinds weigh the same, however rare one is
    share = np.where(good == 1, 0.5 / good.sum(), 0.5 / (1 - good).sum())
    scale, before = 1 / np.sqrt(np.maximum(counts, 1)), weights
    for step in range(STEPS):
        ahead = weights + step / (step + 3) * (weights - before)
        error = share * (1 / (1 + np.exp(-_margins(ahead, flat, rows, counts))) - good)
        slope = np.append(np.bincount(flat, (error * scale)[rows], minlength=FEATURES), error.sum()) + PENALTY * ahead
        before, weights = weights, ahead - STEP * slope
    # back from equal weights to the share of good examples
    weights[-1] += np.log(good.mean() / (1 - good.mean()))
    return weights


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, counts = _features(batch.column("text"))
            margin = _margins(weights, flat, np.repeat(np.arange(len(counts)), counts), counts)
            evidence = np.clip(margin, -30, 30)
            keep = [batch.column(c) for c in ("doc_id", "host", "path")]
            yield pa.record_batch([*keep, pa.array(evidence)], ["doc_id", "host", "path", "evidence"])

    return run


def _logit(p):
    return F.log(p / (1 - p))


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text", host: str = "host", path: str = "path") -> DataFrame:
    """``doc_id``, ``text_chance``, ``site_chance``, ``chance`` and ``kept`` for every row.

    ``labels`` (doc_id, quality, toxic) holds the examples; good ones are of
    quality 1 and not toxic. A null or empty text has only the prior evidence.
    Null hosts form one site, null paths one section of their site.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), F.col(text).alias("text"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min(good).alias("good"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    examples = texts.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("good", "text")
    weights = fit_words(examples.mapInArrow(_feature_rows, "good int, features array<int>").toPandas())

    scored = save(spark, texts.mapInArrow(_score(weights), "doc_id long, host string, path string, evidence double"), "evidence")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("s"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    whole = hosts.agg((F.sum("host_s") / F.sum("host_n")).alias("overall"))
    drawn = lambda s, n, above: (F.col(s) + PRIOR_DOCUMENTS * F.col(above)) / (F.col(n) + PRIOR_DOCUMENTS)
    sites = hosts.crossJoin(F.broadcast(whole)).withColumn("host_chance", drawn("host_s", "host_n", "overall"))
    sites = sites.select(F.col("host").alias("_host"), "overall", "host_chance")
    posterior = sections.join(sites, F.col("host").eqNullSafe(F.col("_host"))).select(
        "_host", F.col("path").alias("_path"), "overall", drawn("s", "n", "host_chance").alias("site_chance")
    )
    joined = scored.join(posterior, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    total = F.col("evidence") + _logit(F.col("site_chance")) - _logit(F.col("overall"))
    out = joined.withColumns({"text_chance": chance, "chance": 1 / (1 + F.exp(-total))})
    return out.select("doc_id", "text_chance", "site_chance", "chance", (F.col("chance") >= 0.5).alias("kept"))


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of a corpus folder; its source is the site and its language the section."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "lang", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return score_documents(docs, labels, host="source", path="lang")
