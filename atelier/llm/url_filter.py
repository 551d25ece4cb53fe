"""URL filter: listed sites by rule, all others by boosted trees on lexical features.

Rules name a host and a path; the longest one that fits decides. The URLs that
rules decide are also the labelled examples: gradient-boosted trees learn from
them what blocked addresses look like and judge every URL that no rule covers.
They also see how other listed hosts with the same suffix were judged. A host's
own URLs are left out of that, as rules mostly list a host as a whole and its
own share would only repeat its rule.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.words import save

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# Trees are fitted on at most so many labelled URLs, those with the smallest hashes.
LABELLED_URLS = 20_000
FEATURES = [
    "length", "depth", "digit_ratio", "entropy", "parameters", "host_length", "host_labels", "hyphens", "is_secure",
    "domain_blocked", "domain_hosts", "ending_blocked",
]
# Labels at the end of a host that make up each suffix with statistics.
SUFFIXES = {"domain": 2, "ending": 1}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule (host, path, verdict) that fits, else null.

    A rule fits its host and all subdomains where the path begins with the
    rule's. Rules meet distinct hosts, not pages, so a busy host costs one row.
    """
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    hosts = urls.select("host").distinct().withColumn("suffix", suffix)
    named = rules.select(F.col("host").alias("suffix"), F.col("path").alias("begins"), "verdict", F.concat("host", "path").alias("rule"))
    fit = F.struct((-F.char_length("rule")).alias("order"), "rule", "begins", "verdict")
    by_host = hosts.join(named, "suffix").groupBy("host").agg(F.sort_array(F.collect_list(fit)).alias("_fits"))
    first = F.get(F.filter("_fits", lambda r: F.startswith(F.col("path"), r["begins"])), F.lit(0))
    found = urls.join(by_host, "host", "left").withColumn("_fit", first)
    return found.withColumns({"rule": F.col("_fit.rule"), "rule_verdict": F.col("_fit.verdict")}).drop("_fits", "_fit")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.char_length(text)
    share = lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / n
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(n > 0, F.aggregate(bits, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to rows (url, host, path)."""
    url = F.coalesce("url", F.lit(""))
    count = lambda c, x: (F.char_length(c) - F.char_length(F.replace(c, F.lit(x), F.lit("")))).cast("double")
    digits = F.char_length(url) - F.char_length(F.translate(url, "0123456789", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns(
        {
            "length": F.char_length(url).cast("double"),
            "depth": count(F.col("path"), "/"),
            "digit_ratio": digits / F.greatest(F.char_length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.when(query != "", count(query, "&") + 1).otherwise(0.0),
            "host_length": F.char_length("host").cast("double"),
            "host_labels": count(F.col("host"), ".") + 1,
            "hyphens": count(url, "-"),
            "is_secure": F.startswith(url, F.lit("https:")).cast("double"),
        }
    )


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """For each host, how other hosts with its suffixes were judged, from rows (host, rule_verdict).

    ``domain_blocked`` and ``ending_blocked`` are the mean blocked shares of the
    other listed hosts, 0.5 without any; ``domain_hosts`` says how many there
    are, up to ten. Each host counts once however many URLs it has. Shares are
    rounded to tenths, so that what is missing from one doesn't give away the
    host's own verdict.
    """
    share = F.avg((F.col("rule_verdict") == "block").cast("double"))
    hosts = save(urls.sparkSession, urls.groupBy("host").agg(share.alias("share")), "host-verdicts")
    own, listed = F.coalesce("share", F.lit(0.0)), F.col("share").isNotNull().cast("long")
    found = hosts
    for name, labels in SUFFIXES.items():
        suffix = F.substring_index("host", ".", -labels)
        totals = hosts.filter("share is not null").groupBy(suffix.alias("_suffix")).agg(F.sum("share").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        found = found.join(totals, suffix == F.col("_suffix"), "left")
        others = F.coalesce("_n", F.lit(0)) - listed
        mean = F.when(others > 0, F.round((F.col("_sum") - own) / others, 1)).otherwise(0.5)
        found = found.withColumns({f"{name}_blocked": mean, f"{name}_hosts": F.least(others, F.lit(10)).cast("double")}).drop("_suffix", "_sum", "_n")
    return found.select(F.col("host").alias("_host"), "domain_blocked", "domain_hosts", "ending_blocked")


def learn_chances(urls: DataFrame) -> DataFrame:
    """Add ``block_chance`` to rows (url, host, path, rule_verdict), learnt from those with a verdict.

    Without blocked or without allowed examples there is nothing to tell apart, and the chance is 0.
    """
    listed = urls.filter(F.col("rule_verdict").isNotNull())
    listed = listed.select("url", "host", "path", (F.col("rule_verdict") == "block").cast("double").alias("label"))
    sample = save(urls.sparkSession, listed.orderBy(F.xxhash64("url"), "url").limit(LABELLED_URLS), "labelled-urls")
    if sample.select("label").distinct().count() < 2:
        return urls.withColumn("block_chance", F.lit(0.0))
    statistics = save(urls.sparkSession, suffix_statistics(urls), "suffixes")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    seen = lambda rows: vectors.transform(lexical_features(rows).join(statistics, F.col("host") == F.col("_host")))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=10, maxDepth=4, seed=1)
    scored = trees.fit(seen(sample).select("_features", "label")).transform(seen(urls))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_chance"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` to rows with a ``url``.

    Rules decide first. Without blocked or without allowed examples, URLs
    outside the rules are allowed. Input columns with the names of added ones
    are replaced.
    """
    host, path = split_url(F.col("url"))
    added = ["probability", "prediction", "rawPrediction", "rule", "rule_verdict", "verdict", "block_chance", "label", "_host", "_features", *FEATURES]
    urls = match_rules(pages.drop(*added).withColumns({"host": host, "path": path}), rules)
    learned = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    return learn_chances(urls).withColumn("verdict", F.coalesce("rule_verdict", learned)).select(
        *[c for c in urls.columns if c != "rule_verdict"], "verdict", "block_chance"
    )


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page of a corpus folder."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "block_chance")
