"""Allowing or blocking pages by their URL: explicit rules, then boosted trees.

Rules decide where they fit. All other URLs are judged by gradient-boosted
trees on lexical features (length, depth, share of digits, entropy, number of
parameters, how often the host's suffix is blocked), trained on labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select("page_id", url.alias("url"),
                        F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), UPPER, LOWER).alias("host"),
                        F.regexp_extract(url, AFTER_SCHEME, 2).alias("path"))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = (F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    n = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c))) / F.greatest(n, F.lit(1)))
    return F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of each URL; they are 0 for an empty one."""
    n = F.length("url")
    features = {
        "length": n, "host_length": F.length("host"),
        "depth": F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"))),
        "host_labels": F.size(F.split("host", r"\.")),
        "digit_ratio": F.regexp_count("url", F.lit("[0-9]")) / F.greatest(n, F.lit(1)),
        "hyphens": F.regexp_count("url", F.lit("[-_]")),
        "entropy": entropy(F.col("url")),
        "parameters": F.regexp_count("url", F.lit("[?&][^=&#]+=")),
    }
    return (urls.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in features.items()})
                .withColumn("suffix", F.substring_index("host", ".", -1)))


FEATURES = ["length", "host_length", "depth", "host_labels", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_blocked", "suffix_seen"]


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES,
                max_training_rows: int = 20_000, trees: int = 12) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for every page.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1). The trees are fitted on
    at most ``max_training_rows`` different URLs, picked by a hash, each with its
    more frequent label; how often a suffix is blocked is counted on all rows.
    Rows with nulls are left out. If they do not hold both labels, the one
    label there is (or "allow") is everyone's verdict. Null URLs have an empty
    host and path and are judged like any other; repeated pages all stay.
    """
    labelled = (labelled.where("url is not null and blocked is not null")
                        .select(F.lit(None).cast("long").alias("page_id"), "url", F.col("blocked").cast("double")))
    sample = stored(labelled.groupBy("page_id", "url").agg((F.avg("blocked") >= 0.5).cast("double").alias("blocked"))
                            .orderBy(F.xxhash64("url"), "url").limit(max_training_rows), "labelled-urls")
    sample = stored(with_features(with_host_and_path(sample).join(sample.select("url", "blocked"), "url")), "url-sample")
    prior = 4.0
    share = sample.agg(F.avg("blocked")).first()[0]
    # Stored, so that its size is known and the join below broadcasts it while it is small.
    suffixes = stored(
        labelled.select("blocked", F.translate(F.regexp_extract("url", AFTER_SCHEME, 1), UPPER, LOWER).alias("host"))
                .groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            ((F.sum("blocked") + prior * F.lit(share or 0.0)) / (F.count(F.lit(1)) + prior)).alias("suffix_blocked"),
            F.log1p(F.count(F.lit(1))).alias("suffix_seen")), "url-suffixes")

    def ready(urls: DataFrame) -> DataFrame:
        known = urls.join(suffixes, "suffix", "left").fillna(
            {"suffix_blocked": share or 0.0, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    judged = with_features(with_host_and_path(pages)).withColumn("found", matching_rule(rules))
    if share is None or share in (0.0, 1.0):
        scored = judged.withColumn("block_probability", F.lit(share or 0.0))
    else:
        model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=1).fit(ready(sample))
        scored = model.transform(ready(judged)).withColumn(
            "block_probability", vector_to_array("probability")[1])
    method = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", method).alias("verdict"), "block_probability")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page; the URLs that a rule decides are the labels the trees learn from."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labelled = (with_host_and_path(pages).withColumn("found", matching_rule(RULES)).where("found is not null")
                .select("url", (F.col("found.verdict") == "block").cast("int").alias("blocked")))
    return filter_urls(pages, labelled)
