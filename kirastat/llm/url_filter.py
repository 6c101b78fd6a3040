"""Allowing or blocking pages by their URL.

Rules decide where one fits. For all other URLs, gradient-boosted trees decide by
lexical features. They learn from the URLs that the rules have judged. Only
DataFrame functions and Spark's own learner are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirastat.operators._util import broadcast_if_small

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SENT_SUFFIXES = 200_000
ALPHABET = SMALL + "0123456789-._/?=&:#%"
FEATURES = ["length", "host_length", "depth", "host_labels", "digits", "entropy", "parameters", "suffix_urls",
            "suffix_length"]
TRAINING_URLS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (small letters) and path of a URL; both empty without ``://`` and for null."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character; characters outside ``ALPHABET`` count as one."""
    length = F.greatest(F.length(text), F.lit(1))
    counts = [F.length(text) - F.length(F.translate(text, c, "")) for c in ALPHABET]
    counts.append(F.length(F.translate(text, ALPHABET, "")))
    return -reduce(Column.__add__, [F.when(c > 0, c / length * F.log2(c / length)).otherwise(0.0) for c in counts])


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """Verdict for every URL: ``allow`` or ``block``.

    ``rules`` maps a rule such as ``example.com/en/`` to its verdict. Returns one
    row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``blocked``, the learned probability.

    The trees learn from at most ``training_urls`` URLs, chosen by a hash among
    those that a rule fits; counts by suffix use all URLs. If the rules have
    given only one verdict, all others get it too, and ``allow`` without any.
    A null or broken URL has an empty host and path and is judged like others.
    """
    address = F.col(f"`{url}`").cast("string")
    host, path = host_and_path(address)
    text = F.translate(F.coalesce(address, F.lit("")), CAPITALS, SMALL)
    own = (pages.select(F.col(f"`{page_id}`").alias("page_id"), text.alias("text"), host.alias("host"), path.alias("path"))
           .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
           .withColumn("suffix", F.substring_index("host", ".", -1)))
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    own = own.withColumn("label", (verdict[F.col("rule")] == "block").cast("double") if rules else F.lit(None).cast("double"))

    suffixes = own.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_urls"))
    # Most URLs share a few suffixes, so they are not dealt by suffix while the counts are few enough to send round.
    described = own.join(broadcast_if_small(suffixes, SENT_SUFFIXES), "suffix").select(
        "page_id", "host", "path", "rule", "label", "suffix_urls", F.length("suffix").alias("suffix_length"),
        F.xxhash64("text").alias("mixed"),
        F.length("text").alias("length"), F.length("host").alias("host_length"),
        F.size(F.split("path", "/")).alias("depth"), F.size(F.split("host", r"\.")).alias("host_labels"),
        (1 - F.length(F.translate("text", "0123456789", "")) / F.greatest(F.length("text"), F.lit(1))).alias("digits"),
        _entropy(F.col("text")).alias("entropy"),
        (F.length("text") - F.length(F.translate("text", "=&", ""))).alias("parameters"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)

    sample = (vectors.filter("label is not null").select("features", "label", "mixed")
              .orderBy("mixed").limit(training_urls).coalesce(2).cache())
    counts = dict(sample.groupBy("label").count().collect())
    classes = list(counts)
    if len(classes) == 2:
        weight = F.when(F.col("label") > 0, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values()) / 2
        trees = GBTClassifier(maxIter=15, maxDepth=3, maxBins=32, seed=1, cacheNodeIds=False,
                              weightCol="weight").fit(sample.withColumn("weight", weight))
        judged = trees.transform(vectors).withColumn("blocked", F.round(vector_to_array("probability")[1], 6))
    else:
        judged = vectors.withColumn("blocked", F.lit(classes[0] if classes else 0.0))
    sample.unpersist()
    certain = F.coalesce(F.col("label"), (F.col("blocked") >= 0.5).cast("double"))
    return judged.select("page_id", "host", "path", "rule",
                         F.when(certain > 0, "block").otherwise("allow").alias("verdict"), "blocked")
