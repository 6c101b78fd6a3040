"""Corpus jobs over a folder of tables: documents, labels, benchmark and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.llm import (byte_bpe, decontaminate, jaccard_join, lm_score, main_text, periodic_runs, phrase_dedup,
                          quality_model, quality_rules, ranked_search, secret_scan, suffix_dedup, url_filter)
from kirastat.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
GOOD_FROM = 0.3
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def tokenizer_ranks(spark: SparkSession):
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_rank_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, its place and its similarity."""
    return decontaminate.find_leaks(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and how many look live."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda x: x["kind"] != "other")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.KINDS),
                        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    docs = _texts(spark, data_dir)
    scored = quality_model.score_quality(docs, quality_model.train(docs, labels, "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the bytes they decode to."""
    ranks = tokenizer_ranks(spark)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_texts(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and its number of similar texts."""
    return (jaccard_join.near_duplicate_classes(_texts(spark, data_dir))
            .select("doc_id", "class_id", F.col("n_links").cast("long").alias("n_links")))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return (suffix_dedup.remove_repeated_strings(_texts(spark, data_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, likelihood ratio against trusted text, and verdict for every document."""
    docs = _texts(spark, data_dir)
    ratios = quality_rules.gram_ratios(docs, trusted_documents(spark, data_dir))
    return quality_rules.judge_quality(docs, ratios).drop("text")


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the corpus."""
    docs = _texts(spark, data_dir)
    counts = lm_score.word_counts(docs)
    frequent = lm_score.frequent_words(counts)
    return lm_score.score_likelihood(docs, lm_score.train(docs, frequent), frequent, counts).drop("text")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 35-word windows that occur twice."""
    return (phrase_dedup.remove_repeated_phrases(_texts(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and the like."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests."""
    runs = periodic_runs.find_periodic_runs(docs)
    # Fractions are compared crosswise, in whole numbers; the earlier run stays on a tie.
    better = lambda best, x: F.when(best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x).otherwise(best)
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    none = F.lit(None).cast(periodic_runs.RUN)
    return (runs.withColumn("most", F.aggregate("runs", none, better))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
