"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on the documents that the
stage before it kept. All but the last return the columns of ``docs``. ``run``
writes each stage's result as Parquet and reads it back for the next.

Stages accept nulls in any column, repeated rows, empty tables and extra columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.llm import byte_bpe, decontaminate, jaccard_join, jobs, quality_rules, secret_scan
from kirastat.session import work_root
from kirastat.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that none of its own can clash, with its id and a digest of its text."""
    digest = F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col("doc_id").alias("own_id"),
                       digest.alias("own_md5"))


def _same_document(other: DataFrame):
    return F.col("own_id").eqNullSafe(other["doc_id"]) & (F.col("own_md5") == other["text_md5"])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    own = docs.select("doc_id", "text")
    ratios = quality_rules.gram_ratios(own, jobs.trusted_documents(spark, data_dir))
    everything = _packed(docs).select("document", "document.text")
    return quality_rules.judge_quality(everything, ratios).filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each near-duplicate class, once."""
    classes = jaccard_join.near_duplicate_classes(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    first = (classes.groupBy(F.coalesce("class_text", "text_md5").alias("class"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_md5")).alias("x"))
             .select("x.doc_id", "x.text_md5"))
    return (_packed(docs).join(first, _same_document(first)).dropDuplicates(["own_id", "own_md5"])
            .select("document.*"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    packed = _packed(docs)
    named = packed.select(F.struct("own_id", "own_md5").alias("doc_id"), "document.text")
    leaks = (decontaminate.find_leaks(named, read_table(spark, data_dir, "benchmark"))
             .select(F.col("doc_id.own_id").alias("doc_id"), F.col("doc_id.own_md5").alias("text_md5")).distinct())
    return packed.join(leaks, _same_document(leaks), "left_anti").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; ``n_chars``, where there is one, follows the text.

    Values of the known kinds go even if they look like copied examples.
    """
    found = secret_scan.find_secrets(docs).filter("size(spans) > 0").dropDuplicates(["doc_id", "text_md5"])
    clean = secret_scan.redact(F.col("document.text"), F.col("spans"))
    changed = F.col("document").withField("text", clean)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(clean).cast(docs.schema["n_chars"].dataType))
    return (_packed(docs).join(found, _same_document(found), "left")
            .select(F.when(F.col("spans").isNull(), F.col("document")).otherwise(changed).alias("document")).select("document.*"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``ids``, and take ``text`` from decoding them, which gives the same text."""
    ranks = jobs.tokenizer_ranks(spark)
    encoded = byte_bpe.encode_texts(docs, ranks)
    return byte_bpe.decode_ids(encoded, ranks, decoded="text").withColumn("text", F.decode("text", "UTF-8"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("byte-level BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, with each result in the shared work folder."""
    folder = os.path.join(work_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
