"""Streaming keep-first dedup of scraped listings.

Rows arrive in row_id order. A row is kept when no earlier row had its
listing id and no earlier row that was first for its own listing id had its
URL: the same two sequential passes as the batch cleaning, but incremental.
Each micro-batch is reduced to its first row per key, and rows whose key is
in the tables written by earlier micro-batches are left out. Every micro-batch
writes to folders named by its number with overwrite, so one that is replayed
after a stop replaces its own earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kirastat.operators.quality import keep_first
from kirastat.plans.cleaning import KEPT_LISTINGS_SQL
from kirastat.session import dataset_folder
from kirastat.sources.tables import LISTINGS_COLUMNS, LISTINGS_SCHEMA, stream_source

BATCH = "batch"
WRITTEN_SCHEMA = T.StructType([*LISTINGS_SCHEMA.fields, T.StructField(BATCH, T.LongType())])

# The rows the stream keeps are the rows the batch keep-first passes keep.
STREAM_DEDUP_LISTINGS_SQL = f"SELECT * FROM ({KEPT_LISTINGS_SQL}) kept"


def keep_new(rows: DataFrame, key: str, seen: DataFrame | None, order_by: str = "row_id") -> DataFrame:
    """The first of ``rows`` for each ``key`` that ``seen`` doesn't hold; null is a key too."""
    first = keep_first(rows, key, order_by)
    if seen is None:
        return first
    # Only the keys of these rows are looked up, so a small batch is broadcast to the history.
    own = rows.select(F.col(key).alias("__own"))
    known = seen.select(F.col(key).alias("__seen")).join(own, F.col("__seen").eqNullSafe(F.col("__own")), "left_semi")
    return first.join(known, F.col(key).eqNullSafe(F.col("__seen")), "left_anti")


def _batch_merger(output: str, first: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def add(rows: DataFrame, key: str, table: str) -> DataFrame:
            """Write the rows with new keys and return them."""
            written = spark.read.schema(WRITTEN_SCHEMA)
            seen = written.parquet(table).filter(F.col(BATCH) < batch_id) if batch_id else None
            path = os.path.join(table, f"{BATCH}={batch_id}")
            keep_new(rows, key, seen).write.mode("overwrite").parquet(path)
            return spark.read.schema(LISTINGS_SCHEMA).parquet(path)

        add(add(batch, "ilan_no", first), "url", output)
    return merge


def start_dedup(spark: SparkSession, source: str, output: str, work: str, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Merge listing files arriving at ``source`` into the table of kept rows at ``output``.

    The first row of every listing id is kept under ``work``, beside the checkpoint.
    """
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(_batch_merger(output, os.path.join(work, "first_per_id")))
              .option("checkpointLocation", os.path.join(work, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_dedup(spark: SparkSession, source: str, output: str, work: str,
              max_files_per_trigger: int | None = None) -> None:
    """Process every file now at ``source`` and stop; rerun to pick up new files."""
    start_dedup(spark, source, output, work, max_files_per_trigger).awaitTermination()


def start_continuous_dedup(spark: SparkSession, source: str, output: str, work: str,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """The dedup as a long-running query (10-second triggers); the caller stops it."""
    return [start_dedup(spark, source, output, work, max_files_per_trigger, available_now=False)]


def read_kept(spark: SparkSession, output: str) -> DataFrame:
    """The kept listings written so far."""
    return spark.read.schema(WRITTEN_SCHEMA).parquet(output).select(*LISTINGS_COLUMNS)


def stream_dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings table through the dedup and return the kept rows once it is read."""
    root = dataset_folder(spark, data_dir, "stream_dedup")
    output = os.path.join(root, "listings")
    run_dedup(spark, stream_source(data_dir, "listings"), output, os.path.join(root, "work"))
    return read_kept(spark, output)
