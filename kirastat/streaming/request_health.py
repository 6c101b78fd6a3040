"""Hourly request counts per channel from the request stream, corrected whenever late requests arrive.

The stream keeps a running total for each hour and channel, without a
watermark, so a request counts in its own hour however late it comes. Each
micro-batch writes the totals that it changed into a folder named by its batch
id, with overwrite: a batch that is repeated after a failure replaces its own
output. Readers take the newest total of each hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirastat.operators import score
from kirastat.plans.scoring import CHECKED_REQUESTS_SQL
from kirastat.session import dataset_folder
from kirastat.sources.tables import PRICE_REQUESTS_SCHEMA, read_table, stream_source

STREAM_REQUEST_HEALTH_SQL = f"""
SELECT date_trunc('hour', received_at)::TIMESTAMP AS hour, channel, count(*)::BIGINT AS requests,
       (count(*) FILTER (WHERE len(errors) > 0))::BIGINT AS rejected, 100.0 * count(*) FILTER (WHERE len(errors) > 0) / count(*) AS rejected_pct
FROM ({CHECKED_REQUESTS_SQL}) GROUP BY 1, 2
"""


def hourly_totals(requests: DataFrame, options: DataFrame) -> DataFrame:
    """Requests and rejected requests per UTC hour and channel, of a table or a stream."""
    second = F.unix_seconds("received_at")
    hour = F.timestamp_seconds(second - F.pmod(second, F.lit(3600)))
    return (score.validate_requests(requests, options).groupBy(hour.alias("hour"), "channel")
            .agg(F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("rejected")))


def start_counting(spark: SparkSession, source: str, options: DataFrame, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count request files arriving at ``source``; changed totals go under ``output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    reader = spark.readStream.schema(PRICE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (hourly_totals(reader.parquet(source), options).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_health(spark: SparkSession, output: str) -> DataFrame:
    """The newest totals of every hour and channel, with the share of rejected requests."""
    newest = F.max_by(F.struct("requests", "rejected"), "batch").alias("newest")
    return (spark.read.parquet(output).groupBy("hour", "channel").agg(newest)
            .select("hour", "channel", "newest.*", (100.0 * F.col("newest.rejected") / F.col("newest.requests")).alias("rejected_pct")))


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log into hourly counts; return them once it is read."""
    root = dataset_folder(spark, data_dir, "request_health")
    output = os.path.join(root, "totals")
    start_counting(spark, stream_source(data_dir, "price_requests"), read_table(spark, data_dir, "form_options"), output,
                   os.path.join(root, "checkpoint")).awaitTermination()
    return read_health(spark, output)
