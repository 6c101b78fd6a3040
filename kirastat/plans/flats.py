"""Jobs over flats: scraped rows that advertise the same flat, whatever listing id or address they came under."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirastat.operators.components import connected_components
from kirastat.sources.tables import read_table


def link_flats(listings: DataFrame) -> DataFrame:
    """``row_id``, ``flat_id`` (the lowest row id of the flat) and ``flat_rows``, once for each row id.

    Rows are linked by an equal listing id or an equal URL, without its query string and
    with A-Z as a-z, also through other rows. Rows with both in common are one node from
    the start, and every key is linked to its lowest node only, so a key with very many
    rows adds no more links than it has different partners.
    """
    url = F.translate(F.substring_index("url", "?", 1), string.ascii_uppercase, string.ascii_lowercase)
    rows = listings.select("row_id", "ilan_no", url.alias("url")).distinct()
    nodes = rows.groupBy("ilan_no", "url").agg(F.min("row_id").alias("node"))

    def links(key: str) -> DataFrame:
        lowest = nodes.groupBy(key).agg(F.min("node").alias("b"))
        return nodes.join(lowest, key).filter("node != b").select(F.col("node").alias("a"), "b")

    linked = connected_components(links("ilan_no").union(links("url")))
    flats = nodes.join(linked, "node", "left").select("ilan_no", "url", F.coalesce("root", "node").alias("flat_id"))
    placed = rows.join(flats, ["ilan_no", "url"]).select("row_id", "flat_id")
    return placed.join(placed.groupBy("flat_id").agg(F.count("*").alias("flat_rows")), "flat_id").select("row_id", "flat_id", "flat_rows")


def group_relisted_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat of every scraped row, so that re-scrapes and relistings count as one."""
    return link_flats(read_table(spark, data_dir, "listings"))


def flat_rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a flat was offered at one rent, with the change from the period before.

    Rows take their place by scrape time, also those that arrived late.
    """
    listings = read_table(spark, data_dir, "listings")
    priced = listings.filter("fiyat is not null").select("row_id", "fiyat", "tarih").dropDuplicates(["row_id"])
    in_order = Window.partitionBy("flat_id").orderBy("tarih", "row_id")
    begins = F.lag("fiyat").over(in_order).eqNullSafe(F.col("fiyat"))
    placed = (priced.join(link_flats(listings).select("row_id", "flat_id"), "row_id")
              .withColumn("begins", F.when(begins, 0).otherwise(1))
              .withColumn("period", F.sum("begins").over(in_order).cast("int")))
    periods = placed.groupBy("flat_id", "period", "fiyat").agg(
        F.min("tarih").alias("first_seen"), F.max("tarih").alias("last_seen"), F.count("*").alias("scrapes"))
    before = F.lag("fiyat").over(Window.partitionBy("flat_id").orderBy("period"))
    return periods.withColumn("change_pct", F.try_divide(100.0 * (F.col("fiyat") - before), before)).select(
        "flat_id", "period", "fiyat", "first_seen", "last_seen", "scrapes", "change_pct")


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test rows of each run show a flat that its training rows held too, and what that does to the error."""
    flats = group_relisted_flats(spark, data_dir).select("row_id", "flat_id")
    lines = (read_table(spark, data_dir, "predictions").select("pred_id", "run_id", "row_id", "split", "y_true", "y_pred")
             .dropDuplicates(["pred_id"]).join(flats, "row_id", "left")
             .withColumn("flat", F.coalesce("flat_id", "row_id")))
    trained = lines.filter("split = 'oof'").select("run_id", "flat").distinct().withColumn("leaked", F.lit(True))
    scored = (lines.filter("split = 'test' and y_pred is not null").join(trained, ["run_id", "flat"], "left")
              .withColumn("leaked", F.coalesce("leaked", F.lit(False))))
    square = (F.col("y_pred") - F.col("y_true")) ** 2
    return scored.groupBy("run_id").agg(
        F.count("*").alias("n"), F.count_if("leaked").alias("leaked"), (100.0 * F.count_if("leaked") / F.count("*")).alias("leaked_pct"),
        F.sqrt(F.avg(square)).alias("rmse_all"), F.sqrt(F.avg(F.when(F.col("leaked"), square))).alias("rmse_leaked"),
        F.sqrt(F.avg(F.when(~F.col("leaked"), square))).alias("rmse_clean"))
