"""Exact order statistics per group, without bringing a whole group into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 256


def values_at_ranks(rows: DataFrame, group: str, value: str, ranks: Callable[[Column], Column]) -> DataFrame:
    """The k-th smallest values of each group, for non-negative numbers.

    ``ranks`` turns the number of a group's values into an array of distinct ranks,
    counted from 1. Returns ``group``, ``rank`` and ``value``; ranks beyond the
    group's size are absent. Null is a group of its own, and null values are ignored.

    Values are first counted in buckets of nearly equal size. Only the buckets that
    hold a wanted rank are then sorted.
    """
    own = (rows.select(F.col(group).alias("group"), F.col(value).cast("double").alias("value")).dropna(subset=["value"])
           .withColumn("bucket", F.coalesce(F.floor(F.log2("value") * BUCKETS_PER_DOUBLING), F.lit(-(1 << 40)))))
    by_group = Window.partitionBy("group")
    wanted = (own.groupBy("group", "bucket").agg(F.count("*").alias("n"))
              .withColumn("until", F.sum("n").over(by_group.orderBy("bucket")))
              .withColumn("size", F.sum("n").over(by_group))
              .withColumn("rank", F.explode(ranks(F.col("size"))))
              .filter("rank <= until and rank > until - n")
              .select(F.col("group").alias("of"), F.col("bucket").alias("inside"), "rank",
                      (F.col("until") - F.col("n")).alias("before")))
    here = own["group"].eqNullSafe(wanted["of"]) & (own["bucket"] == wanted["inside"])
    in_order = Window.partitionBy("group", "rank").orderBy("value")
    return (own.join(wanted, here).groupBy("group", "rank", "before", "value").agg(F.count("*").alias("n"))
            .withColumn("until", F.col("before") + F.sum("n").over(in_order))
            .filter("rank <= until and rank > until - n").select("group", "rank", "value"))


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of each group (``group``, ``median``); the mean of the middle two for an even count."""
    middle = lambda n: F.array_distinct(F.array(F.floor((n + 1) / 2), F.floor((n + 2) / 2)))
    return values_at_ranks(rows, group, value, middle).groupBy("group").agg(F.avg("value").alias("median"))
