"""Target analysis: rent distribution, log advice, correlations, indicator groups, outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kirastat.functions.stats import as_double, pearson_from_parts, pearson_parts
from kirastat.operators._util import q, rows_to_long
from kirastat.operators.profile import _bounds_struct, _is_outlier


def _shape_label(x: Column, pos: str, neg: str) -> Column:
    return F.when(x > 0, F.lit(pos)).when(x.isNotNull(), F.lit(neg))


def target_distribution(df: DataFrame, target: str) -> DataFrame:
    """n, mean, exact median, sample std, min, max, range and population shape with labels."""
    y = as_double(q(target))
    agg = df.agg(F.count(y).alias("n"), F.avg(y).alias("mean"), F.median(y).alias("median"),
                 F.stddev_samp(y).alias("std"), F.min(y).alias("min"), F.max(y).alias("max"),
                 F.skewness(y).alias("skew"), F.kurtosis(y).alias("kurtosis"))
    return agg.select(
        F.col("n").cast("long"), "mean", F.col("median").cast("double"), "std", "min", "max",
        (F.col("max") - F.col("min")).alias("value_range"), "skew", "kurtosis",
        _shape_label(F.col("skew"), "right-skewed", "left-skewed").alias("skew_label"),
        _shape_label(F.col("kurtosis"), "heavy-tailed", "light-tailed").alias("tail_label"))


def log_transform_advice(df: DataFrame, target: str) -> DataFrame:
    """Population skewness and kurtosis of the target and of ln(1 + target)."""
    y = as_double(q(target))
    ly = F.log1p(y)
    agg = df.agg(F.skewness(y).alias("skew_raw"), F.kurtosis(y).alias("kurtosis_raw"),
                 F.skewness(ly).alias("skew_log"), F.kurtosis(ly).alias("kurtosis_log"))
    return agg.select(
        "skew_raw", "kurtosis_raw", "skew_log", "kurtosis_log",
        (F.abs("skew_raw") - F.abs("skew_log")).alias("skew_improvement"),
        (F.abs("kurtosis_raw") - F.abs("kurtosis_log")).alias("kurtosis_improvement"),
        F.coalesce(F.abs("skew_log") < F.abs("skew_raw"), F.lit(False)).alias("recommend_log"))


def _target_r(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """One row per feature: its pairwise-complete Pearson r with the target."""
    y = as_double(q(target))
    aggs = []
    for i, f in enumerate(features):
        aggs += pearson_parts(as_double(q(f)), y, f"t{i}")
    wide = df.agg(*aggs)
    return rows_to_long(wide, [F.struct(F.lit(f).alias("feature"), pearson_from_parts(f"t{i}").alias("r"))
                               for i, f in enumerate(features)])


def _tiers(x: Column, cuts: list[tuple[float, str]], last: str) -> Column:
    expr = None
    for cut, label in cuts:
        expr = F.when(x > cut, F.lit(label)) if expr is None else expr.when(x > cut, F.lit(label))
    return expr.otherwise(F.lit(last))


def target_correlations(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """r with the target, labelled STRONG / MODERATE / WEAK / VERY WEAK, by signed r."""
    r = _target_r(df, target, features)
    strength = _tiers(F.coalesce(F.abs("r"), F.lit(0.0)),
                      [(0.7, "STRONG"), (0.4, "MODERATE"), (0.2, "WEAK")], "VERY WEAK")
    return r.select("feature", "r", strength.alias("strength")).orderBy(F.desc_nulls_last("r"), "feature")


def signal_tiers(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """abs(r) with the target, tiers STRONG / MODERATE / WEAK / NOISE and tier sizes."""
    r = _target_r(df, target, features).select("feature", F.abs("r").alias("abs_r"))
    tier = F.when(F.col("abs_r").isNotNull(),
                  _tiers(F.col("abs_r"), [(0.4, "STRONG"), (0.2, "MODERATE"), (0.1, "WEAK")], "NOISE"))
    tiered = r.withColumn("tier", tier)
    sizes = tiered.filter(F.col("tier").isNotNull()).groupBy("tier").agg(F.count(F.lit(1)).alias("tier_size"))
    return (tiered.join(sizes, "tier", "left")
            .select("feature", "abs_r", "tier", F.col("tier_size").cast("long"))
            .orderBy(F.desc_nulls_last("abs_r"), "feature"))


def target_by_indicator(df: DataFrame, families: dict[str, list[tuple[str, str]]], target: str) -> DataFrame:
    """Target mean, exact median and row count for each indicator that is true somewhere.

    ``families`` maps a family name to its (indicator column, label) pairs.
    Each row contributes one (family, label) entry per true indicator, so a
    one-hot family adds one entry per row rather than one per indicator.
    """
    # Rows carry the number of a label, not the label, until they are grouped.
    labels = list(dict.fromkeys((family, label) for family, pairs in families.items() for _, label in pairs))
    number = {label: i for i, label in enumerate(labels)}
    found = [F.when(q(column), F.lit(number[family, label])) for family, pairs in families.items() for column, label in pairs]
    long = df.select(as_double(q(target)).alias("__y"), F.explode(F.array_compact(F.array(*found).cast("array<int>"))).alias("__e"))
    named = (F.array(*(F.struct(F.lit(family).alias("family"), F.lit(label).alias("label")) for family, label in labels))
             .cast("array<struct<family:string,label:string>>"))
    stats = _rent_stats(long.groupBy("__e")).select(F.get(named, F.col("__e")).alias("__e"), "mean_rent", "median_rent", "rows")
    return _ordered(stats.select("__e.*", "mean_rent", "median_rent", "rows"), list(families))


def target_by_label(df: DataFrame, families: dict[str, Column], target: str) -> DataFrame:
    """:func:`target_by_indicator` with each family given as its label, for any number of labels."""
    found = [F.when(label.isNotNull(), F.struct(F.lit(family).alias("family"), label.alias("label")))
             for family, label in families.items()]
    long = df.select(as_double(q(target)).alias("__y"), F.explode(F.array_compact(F.array(*found))).alias("__e"))
    return _ordered(_rent_stats(long.groupBy(F.col("__e.family").alias("family"), F.col("__e.label").alias("label"))), list(families))


def _rent_stats(groups: GroupedData) -> DataFrame:
    return groups.agg(F.avg("__y").alias("mean_rent"), F.median("__y").cast("double").alias("median_rent"),
                      F.count(F.lit(1)).cast("long").alias("rows"))


def _ordered(stats: DataFrame, families: list[str]) -> DataFrame:
    order = F.array(*[F.lit(f) for f in families])
    return stats.orderBy(F.array_position(order, F.col("family")), F.desc_nulls_last("mean_rent"), "label")


def group_spread(indicator_stats: DataFrame) -> DataFrame:
    """Max minus min, and max over min, of the group means of each family."""
    return (indicator_stats.filter(F.col("mean_rent").isNotNull())
            .groupBy("family")
            .agg(F.count(F.lit(1)).cast("long").alias("groups"), F.max("mean_rent").alias("max_mean"),
                 F.min("mean_rent").alias("min_mean"))
            .select("family", "groups", "max_mean", "min_mean",
                    (F.col("max_mean") - F.col("min_mean")).alias("spread"),
                    F.try_divide(F.col("max_mean"), F.col("min_mean")).alias("ratio"))
            .orderBy("family"))


def outlier_impact(df: DataFrame, target: str, k: float = 1.5) -> DataFrame:
    """Fences, outlier count, share and range, and mean with and without outliers."""
    b = _bounds_struct(df, [target], k)
    y = as_double(q(target))
    out = _is_outlier(y, b, 0)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), F.count_if(out).alias("outliers"),
                 F.min(F.when(out, y)).alias("min_outlier"), F.max(F.when(out, y)).alias("max_outlier"),
                 F.avg(y).alias("mean_all"), F.avg(F.when(~out, y)).alias("mean_without"))
    pct = F.try_divide(F.col("outliers") * 100.0, F.col("__rows"))
    return agg.select(
        b["iqr_0"].alias("iqr"), b["lower_0"].alias("lower"), b["upper_0"].alias("upper"),
        F.col("outliers").cast("long"), pct.alias("outlier_pct"), "min_outlier", "max_outlier",
        "mean_all", "mean_without",
        F.when(pct > 10, "high").when(pct > 5, "moderate").otherwise("low").alias("severity"))


def outlier_contrast(df: DataFrame, target: str, features: list[str], k: float = 1.5) -> DataFrame:
    """Feature means of target outliers against the rest, as a % difference.

    Features not in the table are skipped; the result is empty without outliers.
    """
    features = [f for f in features if f in df.columns]
    b = _bounds_struct(df, [target], k)
    out = _is_outlier(as_double(q(target)), b, 0)
    aggs = [F.count_if(out).alias("__outliers")]
    for i, f in enumerate(features):
        x = as_double(q(f))
        aggs += [F.avg(F.when(out, x)).alias(f"o{i}"), F.avg(F.when(~out, x)).alias(f"r{i}")]
    wide = df.agg(*aggs).filter(F.col("__outliers") > 0)
    return rows_to_long(wide, [F.struct(F.lit(f).alias("feature"), F.col(f"o{i}").alias("outlier_mean"),
                                        F.col(f"r{i}").alias("rest_mean"),
                                        F.try_divide((F.col(f"o{i}") - F.col(f"r{i}")) * 100.0,
                                                     F.col(f"r{i}")).alias("diff_pct"))
                               for i, f in enumerate(features)])
