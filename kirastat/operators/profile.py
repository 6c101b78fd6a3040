"""Statistical profiling: column roles, moments, quantiles, counts, correlations, outliers.

Every multi-column report computes all its columns in one aggregate (one
scan) and reshapes the single wide row into long rows with ``inline``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.functions.stats import (as_double, corrected_kurtosis, corrected_skew,
                                      exact_percentiles, pearson_from_parts, pearson_parts)
from kirastat.operators._util import q, rows_to_long
from kirastat.operators.quality import row_digest

PERCENTILES = [1, 5, 10, 25, 50, 75, 90, 95, 99]


def column_role(dtype: T.DataType) -> str | None:
    """'numeric' for integer and floating types, 'categorical' for text, else None."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return None


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, type name, non-null count, null % and role."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).cast("int").alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"c{i}").cast("long").alias("non_null"),
                        F.try_divide((F.col("__rows") - F.col(f"c{i}")) * 100.0, F.col("__rows")).alias("null_pct"),
                        F.lit(column_role(f.dataType)).cast("string").alias("role"))
               for i, f in enumerate(fields)]
    return rows_to_long(wide, structs)


def _numeric_aggs(cols: list[str], ps: list[float]) -> list[Column]:
    aggs = []
    for i, c in enumerate(cols):
        x = as_double(q(c))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}"), exact_percentiles(x, ps).alias(f"p{i}"),
                 F.skewness(x).alias(f"g1_{i}"), F.kurtosis(x).alias(f"g2_{i}")]
    return aggs


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column."""
    wide = df.agg(*_numeric_aggs(cols, [0.25, 0.5, 0.75]))
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("count"),
                        F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                        F.col(f"min{i}").alias("min"), F.col(f"p{i}")[0].alias("p25"),
                        F.col(f"p{i}")[1].alias("median"), F.col(f"p{i}")[2].alias("p75"),
                        F.col(f"max{i}").alias("max"))
               for i, c in enumerate(cols)]
    return rows_to_long(wide, structs)


def shape_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Range, IQR and bias-corrected skewness and excess kurtosis per column."""
    wide = df.agg(*_numeric_aggs(cols, [0.25, 0.75]))
    structs = [F.struct(F.lit(c).alias("column_name"),
                        (F.col(f"max{i}") - F.col(f"min{i}")).alias("value_range"),
                        (F.col(f"p{i}")[1] - F.col(f"p{i}")[0]).alias("iqr"),
                        corrected_skew(F.col(f"g1_{i}"), F.col(f"n{i}")).alias("skew"),
                        corrected_kurtosis(F.col(f"g2_{i}"), F.col(f"n{i}")).alias("kurtosis"))
               for i, c in enumerate(cols)]
    return rows_to_long(wide, structs)


def percentile_table(df: DataFrame, cols: list[str], ps: list[int] = PERCENTILES,
                     exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """Percentiles of each column, one row per (column, p).

    ``exact=True`` interpolates linearly between order statistics;
    ``exact=False`` uses the mergeable quantile sketch of
    ``percentile_approx``, whose memory does not grow with distinct values.
    """
    fr = [p / 100.0 for p in ps]
    aggs = []
    for i, c in enumerate(cols):
        x = as_double(q(c))
        if exact:
            aggs.append(exact_percentiles(x, fr).alias(f"p{i}"))
        else:
            aggs.append(F.percentile_approx(x, F.array(*[F.lit(f) for f in fr]), accuracy).alias(f"p{i}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(p).cast("int").alias("percentile"),
                        F.col(f"p{i}")[j].cast("double").alias("value"))
               for i, c in enumerate(cols) for j, p in enumerate(ps)]
    return rows_to_long(wide, structs)


def _explode_columns(df: DataFrame, cols: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per (input row, column): column_name, value as text, plus ``extra`` columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(*[q(e) for e in extra], F.inline(pairs))


def cardinality(df: DataFrame, cols: list[str], exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column.

    Exact counting shuffles distinct (column, value) pairs, pre-aggregated
    map-side. ``exact=False`` builds one HyperLogLog sketch per column in a
    single aggregate: only the sketches (kilobytes each) are shuffled, and
    they merge across partitions whatever the table size. The sketch size
    is chosen so its standard error is at most ``rsd``. The sketch library
    skips empty strings, so every value is hashed with a fixed one-character
    prefix, which keeps distinct values distinct.
    """
    if not exact:
        lg_k = min(21, max(4, math.ceil(math.log2((1.04 / rsd) ** 2))))
        wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), q(c)), lg_k)).alias(f"d{i}")
                        for i, c in enumerate(cols)])
        return rows_to_long(wide, [F.struct(F.lit(c).alias("column_name"),
                                            F.col(f"d{i}").cast("double").alias("distinct_estimate"))
                                   for i, c in enumerate(cols)])
    pairs = _explode_columns(df, cols).distinct()
    counts = pairs.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    order = F.array(*[F.lit(c) for c in cols])
    return counts.select("column_name", F.col("distinct_values").cast("long")).orderBy(
        F.array_position(order, F.col("column_name")))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count per non-null value and its % of all rows (nulls in the denominator)."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (_explode_columns(df, cols).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").count())
    order = F.array(*[F.lit(c) for c in cols])
    return (counts.select("column_name", "value", F.col("count").cast("long").alias("count"),
                          (F.col("count") * 100.0 / total).alias("pct"))
            .orderBy(F.array_position(order, F.col("column_name")), F.desc("count"), "value"))


def target_by_category(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Target mean, exact median and non-null count per category value."""
    long = _explode_columns(df.withColumn("__y", as_double(q(target))), cols, extra=["__y"])
    stats = (long.filter(F.col("value").isNotNull())
             .groupBy("column_name", "value")
             .agg(F.avg("__y").alias("mean_rent"), F.median("__y").alias("median_rent"),
                  F.count("__y").alias("rows")))
    order = F.array(*[F.lit(c) for c in cols])
    return (stats.select("column_name", "value", "mean_rent", F.col("median_rent").cast("double"),
                         F.col("rows").cast("long"))
            .orderBy(F.array_position(order, F.col("column_name")), F.desc_nulls_last("mean_rent"), "value"))


def _pair_name(i: int, j: int) -> str:
    return f"r{i}_{j}"


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included), pairwise-complete.

    Each unordered pair is aggregated once and mirrored, so r(a, b) = r(b, a)
    exactly. r is null for fewer than two pairs or a constant side.
    """
    if len(cols) < 2:
        raise ValueError("correlation needs two or more columns")
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs += pearson_parts(as_double(q(cols[i])), as_double(q(cols[j])), _pair_name(i, j))
    wide = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = _pair_name(min(i, j), max(i, j))
            r = pearson_from_parts(name)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"{name}__n").cast("long").alias("pairs"),
                                    r.cast("double").alias("r")))
    return rows_to_long(wide, structs)


def high_correlations(df: DataFrame, cols: list[str], threshold: float = 0.7) -> DataFrame:
    """Upper-triangle pairs (in ``cols`` order) with abs(r) strictly above the threshold."""
    pos = F.array(*[F.lit(c) for c in cols])
    m = correlation_matrix(df, cols)
    return (m.filter((F.array_position(pos, F.col("col_a")) < F.array_position(pos, F.col("col_b")))
                     & (F.abs("r") > threshold))
            .select("col_a", "col_b", "r")
            .orderBy(F.desc(F.abs("r")), F.array_position(pos, F.col("col_a")),
                     F.array_position(pos, F.col("col_b"))))


def iqr_bounds(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """One row: p25, p75, iqr, lower and upper fence per column (``<field>_<i>``)."""
    wide = df.agg(*[exact_percentiles(as_double(q(c)), [0.25, 0.75]).alias(f"p{i}") for i, c in enumerate(cols)])
    out = []
    for i, _ in enumerate(cols):
        p25, p75 = F.col(f"p{i}")[0], F.col(f"p{i}")[1]
        iqr = p75 - p25
        out += [p25.alias(f"p25_{i}"), p75.alias(f"p75_{i}"), iqr.alias(f"iqr_{i}"),
                (p25 - k * iqr).alias(f"lower_{i}"), (p75 + k * iqr).alias(f"upper_{i}")]
    return wide.select(*out)


def _bounds_struct(df: DataFrame, cols: list[str], k: float) -> Column:
    """The fences as one scalar-subquery struct; Spark evaluates it once per query."""
    b = iqr_bounds(df, cols, k)
    return b.select(F.struct(*b.columns)).scalar()


def _is_outlier(x: Column, b: Column, i: int) -> Column:
    """True strictly outside the fences; a null value is never an outlier."""
    return F.coalesce((x < b[f"lower_{i}"]) | (x > b[f"upper_{i}"]), F.lit(False))


def iqr_outlier_summary(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Tukey fences and the count and % of all rows strictly outside them, per column."""
    b = _bounds_struct(df, cols, k)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(_is_outlier(as_double(q(c)), b, i)).alias(f"o{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), b[f"p25_{i}"].alias("p25"), b[f"p75_{i}"].alias("p75"),
                        b[f"iqr_{i}"].alias("iqr"), b[f"lower_{i}"].alias("lower"),
                        b[f"upper_{i}"].alias("upper"), F.col(f"o{i}").cast("long").alias("outliers"),
                        F.try_divide(F.col(f"o{i}") * 100.0, F.col("__rows")).alias("outlier_pct"))
               for i, c in enumerate(cols)]
    return rows_to_long(wide, structs)


def flag_outliers(df: DataFrame, col: str, k: float = 1.5, keep: list[str] | None = None,
                  flag: str = "is_outlier") -> DataFrame:
    """Every row with a boolean flag: ``col`` strictly outside its 1.5-IQR fences."""
    b = _bounds_struct(df, [col], k)
    keep = keep if keep is not None else df.columns
    return df.select(*[q(c) for c in keep], _is_outlier(as_double(q(col)), b, 0).alias(flag))


def outlier_values(df: DataFrame, cols: list[str], k: float = 1.5, max_rows: int = 10) -> DataFrame:
    """Sorted distinct outlier values, for columns with 1 to ``max_rows`` outlier rows."""
    b = _bounds_struct(df, cols, k)
    counts = df.agg(*[F.count_if(_is_outlier(as_double(q(c)), b, i)).alias(f"o{i}") for i, c in enumerate(cols)])
    eligible = counts.select(F.array_compact(F.array(*[
        F.when((F.col(f"o{i}") >= 1) & (F.col(f"o{i}") <= max_rows), F.lit(c)) for i, c in enumerate(cols)
    ]))).scalar()
    flagged = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_double(q(c)).alias("value"),
                 _is_outlier(as_double(q(c)), b, i).alias("out"))
        for i, c in enumerate(cols)])))
    pos = F.array(*[F.lit(c) for c in cols])
    return (flagged.filter(F.col("out") & F.array_contains(eligible, F.col("column_name")))
            .select("column_name", "value").distinct()
            .orderBy(F.array_position(pos, F.col("column_name")), "value"))


def dataset_summary(df: DataFrame, identity: str = "row_id") -> DataFrame:
    """Rows, columns by role, missing cells and rows equal to an earlier row.

    Rows are grouped by a digest of the data columns (all but ``identity``)
    once; the missing cells are counted inside that grouping, so it is one shuffle.
    """
    data_cols = [c for c in df.columns if c != identity]
    roles = [column_role(f.dataType) for f in df.schema.fields]
    missing = sum((q(c).isNull().cast("long") for c in df.columns), F.lit(0))
    groups = (df.select(row_digest(df, data_cols).alias("digest"), missing.alias("missing"))
              .groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.sum("missing").alias("missing")))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(roles.count("numeric")).cast("int").alias("numeric_columns"),
        F.lit(roles.count("categorical")).cast("int").alias("categorical_columns"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
