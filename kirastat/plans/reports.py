"""Report jobs over raw listings: null audits, profiling and target analysis.

All reports read every row of the raw table (repeated rows count) and treat
only true nulls as missing: text such as 'NA' is a value here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.functions import encoders, vocab
from kirastat.operators import encode, profile, quality, target
from kirastat.session import dataset_folder
from kirastat.sources.tables import LISTINGS_COLUMNS, LISTINGS_DATA_COLUMNS, LISTINGS_SCHEMA, read_table, write_table

TEXT_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields if f.dataType.simpleString() == "string"]
HEATING_FAMILY = "isinma"
HOOD_FAMILY = "mahalle"
CONTRAST_FEATURES = ["net_m2", "banyo_sayisi", "total_rooms"]


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------- null audits

def _null_flags_sql() -> str:
    return " + ".join(f"({c} IS NULL)::INT" for c in LISTINGS_COLUMNS)


NULLS_BY_COLUMN_SQL = f"""
SELECT column_name, null_count, 100.0 * null_count / rows AS null_pct, rows - null_count AS non_null
FROM ({_union([f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS null_count, count(*)::BIGINT AS rows FROM listings" for c in LISTINGS_COLUMNS])})
WHERE null_count > 0
ORDER BY null_count DESC, column_name
"""

NULLS_BY_ROW_SQL = f"""
SELECT k::INT AS nulls_per_row, count(*)::BIGINT AS rows
FROM (SELECT {_null_flags_sql()} AS k FROM listings)
WHERE k >= 1 GROUP BY k ORDER BY k
"""

NULL_SUMMARY_SQL = f"""
WITH r AS (SELECT {_null_flags_sql()} AS k FROM listings),
c AS (SELECT {" + ".join(f"(CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)" for c in LISTINGS_COLUMNS)} AS n FROM listings)
SELECT (count(*) * {len(LISTINGS_COLUMNS)})::BIGINT AS total_cells,
       coalesce(sum(k), 0)::BIGINT AS null_cells,
       100.0 * sum(k) / (count(*) * {len(LISTINGS_COLUMNS)}) AS null_pct,
       count(*) FILTER (WHERE k > 0)::BIGINT AS rows_with_nulls,
       count(*) FILTER (WHERE k = 0)::BIGINT AS complete_rows,
       (SELECT n FROM c)::INT AS columns_with_nulls
FROM r
"""

DUPLICATE_ROWS_SQL = f"""
SELECT sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicate_rows, 100.0 * sum(n - 1) / sum(n) AS duplicate_pct
FROM (SELECT count(*) AS n FROM listings GROUP BY {", ".join(LISTINGS_DATA_COLUMNS)})
"""


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, share and non-null count of each listings column with a null."""
    return quality.nulls_by_column(_listings(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings rows have exactly k null cells, for each k >= 1."""
    return quality.nulls_by_row(_listings(spark, data_dir))


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table null totals of listings."""
    return quality.null_summary(_listings(spark, data_dir))


def null_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three null audits as one tidy report: (report, item, metric, value).

    All three derive from one grouped scan; Spark reuses its shuffle for the
    three branches of the union.
    """
    raw = _listings(spark, data_dir)
    by_col = quality.nulls_by_column(raw)
    by_row = quality.nulls_by_row(raw)
    summary = quality.null_summary(raw)
    parts = [
        by_col.select(F.lit("by_column").alias("report"), F.col("column_name").alias("item"),
                      F.inline(F.array(
                          F.struct(F.lit("null_count").alias("metric"), F.col("null_count").cast("double").alias("value")),
                          F.struct(F.lit("null_pct").alias("metric"), F.col("null_pct").alias("value")),
                          F.struct(F.lit("non_null").alias("metric"), F.col("non_null").cast("double").alias("value"))))),
        by_row.select(F.lit("by_row").alias("report"), F.col("nulls_per_row").cast("string").alias("item"),
                      F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")),
        summary.select(F.lit("summary").alias("report"), F.lit("listings").alias("item"),
                       F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                          for c in summary.columns]))),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows equal to an earlier row on the 28 data columns; reports, removes nothing."""
    return quality.duplicate_rows(_listings(spark, data_dir), LISTINGS_DATA_COLUMNS)


# ------------------------------------------------------------------ profiling

def _role_sql(dtype: str) -> str:
    return {"bigint": "'numeric'", "double": "'numeric'", "string": "'categorical'"}.get(dtype, "NULL")


COLUMN_PROFILE_SQL = _union([
    f"SELECT {i + 1}::INT AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name})::BIGINT AS non_null, 100.0 * (count(*) - count({f.name})) / count(*) AS null_pct, "
    f"{_role_sql(f.dataType.simpleString())}::VARCHAR AS role FROM listings"
    for i, f in enumerate(LISTINGS_SCHEMA.fields)]) + "\nORDER BY position"

DESCRIBE_NUMERIC_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM listings"
    for c in vocab.MEASURE_COLUMNS])

SHAPE_STATS_SQL = _union([
    f"SELECT '{c}' AS column_name, (max({c}) - min({c}))::DOUBLE AS value_range, "
    f"quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr, "
    f"CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END AS skew, "
    f"CASE WHEN count({c}) >= 4 AND var_pop({c}) > 0 THEN kurtosis({c}) END AS kurtosis FROM listings"
    for c in vocab.MEASURE_COLUMNS])

CATEGORY_CARDINALITY_SQL = _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct_values FROM listings"
    for c in TEXT_COLUMNS])

VALUE_COUNTS_SQL = "SELECT column_name, value, count, pct FROM (" + _union([
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*)::BIGINT AS count, "
    f"100.0 * count(*) / (SELECT count(*) FROM listings) AS pct, {i} AS pos FROM listings "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for i, c in enumerate(vocab.CATEGORICAL_COLUMNS)]) + ") ORDER BY pos, count DESC, value"

RENT_BY_CATEGORY_SQL = "SELECT column_name, value, mean_rent, median_rent, rows FROM (" + _union([
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, avg(fiyat) AS mean_rent, "
    f"quantile_cont(fiyat, 0.5) AS median_rent, count(fiyat)::BIGINT AS rows, {i} AS pos FROM listings "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for i, c in enumerate(vocab.CATEGORICAL_COLUMNS)]) + ") ORDER BY pos, mean_rent DESC NULLS LAST, value"


def _pearson_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END")


CORRELATION_MATRIX_SQL = _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b})::BIGINT AS pairs, "
    + (f"CASE WHEN ({_pearson_sql(a, b)}) IS NOT NULL THEN 1.0 END" if a == b else _pearson_sql(a, b))
    + " AS r FROM listings"
    for a in vocab.MEASURE_COLUMNS for b in vocab.MEASURE_COLUMNS])

HIGH_CORRELATIONS_SQL = "SELECT col_a, col_b, r FROM (" + _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(a, b)} AS r, {i} AS ia, {j} AS jb FROM listings"
    for i, a in enumerate(vocab.MEASURE_COLUMNS) for j, b in enumerate(vocab.MEASURE_COLUMNS) if i < j
]) + ") WHERE abs(r) > 0.7 ORDER BY abs(r) DESC, ia, jb"


def _fences_sql(c: str) -> str:
    return (f"(SELECT quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75, "
            f"quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr, "
            f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower, "
            f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper "
            f"FROM listings)")


IQR_OUTLIER_SUMMARY_SQL = _union([
    f"SELECT '{c}' AS column_name, b.p25, b.p75, b.iqr, b.lower, b.upper, "
    f"count(*) FILTER (WHERE l.{c} < b.lower OR l.{c} > b.upper)::BIGINT AS outliers, "
    f"100.0 * count(*) FILTER (WHERE l.{c} < b.lower OR l.{c} > b.upper) / count(*) AS outlier_pct "
    f"FROM listings l, {_fences_sql(c)} b GROUP BY b.p25, b.p75, b.iqr, b.lower, b.upper"
    for c in vocab.MEASURE_COLUMNS])

FLAG_OUTLIERS_SQL = f"""
SELECT l.row_id, l.fiyat, coalesce(l.fiyat < b.lower OR l.fiyat > b.upper, false) AS is_outlier
FROM listings l, {_fences_sql("fiyat")} b
"""

OUTLIER_VALUES_SQL = "SELECT column_name, value FROM (" + _union([
    f"SELECT DISTINCT '{c}' AS column_name, l.{c}::DOUBLE AS value, {i} AS pos FROM listings l, {_fences_sql(c)} b "
    f"WHERE (l.{c} < b.lower OR l.{c} > b.upper) AND (SELECT count(*) FROM listings l2, {_fences_sql(c)} b2 "
    f"WHERE l2.{c} < b2.lower OR l2.{c} > b2.upper) BETWEEN 1 AND 10"
    for i, c in enumerate(vocab.MEASURE_COLUMNS)]) + ") ORDER BY pos, value"

PERCENTILE_TABLE_SQL = _union([
    f"SELECT '{c}' AS column_name, {p}::INT AS percentile, quantile_cont({c}, {p / 100}) AS value FROM listings"
    for c in vocab.MEASURE_COLUMNS for p in profile.PERCENTILES])

DATASET_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS rows, {len(LISTINGS_COLUMNS)}::INT AS columns, 6::INT AS numeric_columns,
       {len(TEXT_COLUMNS)}::INT AS categorical_columns, sum({_null_flags_sql()})::BIGINT AS missing_cells,
       (SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM listings
                                GROUP BY {", ".join(LISTINGS_DATA_COLUMNS)}))::BIGINT AS duplicate_rows
FROM listings
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, non-null count, null share and role of each listings column."""
    return profile.column_profile(_listings(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the listing measures."""
    return profile.describe_numeric(_listings(spark, data_dir), vocab.MEASURE_COLUMNS)


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, IQR and bias-corrected skewness and kurtosis of the listing measures."""
    return profile.shape_stats(_listings(spark, data_dir), vocab.MEASURE_COLUMNS)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of each text column."""
    return profile.cardinality(_listings(spark, data_dir), TEXT_COLUMNS)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values of each text column."""
    return profile.cardinality(_listings(spark, data_dir), TEXT_COLUMNS, exact=False, rsd=0.01)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of all rows of each value of the 13 categorical columns."""
    return profile.value_counts(_listings(spark, data_dir), vocab.CATEGORICAL_COLUMNS)


def rent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median rent and priced rows per value of the 13 categorical columns."""
    return profile.target_by_category(_listings(spark, data_dir), vocab.CATEGORICAL_COLUMNS, vocab.TARGET)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r of every ordered pair of listing measures."""
    return profile.correlation_matrix(_listings(spark, data_dir), vocab.MEASURE_COLUMNS)


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listing measures with abs(r) above 0.7."""
    return profile.high_correlations(_listings(spark, data_dir), vocab.MEASURE_COLUMNS, 0.7)


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.5-IQR fences and the values outside them, per listing measure."""
    return profile.iqr_outlier_summary(_listings(spark, data_dir), vocab.MEASURE_COLUMNS, 1.5)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listings row with a flag for rent outside its 1.5-IQR fences."""
    return profile.flag_outliers(_listings(spark, data_dir), vocab.TARGET, 1.5, keep=["row_id", "fiyat"])


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outlier values of measures having one to ten outlier rows."""
    return profile.outlier_values(_listings(spark, data_dir), vocab.MEASURE_COLUMNS, 1.5, 10)


def percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles 1-99 of the listing measures."""
    return profile.percentile_table(_listings(spark, data_dir), vocab.MEASURE_COLUMNS)


def approx_percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles 1-99 of rent and areas, for very large tables."""
    return profile.percentile_table(_listings(spark, data_dir), ["fiyat", "brut_m2", "net_m2"], exact=False)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns by role, missing cells and duplicate rows of listings."""
    return profile.dataset_summary(_listings(spark, data_dir))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile of cleaned listings as one tidy table.

    Rows are (section, item, metric, value): column roles, describe and shape
    statistics, cardinality, value counts, rent by category, correlations,
    outlier fences, percentiles and the dataset summary. The cleaned table is
    computed once and written, so every section reads the same rows.
    """
    from kirastat.plans import cleaning
    cleaned = cleaning.clean_listings(spark, data_dir)
    measures = [c for c in vocab.MEASURE_COLUMNS if c in cleaned.columns]
    text_cols = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "string"]

    def tidy(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                     F.col(m).cast("string").alias("value"))
                                            for m in metrics])))

    parts = [
        tidy(profile.column_profile(cleaned), "columns", "column_name", ["data_type", "non_null", "null_pct", "role"]),
        tidy(profile.describe_numeric(cleaned, measures), "describe", "column_name",
             ["count", "mean", "std", "min", "p25", "median", "p75", "max"]),
        tidy(profile.shape_stats(cleaned, measures), "shape", "column_name", ["value_range", "iqr", "skew", "kurtosis"]),
        tidy(profile.cardinality(cleaned, text_cols), "cardinality", "column_name", ["distinct_values"]),
        tidy(profile.value_counts(cleaned, vocab.CATEGORICAL_COLUMNS)
             .withColumn("item", F.concat_ws("=", "column_name", "value")), "value_counts", "item", ["count", "pct"]),
        tidy(profile.target_by_category(cleaned, vocab.CATEGORICAL_COLUMNS, vocab.TARGET)
             .withColumn("item", F.concat_ws("=", "column_name", "value")), "rent_by_category", "item",
             ["mean_rent", "median_rent", "rows"]),
        tidy(profile.correlation_matrix(cleaned, measures).withColumn("item", F.concat_ws("~", "col_a", "col_b")),
             "correlation", "item", ["pairs", "r"]),
        tidy(profile.iqr_outlier_summary(cleaned, measures), "outliers", "column_name",
             ["p25", "p75", "lower", "upper", "outliers", "outlier_pct"]),
        tidy(profile.percentile_table(cleaned, measures).withColumn(
            "item", F.concat_ws("@", "column_name", F.col("percentile").cast("string"))), "percentiles", "item", ["value"]),
        tidy(profile.dataset_summary(cleaned).withColumn("item", F.lit("cleaned")), "summary", "item",
             ["rows", "columns", "numeric_columns", "categorical_columns", "missing_cells", "duplicate_rows"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------- target analysis

def _pop_moments_sql(x: str) -> str:
    """Population skewness and excess kurtosis of x over listings (non-null rows)."""
    return (f"(SELECT CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS g1, "
            f"CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2 FROM "
            f"(SELECT avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3, avg(pow(v - mu, 4)) AS m4 FROM "
            f"(SELECT {x} AS v, avg({x}) OVER () AS mu FROM listings WHERE fiyat IS NOT NULL)))")


TARGET_DISTRIBUTION_SQL = f"""
SELECT count(fiyat)::BIGINT AS n, avg(fiyat) AS mean, quantile_cont(fiyat, 0.5) AS median,
       stddev_samp(fiyat) AS std, min(fiyat)::DOUBLE AS min, max(fiyat)::DOUBLE AS max,
       (max(fiyat) - min(fiyat))::DOUBLE AS value_range, any_value(m.g1) AS skew, any_value(m.g2) AS kurtosis,
       CASE WHEN any_value(m.g1) > 0 THEN 'right-skewed' WHEN any_value(m.g1) IS NOT NULL THEN 'left-skewed' END AS skew_label,
       CASE WHEN any_value(m.g2) > 0 THEN 'heavy-tailed' WHEN any_value(m.g2) IS NOT NULL THEN 'light-tailed' END AS tail_label
FROM listings, {_pop_moments_sql("fiyat")} m
"""

LOG_TRANSFORM_ADVICE_SQL = f"""
SELECT r.g1 AS skew_raw, r.g2 AS kurtosis_raw, l.g1 AS skew_log, l.g2 AS kurtosis_log,
       abs(r.g1) - abs(l.g1) AS skew_improvement, abs(r.g2) - abs(l.g2) AS kurtosis_improvement,
       coalesce(abs(l.g1) < abs(r.g1), false) AS recommend_log
FROM {_pop_moments_sql("fiyat")} r, {_pop_moments_sql("ln(1 + fiyat)")} l
"""


def _feature_r_sql() -> str:
    return _union([f"SELECT '{f}' AS feature, {_pearson_sql(f, 'fiyat')} AS r FROM listings"
                   for f in vocab.TARGET_FEATURES])


TARGET_CORRELATIONS_SQL = f"""
SELECT feature, r, CASE WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE'
                        WHEN abs(r) > 0.2 THEN 'WEAK' ELSE 'VERY WEAK' END AS strength
FROM ({_feature_r_sql()}) ORDER BY r DESC NULLS LAST, feature
"""

SIGNAL_TIERS_SQL = f"""
WITH t AS (SELECT feature, abs(r) AS abs_r,
                  CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.4 THEN 'STRONG' WHEN abs(r) > 0.2 THEN 'MODERATE'
                       WHEN abs(r) > 0.1 THEN 'WEAK' ELSE 'NOISE' END AS tier
           FROM ({_feature_r_sql()}))
SELECT feature, abs_r, tier, CASE WHEN tier IS NOT NULL THEN count(*) OVER (PARTITION BY tier) END::BIGINT AS tier_size
FROM t ORDER BY abs_r DESC NULLS LAST, feature
"""


def _heating_group_sql(c: str) -> str:
    cases = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in vocab.HEATING_GROUPS.items())
    return f"CASE {cases} END"


RENT_BY_INDICATOR_SQL = f"""
SELECT family, label, mean_rent, median_rent, rows FROM (
  SELECT 'mahalle' AS family, mahalle AS label, avg(fiyat) AS mean_rent, quantile_cont(fiyat, 0.5) AS median_rent,
         count(*)::BIGINT AS rows, 0 AS pos FROM listings WHERE mahalle IS NOT NULL GROUP BY mahalle
  UNION ALL
  SELECT 'isinma', g, avg(fiyat), quantile_cont(fiyat, 0.5), count(*)::BIGINT, 1
  FROM (SELECT {_heating_group_sql("isinma")} AS g, fiyat FROM listings) WHERE g IS NOT NULL GROUP BY g)
ORDER BY pos, mean_rent DESC NULLS LAST, label
"""

GROUP_SPREAD_SQL = f"""
SELECT family, count(*)::BIGINT AS groups, max(mean_rent) AS max_mean, min(mean_rent) AS min_mean,
       max(mean_rent) - min(mean_rent) AS spread,
       CASE WHEN min(mean_rent) <> 0 THEN max(mean_rent) / min(mean_rent) END AS ratio
FROM ({RENT_BY_INDICATOR_SQL}) WHERE mean_rent IS NOT NULL GROUP BY family ORDER BY family
"""

OUTLIER_IMPACT_SQL = f"""
SELECT any_value(b.iqr) AS iqr, any_value(b.lower) AS lower, any_value(b.upper) AS upper,
       count(*) FILTER (WHERE o)::BIGINT AS outliers, 100.0 * count(*) FILTER (WHERE o) / count(*) AS outlier_pct,
       min(fiyat) FILTER (WHERE o)::DOUBLE AS min_outlier, max(fiyat) FILTER (WHERE o)::DOUBLE AS max_outlier,
       avg(fiyat) AS mean_all, avg(fiyat) FILTER (WHERE NOT o) AS mean_without,
       CASE WHEN 100.0 * count(*) FILTER (WHERE o) / count(*) > 10 THEN 'high'
            WHEN 100.0 * count(*) FILTER (WHERE o) / count(*) > 5 THEN 'moderate' ELSE 'low' END AS severity
FROM (SELECT l.fiyat, coalesce(l.fiyat < b.lower OR l.fiyat > b.upper, false) AS o, b.iqr, b.lower, b.upper
      FROM listings l, {_fences_sql("fiyat")} b) b
"""


def _total_rooms_sql(c: str) -> str:
    cases = " ".join(f"WHEN {c} = '{k}' THEN {bed + living}" for k, (bed, living) in vocab.ROOM_LABELS.items())
    return f"CASE {cases} END"


OUTLIER_CONTRAST_SQL = f"""
WITH t AS (SELECT l.net_m2, l.banyo_sayisi, ({_total_rooms_sql("l.oda_sayisi")})::DOUBLE AS total_rooms,
                  coalesce(l.fiyat < b.lower OR l.fiyat > b.upper, false) AS o
           FROM listings l, {_fences_sql("fiyat")} b)
SELECT feature, outlier_mean, rest_mean,
       CASE WHEN rest_mean <> 0 THEN 100.0 * (outlier_mean - rest_mean) / rest_mean END AS diff_pct
FROM ({_union([f"SELECT '{f}' AS feature, avg({f}) FILTER (WHERE o) AS outlier_mean, avg({f}) FILTER (WHERE NOT o) AS rest_mean, {i} AS pos, count(*) FILTER (WHERE o) AS n_out FROM t" for i, f in enumerate(CONTRAST_FEATURES)])})
WHERE n_out > 0 ORDER BY pos
"""


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and shape labels of the rent distribution (population skewness and kurtosis)."""
    return target.target_distribution(_listings(spark, data_dir), vocab.TARGET)


def log_transform_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ln(1 + rent) lowers the absolute skewness of rent."""
    return target.log_transform_advice(_listings(spark, data_dir), vocab.TARGET)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """r of each numeric listing feature with rent, with a strength label."""
    return target.target_correlations(_listings(spark, data_dir), vocab.TARGET, vocab.TARGET_FEATURES)


def signal_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by abs(r) with rent, in signal tiers with tier sizes."""
    return target.signal_tiers(_listings(spark, data_dir), vocab.TARGET, vocab.TARGET_FEATURES)


def rent_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent mean, median and rows of each neighbourhood and each heating group."""
    return target.target_by_label(_listings(spark, data_dir), {
        HOOD_FAMILY: F.col("mahalle"), HEATING_FAMILY: encoders.heating_group(F.col("isinma"))}, vocab.TARGET)


def group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max minus min and max over min of group mean rents, per indicator family."""
    return target.group_spread(rent_by_indicator(spark, data_dir))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rent outliers shift mean rent, with their count, share, range and severity."""
    return target.outlier_impact(_listings(spark, data_dir), vocab.TARGET)


def outlier_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means of rent outliers against the rest."""
    raw = encode.parse_rooms(_listings(spark, data_dir))
    return target.outlier_contrast(raw, vocab.TARGET, CONTRAST_FEATURES)


def model_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target analysis of encoded listings as one tidy table (section, item, metric, value)."""
    from kirastat.plans import encoding
    encoded = encoding.transform_listings(spark, data_dir)
    hoods = [c for c in encoded.columns if c.startswith("mahalle_")]
    heats = [c for c in encoded.columns if c.startswith("isinma_")]
    labels = encoding.saved_vocabularies(spark, data_dir)
    families = {HOOD_FAMILY: list(zip(hoods, labels["mahalle"])), HEATING_FAMILY: list(zip(heats, labels["isinma"]))}
    numeric = [f.name for f in encoded.schema.fields
               if f.dataType.simpleString() in ("bigint", "double", "int") and f.name not in ("row_id", "fiyat")]

    def tidy(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                                            for m in metrics])))

    # Written once, as two sections need it.
    by_indicator = write_table(target.target_by_indicator(encoded, families, vocab.TARGET),
                               dataset_folder(spark, data_dir, "rent_by_indicator"))
    parts = [
        tidy(target.target_distribution(encoded, vocab.TARGET), "distribution", F.lit("fiyat"),
             ["n", "mean", "median", "std", "min", "max", "value_range", "skew", "kurtosis", "skew_label", "tail_label"]),
        tidy(target.log_transform_advice(encoded, vocab.TARGET), "log_advice", F.lit("fiyat"),
             ["skew_raw", "kurtosis_raw", "skew_log", "kurtosis_log", "recommend_log"]),
        tidy(target.target_correlations(encoded, vocab.TARGET, numeric), "correlations", F.col("feature"),
             ["r", "strength"]),
        tidy(by_indicator.withColumn("item", F.concat_ws("=", "family", "label")), "by_indicator", F.col("item"),
             ["mean_rent", "median_rent", "rows"]),
        tidy(target.group_spread(by_indicator), "group_spread", F.col("family"),
             ["groups", "max_mean", "min_mean", "spread", "ratio"]),
        tidy(target.outlier_impact(encoded, vocab.TARGET), "outlier_impact", F.lit("fiyat"),
             ["iqr", "lower", "upper", "outliers", "outlier_pct", "mean_all", "mean_without", "severity"]),
        tidy(target.outlier_contrast(encoded, vocab.TARGET, ["net_m2", "banyo_sayisi", "toplam_oda"]),
             "outlier_contrast", F.col("feature"), ["outlier_mean", "rest_mean", "diff_pct"]),
        tidy(target.signal_tiers(encoded, vocab.TARGET, numeric), "signal_tiers", F.col("feature"),
             ["abs_r", "tier", "tier_size"]),
    ]
    return reduce(DataFrame.unionByName, parts)
