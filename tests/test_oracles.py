"""Each job against a DuckDB statement of its result, on regular and odd test data."""

import pytest

from kirastat.plans import cleaning, encoding, reports
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "clean_listings": (cleaning.clean_listings, cleaning.CLEAN_LISTINGS_SQL),
    "cleaning_audit": (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "cleaning_drift": (cleaning.cleaning_drift, cleaning.CLEANING_DRIFT_SQL),
    "late_arrivals_by_day": (cleaning.late_arrivals_by_day, cleaning.LATE_ARRIVALS_BY_DAY_SQL),
    "rent_trend_by_month": (cleaning.rent_trend_by_month, cleaning.RENT_TREND_BY_MONTH_SQL),
    "repair_rent_typos": (cleaning.repair_rent_typos, cleaning.REPAIR_RENT_TYPOS_SQL),
    "rent_by_neighbourhood": (cleaning.rent_by_neighbourhood, cleaning.RENT_BY_NEIGHBOURHOOD_SQL),
    "nulls_by_column": (reports.nulls_by_column, reports.NULLS_BY_COLUMN_SQL),
    "nulls_by_row": (reports.nulls_by_row, reports.NULLS_BY_ROW_SQL),
    "null_summary": (reports.null_summary, reports.NULL_SUMMARY_SQL),
    "duplicate_rows": (reports.duplicate_rows, reports.DUPLICATE_ROWS_SQL),
    "column_profile": (reports.column_profile, reports.COLUMN_PROFILE_SQL),
    "describe_numeric": (reports.describe_numeric, reports.DESCRIBE_NUMERIC_SQL),
    "shape_stats": (reports.shape_stats, reports.SHAPE_STATS_SQL),
    "category_cardinality": (reports.category_cardinality, reports.CATEGORY_CARDINALITY_SQL),
    "value_counts": (reports.value_counts, reports.VALUE_COUNTS_SQL),
    "rent_by_category": (reports.rent_by_category, reports.RENT_BY_CATEGORY_SQL),
    "correlation_matrix": (reports.correlation_matrix, reports.CORRELATION_MATRIX_SQL),
    "high_correlations": (reports.high_correlations, reports.HIGH_CORRELATIONS_SQL),
    "iqr_outlier_summary": (reports.iqr_outlier_summary, reports.IQR_OUTLIER_SUMMARY_SQL),
    "flag_outliers": (reports.flag_outliers, reports.FLAG_OUTLIERS_SQL),
    "outlier_values": (reports.outlier_values, reports.OUTLIER_VALUES_SQL),
    "percentile_table": (reports.percentile_table, reports.PERCENTILE_TABLE_SQL),
    "dataset_summary": (reports.dataset_summary, reports.DATASET_SUMMARY_SQL),
    "target_distribution": (reports.target_distribution, reports.TARGET_DISTRIBUTION_SQL),
    "log_transform_advice": (reports.log_transform_advice, reports.LOG_TRANSFORM_ADVICE_SQL),
    "target_correlations": (reports.target_correlations, reports.TARGET_CORRELATIONS_SQL),
    "signal_tiers": (reports.signal_tiers, reports.SIGNAL_TIERS_SQL),
    "rent_by_indicator": (reports.rent_by_indicator, reports.RENT_BY_INDICATOR_SQL),
    "group_spread": (reports.group_spread, reports.GROUP_SPREAD_SQL),
    "outlier_impact": (reports.outlier_impact, reports.OUTLIER_IMPACT_SQL),
    "outlier_contrast": (reports.outlier_contrast, reports.OUTLIER_CONTRAST_SQL),
    "parse_rooms": (encoding.parse_rooms, encoding.PARSE_ROOMS_SQL),
    "encode_amenities": (encoding.encode_amenities, encoding.ENCODE_AMENITIES_SQL),
    "group_heating": (encoding.group_heating, encoding.GROUP_HEATING_SQL),
    "encode_building_age": (encoding.encode_building_age, encoding.ENCODE_BUILDING_AGE_SQL),
    "encode_floor_count": (encoding.encode_floor_count, encoding.ENCODE_FLOOR_COUNT_SQL),
    "encode_floor": (encoding.encode_floor, encoding.ENCODE_FLOOR_SQL),
    "unmapped_values": (encoding.unmapped_values, encoding.UNMAPPED_VALUES_SQL),
    "decode_one_hot": (encoding.decode_one_hot, encoding.DECODE_ONE_HOT_SQL),
    "log_target": (encoding.log_target, encoding.LOG_TARGET_SQL),
    "ratio_features": (encoding.ratio_features, encoding.RATIO_FEATURES_SQL),
    "floor_ratio": (encoding.floor_ratio, encoding.FLOOR_RATIO_SQL),
    "floor_flags": (encoding.floor_flags, encoding.FLOOR_FLAGS_SQL),
    "age_flags": (encoding.age_flags, encoding.AGE_FLAGS_SQL),
    "feature_stats": (encoding.feature_stats, encoding.FEATURE_STATS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_listing_jobs_match_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = job(spark, path).collect()
    want = duck(path).execute(sql).fetchall()
    assert_same_rows(got, want)
