"""Each deterministic query equals its reference SQL, on the regular tables and on the odd-rows copy."""

import pytest

from harrow.plans import crops, district, history
from harrow.plans import reference_sql as sql
from tests.compare import assert_same

CASES = [
    (district.skip_file_headers, sql.SKIPPED_HEADER_LINES_SQL),
    (district.split_raw_records, sql.SPLIT_RAW_RECORDS_SQL),
    (district.normalize_district_lines, sql.NORMALIZED_DISTRICT_LINES_SQL),
    (district.raw_line_rejects, sql.LINE_REJECTS_PER_FILE_SQL),
    (district.typed_district_records, sql.TYPED_DISTRICT_RECORDS_SQL),
    (district.state_crop_yields, sql.STATE_CROP_YIELDS_SQL),
    (district.profile_district_records, sql.DISTRICT_MEASURE_PROFILE_SQL),
    (district.composite_key_order, sql.COMPOSITE_KEY_COUNTS_SQL),
    (history.parse_rainfall_text, sql.RAINFALL_TEXT_AS_NUMBER_SQL),
    (history.clean_rainfall_table, sql.CLEANED_RAINFALL_SQL),
    (history.clean_temperature_table, sql.CLEANED_TEMPERATURE_SQL),
    (history.clean_yield_history, sql.CLEANED_YIELD_HISTORY_SQL),
    (history.clean_pesticide_table, sql.TRUNCATED_PESTICIDE_VALUES_SQL),
    (history.merge_country_history, sql.MERGED_COUNTRY_HISTORY_SQL),
    (history.yield_trends, sql.YIELD_TRENDS_SQL),
    (history.distinct_unit_count, sql.DISTINCT_UNIT_COUNT_SQL),
    (history.distinct_domains_in_order, sql.DOMAINS_BY_FIRST_APPEARANCE_SQL),
    (history.inspect_yield_history, sql.YIELD_COLUMN_PRESENCE_SQL),
    (history.profile_yield_history, sql.YIELD_NUMERIC_SUMMARY_SQL),
    (history.first_rows, sql.FIRST_FIVE_YIELD_ROWS_SQL),
    (history.last_rows, sql.LAST_FIVE_YIELD_ROWS_SQL),
    (crops.publish_crop_collection, sql.COMPLETE_CROP_RECORDS_SQL),
    (crops.profile_crop_collection, sql.CROP_COLUMN_PROFILE_SQL),
    (crops.impute_crop_record_means, sql.CROP_MEAN_IMPUTED_SQL),
    (crops.distinct_category_counts, sql.DISTINCT_CATEGORY_COUNTS_SQL),
    (crops.null_counts_with_nan, sql.MISSING_WITH_NAN_SQL),
    (crops.inspect_crop_records, sql.CROP_COLUMN_PRESENCE_SQL),
    (crops.correlate_numeric_columns, sql.NUMERIC_CORRELATIONS_SQL),
    (crops.remove_repeated_crop_records, sql.DISTINCT_CROP_RECORDS_SQL),
    (crops.unify_category_labels, sql.UNIFIED_LABELS_SQL),
    (crops.require_training_columns, sql.REQUIRED_COLUMNS_SQL),
    (crops.prepare_training_rows, sql.PREPARED_TRAINING_ROWS_SQL),
    (crops.keyed_split, sql.KEYED_SPLIT_SQL),
    (crops.fold_assignment, sql.FOLD_ASSIGNMENT_SQL),
    (crops.split_sizes, sql.SPLIT_SIZES_SQL),
    (crops.yield_quartile_fences, sql.YIELD_QUARTILE_FENCES_SQL),
    (crops.iqr_yield_filter, sql.IQR_YIELD_FILTER_SQL),
    (crops.percentile_band_filter, sql.PERCENTILE_BAND_FILTER_SQL),
    (crops.remove_yield_outliers_exact, sql.EXACT_OUTLIER_CASCADE_SQL),
    (crops.feature_band_bounds, sql.EXACT_CASCADE_BOUNDS_SQL),
    (crops.outlier_removal_report, sql.OUTLIER_REMOVAL_COUNTS_SQL),
    (crops.category_index, sql.CATEGORY_INDEX_SQL),
    (crops.one_hot_encoding, sql.ONE_HOT_SLOTS_SQL),
    (crops.feature_slot_layout, sql.FEATURE_SLOT_LAYOUT_SQL),
    (crops.assembled_features, sql.ASSEMBLED_FEATURES_SQL),
    (crops.standardize_features, sql.STANDARDIZED_FEATURES_SQL),
    (crops.baseline_rmse, sql.MEAN_PREDICTOR_RMSE_SQL),
    (crops.single_feature_linear, sql.SINGLE_FEATURE_LINEAR_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, dataset, query, reference):
    folder = f"{data_root}/{dataset}"
    assert_same(query(spark, folder), folder, reference, digits=8)
