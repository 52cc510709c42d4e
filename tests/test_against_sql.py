"""Each exactly-defined job equals its DuckDB statement."""

import pytest

from tessera.plans import (click_formats, click_profile, click_sql, loss_runs, loss_runs_sql, ratings,
                           ratings_sql)

from helpers import duck, same_rows

CASES = {
    "feature_pairs": (click_profile.click_feature_pairs, click_sql.FEATURE_PAIRS),
    "onehot_dictionary": (click_profile.onehot_dictionary, click_sql.ONEHOT_DICTIONARY),
    "field_cardinality": (click_profile.click_field_cardinality, click_sql.FIELD_CARDINALITY),
    "feature_frequency": (click_profile.click_feature_frequency, click_sql.FEATURE_FREQUENCY),
    "frequency_histogram": (click_profile.click_frequency_histogram, click_sql.FREQUENCY_HISTOGRAM),
    "describe_columns": (click_profile.click_describe_columns, click_sql.DESCRIBE_COLUMNS),
    "column_maxima": (click_profile.click_column_maxima, click_sql.COLUMN_MAXIMA),
    "numeric_counts": (click_profile.click_numeric_counts, click_sql.NUMERIC_COUNTS),
    "numeric_skew": (click_profile.click_numeric_skew, click_sql.NUMERIC_SKEW),
    "category_frequency": (click_profile.click_category_frequency, click_sql.CATEGORY_FREQUENCY),
    "top_categories": (click_profile.click_top_categories, click_sql.TOP_CATEGORIES),
    "heavy_tokens": (click_profile.click_heavy_tokens, click_sql.HEAVY_TOKENS),
    "day_profile": (click_profile.click_day_profile, click_sql.DAY_PROFILE),
    "row_index": (click_profile.click_row_index, click_sql.ROW_INDEX),
    "ordered_split": (click_profile.click_ordered_split, click_sql.ORDERED_SPLIT),
    "sample_rows": (click_profile.click_sample_rows, click_sql.SAMPLE_ROWS),
    "random_split": (click_profile.click_random_split, click_sql.RANDOM_SPLIT),
    "baseline_log_loss": (click_profile.click_baseline_log_loss, click_sql.BASELINE_LOG_LOSS),
    "days_to_libsvm": (click_formats.click_days_to_libsvm, click_sql.DAYS_TO_LIBSVM),
    "categorical_libsvm": (click_formats.click_log_to_categorical_libsvm, click_sql.CATEGORICAL_LIBSVM),
    "token_libsvm": (click_formats.click_log_to_token_libsvm, click_sql.TOKEN_LIBSVM),
    "vw_weighted": (click_formats.click_log_to_vw, click_sql.VW_WEIGHTED),
    "vw_tagged": (click_formats.click_log_to_vw_tagged, click_sql.VW_TAGGED),
    "ratings": (ratings.rating_files_flatten, ratings_sql.RATINGS),
    "probe": (ratings.probe_files_flatten, ratings_sql.PROBE),
    "titles": (ratings.title_lines_parse, ratings_sql.TITLES),
    "merged_export": (ratings.merged_ratings_export, ratings_sql.MERGED_EXPORT),
    "probe_split": (ratings.ratings_probe_split, ratings_sql.PROBE_SPLIT),
    "summary": (ratings.ratings_summary, ratings_sql.SUMMARY),
    "distribution": (ratings.rating_distribution, ratings_sql.DISTRIBUTION),
    "item_stats": (ratings.item_rating_stats, ratings_sql.ITEM_STATS),
    "user_probe_lists": (ratings.user_probe_lists, ratings_sql.USER_PROBE_LISTS),
    "unrated_candidates": (ratings.unrated_candidates, ratings_sql.UNRATED_CANDIDATES),
    "top_n_fixed": (ratings.top_n_fixed_factors, ratings_sql.TOP_N_FIXED),
    "fixed_factor_probe": (ratings.fixed_factor_probe_rmse, ratings_sql.FIXED_FACTOR_PROBE),
    "offset_predictions": (ratings.rating_offset_predictions, ratings_sql.OFFSET_PREDICTIONS),
    "lens_describe": (ratings.lens_describe_columns, ratings_sql.LENS_DESCRIBE),
    "lens_upsert": (ratings.lens_ratings_upsert, ratings_sql.LENS_UPSERT),
    "loss_rounded": (loss_runs.loss_runs_rounded, loss_runs_sql.LOSS_RUNS_ROUNDED),
    "loss_best": (loss_runs.loss_runs_best, loss_runs_sql.LOSS_RUNS_BEST),
    "loss_grid": (loss_runs.loss_runs_grid, loss_runs_sql.LOSS_RUNS_GRID),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    """sf0.01, and the small copy with nulls, repeated rows and repeated keys."""
    import os
    sf = f"{data_root}/{folder}"
    if not os.path.isdir(sf):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, sf).collect()]
    want = duck(sf).execute(sql).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
