"""Each job against its reference SQL, on small tables and on the odd copy."""

from __future__ import annotations

import pytest

from starshrink.plans import drops, evaluation, ingest, modeling, saved_checks, splitting
from starshrink.plans import reference_sql as Q
from starshrink.streaming import jobs as streaming

from conftest import assert_same_rows, duck, odd_dir

JOBS = [
    (ingest.parse_catalogue, Q.CATALOGUE),
    (ingest.catalogue_conflicts, Q.CATALOGUE_CONFLICTS),
    (ingest.validate_ratings, Q.RATING_QUARANTINE),
    (ingest.build_analysis_table, Q.ANALYSIS),
    (ingest.rating_value_distribution, Q.RATING_VALUE_DISTRIBUTION),
    (ingest.user_activity_profile, Q.USER_ACTIVITY_PROFILE),
    (ingest.movie_rating_counts, Q.MOVIE_RATING_COUNTS),
    (ingest.repeated_rating_rows, Q.REPEATED_RATING_ROWS),
    (ingest.uncatalogued_movies, Q.UNCATALOGUED_MOVIES),
    (drops.ingest_rating_drop, Q.INGEST_RATING_DROP),
    (drops.upsert_rating_drop, Q.UPSERT_RATING_DROP),
    (splitting.quartile_breaks, Q.QUARTILE_BREAKS),
    (splitting.split_dev_validation, Q.SPLIT_DEV_VALIDATION),
    (splitting.nested_split, Q.NESTED_SPLIT),
    (splitting.split_stratum_counts, Q.SPLIT_STRATUM_COUNTS),
    (splitting.repair_returned_rows, Q.REPAIR_RETURNED_ROWS),
    (saved_checks.reload_saved_splits, Q.SAVED_TYPED),
    (saved_checks.saved_split_summary, Q.SAVED_SPLIT_SUMMARY),
    (saved_checks.saved_split_consistency, Q.SAVED_SPLIT_CONSISTENCY),
    (saved_checks.split_coverage_check, Q.SPLIT_COVERAGE_CHECK),
    (saved_checks.year_coverage_check, Q.YEAR_COVERAGE_CHECK),
    (modeling.global_mean, Q.GLOBAL_MEAN),
    (modeling.movie_residual_stats, Q.MOVIE_RESIDUAL_STATS),
    (modeling.movie_effects, Q.MOVIE_EFFECTS),
    (modeling.user_effects, Q.USER_EFFECTS),
    (modeling.genre_effects, Q.GENRE_EFFECTS),
    (modeling.year_effects, Q.YEAR_EFFECTS),
    (modeling.heavy_user_effects, Q.HEAVY_USER_EFFECTS),
    (modeling.genre_effects_min_support, Q.GENRE_EFFECTS_MIN_SUPPORT),
    (modeling.genre_combination_stats, Q.GENRE_COMBINATION_STATS),
    (modeling.movie_shrinkage, Q.MOVIE_SHRINKAGE),
    (modeling.predict_ratings, Q.PREDICT_RATINGS),
    (modeling.model_mean_only, Q.MODEL_MEAN_ONLY),
    (modeling.model_mean_only_as_written, Q.MODEL_MEAN_ONLY_AS_WRITTEN),
    (modeling.model_movie, Q.MODEL_MOVIE),
    (modeling.model_movie_user, Q.MODEL_MOVIE_USER),
    (modeling.model_movie_shrunk, Q.MODEL_MOVIE_SHRUNK),
    (modeling.model_movie_heavy_user, Q.MODEL_MOVIE_HEAVY_USER),
    (modeling.model_movie_user_genre, Q.MODEL_MOVIE_USER_GENRE),
    (modeling.model_movie_user_genre_filtered, Q.MODEL_MOVIE_USER_GENRE_FILTERED),
    (modeling.lambda_curve_movie, Q.LAMBDA_CURVE_MOVIE),
    (modeling.lambda_curve_movie_user, Q.LAMBDA_CURVE_MOVIE_USER),
    (modeling.lambda_curve_movie_user_genre, Q.LAMBDA_CURVE_MOVIE_USER_GENRE),
    (modeling.lambda_curve_movie_user_year, Q.LAMBDA_CURVE_MOVIE_USER_YEAR),
    (modeling.model_movie_tuned, Q.MODEL_MOVIE_TUNED),
    (modeling.model_movie_user_tuned, Q.MODEL_MOVIE_USER_TUNED),
    (modeling.model_movie_user_genre_tuned, Q.MODEL_MOVIE_USER_GENRE_TUNED),
    (modeling.model_movie_user_year_tuned, Q.MODEL_MOVIE_USER_YEAR_TUNED),
    (modeling.model_validated_as_written, Q.MODEL_VALIDATED_AS_WRITTEN),
    (modeling.model_validated, Q.MODEL_VALIDATED),
    (modeling.model_genre_tuned_as_written, Q.MODEL_GENRE_TUNED_AS_WRITTEN),
    (modeling.model_year_tuned_as_written, Q.MODEL_YEAR_TUNED_AS_WRITTEN),
    (modeling.error_by_rating_year, Q.ERROR_BY_RATING_YEAR),
    (modeling.error_by_user_activity, Q.ERROR_BY_USER_ACTIVITY),
    (drops.export_fitted_model, Q.EXPORT_FITTED_MODEL),
    (drops.score_rating_drop, Q.SCORE_RATING_DROP),
    (drops.recommend_top_n, Q.RECOMMEND_TOP_N),
    (streaming.streaming_movie_stats, Q.STREAMING_MOVIE_STATS),
    (streaming.streaming_monthly_activity, Q.STREAMING_MONTHLY_ACTIVITY),
    (streaming.streaming_drop_ingest, Q.STREAMING_DROP_INGEST),
    (streaming.streaming_drop_scoring, Q.STREAMING_DROP_SCORING),
    (modeling.leaderboard, Q.LEADERBOARD),
    (modeling.final_leaderboard, Q.FINAL_LEADERBOARD),
    (modeling.model_movie_user_weekday, Q.MODEL_MOVIE_USER_WEEKDAY),
    (modeling.model_movie_user_release_year, Q.MODEL_MOVIE_USER_RELEASE_YEAR),
    (modeling.top_movies_by_effect, Q.TOP_MOVIES_BY_EFFECT),
    (evaluation.end_to_end_evaluation, Q.END_TO_END_EVALUATION),
    (modeling.leaderboard_as_written, Q.LEADERBOARD_AS_WRITTEN),
]

FOLDERS = ["sf0.001"] + (["odd"] if odd_dir() else [])


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    import os
    from conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)
