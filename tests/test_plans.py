"""Physical-plan checks: the relational jobs stay in the JVM, never pair
all rows, use a bounded top-k, and push filters and columns to the scan."""

import pytest

from sparkworks.plans import cells, manifest, ratings, staff, text_index, traffic

JOBS = {
    **{n: getattr(ratings, f"run_{n}") for n in [
        "avg_rating_by_age", "top_rated_titles", "most_active_user", "user_top_items",
        "avg_rating_for_items", "top_user_favourites_avg", "top_user_favourites_rows",
        "movie_rating_stats", "rating_histogram", "genre_avg_rating", "ratings_by_occupation",
        "user_distinct_titles", "latest_rating_per_user", "orphan_ratings", "shared_titles",
        "median_rating_per_movie_approx", "raters_per_movie_approx"]},
    **{n: getattr(traffic, f"run_{n}") for n in [
        "traffic_totals", "traffic_bad_lines", "traffic_top_subscribers", "traffic_by_host",
        "traffic_by_category", "traffic_hourly", "traffic_subscribers_per_host_approx",
        "traffic_file_audit", "traffic_totals_text"]},
    **{n: getattr(text_index, f"run_{n}") for n in [
        "word_count", "inverted_index", "inverted_index_text", "term_frequency",
        "document_frequency", "top_words", "top_words_approx", "distinct_words_approx",
        "file_headers"]},
    **{n: getattr(cells, f"run_{n}") for n in [
        "cells_apply_mutations", "cells_get_rows", "cells_row_view", "cells_snapshot_as_of",
        "cells_rejected_mutations", "cells_family_counts"]},
    **{n: getattr(manifest, f"run_{n}") for n in [
        "listing_current", "plan_copy", "required_dirs", "copy_diff", "manifest_match",
        "manifest_exclude", "folder_sizes", "tree_sizes", "file_stats",
        "largest_file_per_folder", "path_parts", "stale_backups"]},
    "salary_band_names": staff.run_salary_band_names,
    "jobs_except": staff.run_jobs_except,
}

TOP_K = {"top_rated_titles", "most_active_user", "user_top_items", "top_user_favourites_avg",
         "top_user_favourites_rows", "traffic_top_subscribers", "top_words", "top_words_approx"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert banned not in plan, f"{name} plans {banned}"
    if name in TOP_K:
        assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name,pushed", [
    ("avg_rating_by_age", "EqualTo(movieid,2116)"),
    ("user_top_items", "EqualTo(userid,3001)"),
    ("top_rated_titles", "EqualTo(sex,M)"),
    ("cells_snapshot_as_of", "LessThan(seq,162509760000000000)"),
    ("salary_band_names", "GreaterThan(sal,1000.0)"),
])
def test_filters_reach_the_scan(spark, sf001, name, pushed):
    df = JOBS[name](spark, sf001)
    df.collect()
    assert pushed in _plan(df)


def test_columns_are_pruned(spark, sf001):
    plan = _plan(traffic.run_traffic_totals(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(ratings.run_rating_histogram(spark, sf001))
    assert "ReadSchema: struct<rate:double>" in plan


def test_catalyst_folds_filters_and_rewrites_except(spark, sf001):
    nested = staff.run_filter_nested_range(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert nested.count("Filter") == 1 and " true" not in nested
    diff = staff.run_jobs_except(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in diff and "<=>" in diff and "Aggregate" in diff
