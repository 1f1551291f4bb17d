import pytest

from sparkworks.plans import ratings as R
from sparkworks.plans import ratings_sql as S
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("avg_rating_by_age", R.run_avg_rating_by_age, S.AVG_RATING_BY_AGE_SQL, False),
    ("top_rated_titles", R.run_top_rated_titles, S.TOP_RATED_TITLES_SQL, True),
    ("most_active_user", R.run_most_active_user, S.MOST_ACTIVE_USER_SQL, True),
    ("user_top_items", R.run_user_top_items, S.USER_TOP_ITEMS_SQL, True),
    ("avg_rating_for_items", R.run_avg_rating_for_items, S.AVG_RATING_FOR_ITEMS_SQL, True),
    ("top_user_favourites_avg", R.run_top_user_favourites_avg, S.TOP_USER_FAVOURITES_AVG_SQL, False),
    ("top_user_favourites_rows", R.run_top_user_favourites_rows, S.TOP_USER_FAVOURITES_ROWS_SQL, False),
    ("movie_rating_stats", R.run_movie_rating_stats, S.MOVIE_RATING_STATS_SQL, False),
    ("rating_histogram", R.run_rating_histogram, S.RATING_HISTOGRAM_SQL, False),
    ("genre_avg_rating", R.run_genre_avg_rating, S.GENRE_AVG_RATING_SQL, False),
    ("ratings_by_occupation", R.run_ratings_by_occupation, S.RATINGS_BY_OCCUPATION_SQL, False),
    ("user_distinct_titles", R.run_user_distinct_titles, S.USER_DISTINCT_TITLES_SQL, False),
    ("latest_rating_per_user", R.run_latest_rating_per_user, S.LATEST_RATING_PER_USER_SQL, False),
    ("orphan_ratings", R.run_orphan_ratings, S.ORPHAN_RATINGS_SQL, False),
    ("shared_titles", R.run_shared_titles, S.SHARED_TITLES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    base = request.getfixturevalue(which)
    got = spark_rows(job(spark, base))
    want = duck_rows(duck(base), sql)
    assert_same_rows(got, want, ordered=ordered)
