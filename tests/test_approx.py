"""Approximate queries against exact answers, within their error bounds."""

import math

import pytest

from sparkworks.plans import ratings as R
from sparkworks.plans import traffic as T
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_raters_per_movie(spark, request, which):
    base = request.getfixturevalue(which)
    exact = dict(duck(base).execute(
        "SELECT movieid, count(DISTINCT userid) FROM film_ratings GROUP BY movieid").fetchall())
    got = {r.movieid: r.raters for r in R.run_raters_per_movie_approx(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_median_rating_per_movie(spark, request, which):
    base = request.getfixturevalue(which)
    rates = {}
    for m, r in duck(base).execute("SELECT movieid, rate FROM film_ratings WHERE rate IS NOT NULL").fetchall():
        rates.setdefault(m, []).append(r)
    got = {r.movieid: r.median_rate for r in R.run_median_rating_per_movie_approx(spark, base).collect()}
    assert set(got) == set(rates)
    for m, values in rates.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        target = math.ceil(n / 2)
        ok = {values[p - 1] for p in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert got[m] in ok


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_subscribers_per_host(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {}
    for r in T.counted_lines(T._lines(spark, base)).select("host", "subscriber").distinct().collect():
        exact[r.host] = exact.get(r.host, 0) + 1
    got = {r.host: r.subscribers for r in T.run_traffic_subscribers_per_host_approx(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
