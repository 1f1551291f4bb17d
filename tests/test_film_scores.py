import random
from collections import defaultdict

import numpy as np
import pytest

from sparkworks.plans.film_scores import PENALTY, adjusted_scores, run_movie_scores_adjusted
from sparkworks.sources.tables import read_table


def solved(rows):
    """All leniencies and qualities at once, from the full normal equations."""
    seen = defaultdict(list)
    for userid, movieid, rate in rows:
        if None not in (userid, movieid, rate) and np.isfinite(rate):
            seen[userid, movieid].append(rate)
    rates = {pair: sum(r) / len(r) for pair, r in seen.items()}
    users, films = ({k: i for i, k in enumerate(sorted({p[side] for p in rates}))} for side in (0, 1))
    mean, size = sum(rates.values()) / len(rates), len(users) + len(films)
    left, right = np.eye(size) * PENALTY, np.zeros(size)
    for (userid, movieid), rate in rates.items():
        u, f = users[userid], len(users) + films[movieid]
        left[[u, u, f, f], [u, f, u, f]] += 1
        right[[u, f]] += rate - mean
    found = np.linalg.solve(left, right)
    return {m: (sum(p[1] == m for p in rates), mean + found[len(users) + i]) for m, i in films.items()}


def check(got, want, shift=0.0):
    assert {r.movieid: r.viewers for r in got} == {m: n for m, (n, _) in want.items()}
    assert max(abs(r.score - shift - want[r.movieid][1]) for r in got) < 1e-4


@pytest.mark.parametrize("shift", [0.0, 100.0])
def test_scores_equal_the_direct_solution(spark, shift):
    rng = random.Random(5)
    rows = [(rng.randrange(60), int(30 * rng.random() ** 2), float(rng.randrange(1, 6))) for _ in range(900)]
    rows += [(1000, m, 5.0) for m in range(30)] + [(1001, 77, 1.0)]       # one viewer likes everything
    rows += [(3, 4, None), (None, 4, 2.0), (3, None, 2.0), (3, 4, float("nan")), (3, 88, float("inf"))]
    table = spark.createDataFrame([(u, m, r if r is None else r + shift) for u, m, r in rows], "userid int, movieid long, rate double")
    check(adjusted_scores(table).collect(), solved(rows), shift)


def test_stored_ratings(spark, sf0001):
    rows = read_table(spark, sf0001, "film_ratings").select("userid", "movieid", "rate").collect()
    check(run_movie_scores_adjusted(spark, sf0001).collect(), solved(rows))


@pytest.mark.parametrize("rows,want", [([], []), ([(1, 2, 3.0)], [(2, 1, 3.0, 3.0)])])
def test_few_ratings(spark, rows, want):
    assert list(map(tuple, adjusted_scores(spark.createDataFrame(rows, "userid int, movieid long, rate double")).collect())) == want
