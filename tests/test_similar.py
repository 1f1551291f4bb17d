import random
from fractions import Fraction

import pytest

from sparkworks.plans.ratings_sql import SIMILAR_MOVIES_SQL
from sparkworks.plans.similar import run_similar_movies, similar_movies
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def by_hand(rows, k):
    viewers = {}
    for userid, movieid in rows:
        if userid is not None and movieid is not None:
            viewers.setdefault(movieid, set()).add(userid)
    out = []
    for a, mine in viewers.items():
        found = sorted((-Fraction(len(mine & theirs), len(mine | theirs)), b, len(mine & theirs))
                       for b, theirs in viewers.items() if b != a and len(mine & theirs) >= 2)
        out += [(a, i + 1, b, n, float(-s)) for i, (s, b, n) in enumerate(found[:k])]
    return sorted(out)


@pytest.mark.parametrize("heavy,k", [(1, 3), (3, 4), (70, 10), (200, 2)])
def test_ranking_equals_all_pairs(spark, heavy, k):
    rng = random.Random(heavy)
    rows = [(rng.randrange(90), int(40 * rng.random() ** 2)) for _ in range(500)]
    # One viewer rated every film, two others most of them; some films have hardly any others.
    rows += [(1000, m) for m in range(60)] + [(1001 + i, m) for i in range(2) for m in range(60) if rng.random() < 0.8]
    rows += rows[:50] + [(None, 3), (7, None)]
    ratings = spark.createDataFrame([(u, m, None) for u, m in rows], "userid long, movieid long, rate double").repartition(4)
    assert sorted(map(tuple, similar_movies(ratings, k, heavy).collect())) == by_hand(rows, k)


def test_more_pairs_get_more_tasks(spark, monkeypatch):
    from sparkworks.plans import similar
    kind = type(spark.range(1))
    dealt, kind_repartition = [], kind.repartition
    monkeypatch.setattr(kind, "repartition", lambda df, n, *c: dealt.append(n) or kind_repartition(df, n, *c))
    monkeypatch.setattr(similar, "TASK_PAIRS", 100)
    ratings = spark.range(400).selectExpr("id DIV 10 AS userid", "id % 10 AS movieid")
    assert similar_movies(ratings, 3, heavy=1).count() == 30 and dealt[:2] == [39, 39]


def test_no_ratings(spark):
    assert similar_movies(spark.createDataFrame([], "userid long, movieid long")).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stored_ratings(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(run_similar_movies(spark, base)), duck_rows(duck(base), SIMILAR_MOVIES_SQL), ordered=False)
