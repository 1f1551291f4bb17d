import random


from sparkworks.plans import recommend as R

SCHEMA = "userid bigint, movieid bigint, rate double, times string"


def _low_rank_ratings(spark, users=120, movies=60, seed=7):
    """Ratings made up for the test: two viewer tastes times two movie kinds,
    plus a little noise, so a low-rank model has structure to find."""
    rnd = random.Random(seed)
    rows = []
    for u in range(1, users + 1):
        taste = (rnd.uniform(-1, 1), rnd.uniform(-1, 1))
        for m in range(1, movies + 1):
            if rnd.random() < 0.5:
                kind = ((m % 3) - 1, ((m // 3) % 3) - 1)
                score = 3 + 1.5 * (taste[0] * kind[0] + taste[1] * kind[1]) + rnd.gauss(0, 0.2)
                rows.append((u, m, float(min(5, max(1, round(score)))), None))
    return spark.createDataFrame(rows, SCHEMA)


def test_model_beats_movie_mean_on_held_out_pairs(spark):
    row = R.rating_model_eval(spark, _low_rank_ratings(spark)).first()
    assert row.test_pairs > 200
    assert row.rmse < 0.9 * row.baseline_rmse


def test_split_is_stable_and_disjoint(spark):
    pairs = R.rated_pairs(_low_rank_ratings(spark))
    train, test = R.split_pairs(pairs)
    a = {(r.userid, r.movieid) for r in test.collect()}
    b = {(r.userid, r.movieid) for r in R.split_pairs(pairs.repartition(5))[1].collect()}
    assert a == b and a.isdisjoint({(r.userid, r.movieid) for r in train.collect()})
    assert 0.05 < len(a) / pairs.count() < 0.15


def test_recommendations_skip_rated_movies(spark):
    ratings = _low_rank_ratings(spark, users=40, movies=30)
    extra = spark.createDataFrame([(1, m, 4.0, None) for m in range(1, 26)], SCHEMA)
    ratings = ratings.unionByName(extra)          # viewer 1 has rated 25 of 30
    recs = R.movie_recommendations(spark, ratings, k=10)
    seen = {(r.userid, r.movieid) for r in ratings.collect()}
    got = recs.collect()
    assert not [r for r in got if (r.userid, r.movieid) in seen]
    per_user = {}
    for r in got:
        per_user.setdefault(r.userid, []).append(r)
    for u, rs in per_user.items():
        unrated = 30 - len({m for (uu, m) in seen if uu == u})
        assert len(rs) == min(10, unrated)
        assert [r.rank for r in sorted(rs, key=lambda r: r.rank)] == list(range(1, len(rs) + 1))
    assert len(per_user[1]) == 30 - len({m for (u, m) in seen if u == 1}) < 10


def test_recommendations_equal_a_ranking_of_all_unrated_movies(spark):
    ratings = _low_rank_ratings(spark, users=25, movies=260)
    # Made-up large ids, as other systems hand them out.
    ratings = ratings.withColumn("userid", ratings.userid + 2**40).cache()
    model = R.fit_model(spark, R.rated_pairs(ratings))
    seen = ratings.select("userid", "movieid").distinct()
    every = ratings.select("userid").distinct().crossJoin(ratings.select("movieid").distinct())
    scores = {}
    for r in R.predict(model, every.join(seen, ["userid", "movieid"], "left_anti")).collect():
        scores.setdefault(r.userid, []).append(r.predicted)
    got = {}
    for r in R.movie_recommendations(spark, ratings).orderBy("userid", "rank").collect():
        got.setdefault(r.userid, []).append(r.score)
    assert got.keys() == scores.keys()
    for user, own in scores.items():
        assert all(abs(a - b) < 1e-4 for a, b in zip(got[user], sorted(own, reverse=True)[:10], strict=True))


def test_recommendations_do_not_depend_on_blocks(spark, monkeypatch):
    ratings = _low_rank_ratings(spark, users=25, movies=90)
    # Made-up rating without a viewer: its movie is known to no model.
    ratings = ratings.unionByName(spark.createDataFrame([(None, 500, 4.0, None), (3, 500, None, None)], SCHEMA)).cache()
    whole = R.movie_recommendations(spark, ratings)
    assert "CartesianProduct" not in whole._jdf.queryExecution().toString()
    monkeypatch.setattr(R, "MOVIES_PER_BLOCK", 20)
    monkeypatch.setattr(R, "VIEWERS_PER_SLICE", 4)
    assert sorted(R.movie_recommendations(spark, ratings).collect()) == sorted(whole.collect())
    assert whole.where("movieid = 500").isEmpty() and whole.count() == 250


def test_model_beats_the_movie_mean_on_stored_ratings(spark, sf001):
    row = R.run_rating_model_eval(spark, sf001).first()
    assert row.rmse < row.baseline_rmse
