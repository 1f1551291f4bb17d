"""Low-rank rating model: held-out evaluation and top-k recommendations.

The model is Spark MLlib's alternating least squares, fitted to rates minus
their global mean, so its prediction is the whole score and the ranking by
products of factors is the final one.  Ids are numbered densely first, since MLlib
takes 32-bit ids.

Ratings are reduced to one row per (viewer, movie) pair, the mean of its
non-null rates, before anything else.  The held-out pairs are chosen by a
seeded 64-bit hash of the pair, so the split is the same on every run and
every partitioning, and needs no sampling pass.

Recommendations are exact: every unrated movie of a viewer competes.  Slices of
viewers meet blocks of movies in tasks of bounded size, which rule out most movies
by bounds (:mod:`~sparkworks.functions.products`) instead of scoring them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FloatType, StructField, StructType

from sparkworks.functions.products import LargestProducts
from sparkworks.session import checkpoint_root
from sparkworks.sources.tables import read_table

RANK = 4
REG_GRID = (0.1, 0.3, 1.0)
# Movies and viewers that one search task holds, and viewers it compares with all
# cells of movies at a time.
MOVIES_PER_BLOCK = 1 << 18
VIEWERS_PER_SLICE = 1 << 15
VIEWERS_AT_ONCE = 256


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """(userid, movieid, rate): mean of non-null rates per pair."""
    return (ratings.where(F.col("rate").isNotNull())
            .groupBy("userid", "movieid").agg(F.avg("rate").alias("rate")))


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back:
    the several model fits then share one computation, and a lost executor
    does not send them back to the raw ratings."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def split_pairs(pairs: DataFrame, test_percent: int = 10, seed: int = 42):
    """(train, test) by a seeded hash of the pair."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "userid", "movieid"), F.lit(100))
    tagged = pairs.withColumn("_test", bucket < F.lit(test_percent))
    return (tagged.where(~F.col("_test")).drop("_test"), tagged.where(F.col("_test")).drop("_test"))


def _als(rank: int, reg: float, iters: int, seed: int):
    from pyspark.ml.recommendation import ALS
    return ALS(userCol="user", itemCol="item", ratingCol="centred", rank=rank, regParam=reg,
               maxIter=iters, seed=seed, coldStartStrategy="drop", nonnegative=False,
               checkpointInterval=5)


def _numbered(rows: DataFrame, column: str, number: str, parts: int = 200) -> DataFrame:
    """(column, number): a small integer for each distinct value, numbered
    within hash parts so that no task sees all values."""
    part = F.pmod(F.xxhash64(column), F.lit(parts))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return (rows.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_part", part)
            .select(column, (place * parts + F.col("_part")).cast("int").alias(number)))


@dataclass(frozen=True)
class RatingModel:
    centre: float
    als: object
    users: DataFrame
    items: DataFrame


def fit_model(spark: SparkSession, train: DataFrame, rank: int = RANK, reg: float = 0.3,
              iters: int = 10, seed: int = 42) -> RatingModel:
    """Fit factors to rates minus their global mean."""
    checkpoint_root(spark)
    centre = train.agg(F.avg("rate")).first()[0] or 0.0
    users, items = _stored(_numbered(train, "userid", "user")), _stored(_numbered(train, "movieid", "item"))
    rows = train.join(users, "userid").join(items, "movieid").select(
        "user", "item", (F.col("rate") - centre).alias("centred"))
    return RatingModel(centre, _als(rank, reg, iters, seed).fit(rows), users, items)


def predict(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Predicted rate for pairs whose viewer and movie the model knows."""
    known = pairs.join(model.users, "userid").join(model.items, "movieid")
    return model.als.transform(known).withColumn("predicted", F.col("prediction") + model.centre)




def _rmse(scored: DataFrame, column: str) -> float:
    row = scored.agg(F.sqrt(F.avg(F.pow(F.col(column) - F.col("rate"), 2))).alias("e")).first()
    return float("inf") if row is None or row.e is None else row.e


def choose_reg(spark: SparkSession, train: DataFrame, grid=REG_GRID, rank: int = RANK,
               seed: int = 42) -> float:
    """Regularisation with the lowest error on a hash-chosen validation part
    of the training pairs (the held-out pairs are never looked at)."""
    fit, valid = split_pairs(train, 10, seed + 1)
    errors = {}
    for reg in grid:
        errors[reg] = _rmse(predict(fit_model(spark, fit, rank=rank, reg=reg, seed=seed), valid), "predicted")
    return min(errors, key=lambda r: (errors[r], -r))


def rating_model_eval(spark: SparkSession, ratings: DataFrame, test_percent: int = 10,
                      seed: int = 42, rank: int = RANK, reg: float | None = None) -> DataFrame:
    """Held-out RMSE of the model against the per-movie-mean baseline.
    Without ``reg`` the regularisation is chosen on a validation split."""
    train, test = split_pairs(_stored(rated_pairs(ratings)), test_percent, seed)
    if reg is None:
        reg = choose_reg(spark, train, rank=rank, seed=seed)
    model = fit_model(spark, train, rank=rank, reg=reg, seed=seed)
    means = train.groupBy("movieid").agg(F.avg("rate").alias("movie_mean"))
    scored = predict(model, test.join(means, "movieid"))
    return scored.agg(
        F.count(F.lit(1)).alias("test_pairs"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rate"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("movie_mean") - F.col("rate"), 2))).alias("baseline_rmse"))


def _search(k: int, schema: pa.Schema):
    """A function that ranks one block of movies for one slice of viewers."""
    def run(viewers: pa.Table, movies: pa.Table) -> pa.Table:
        if not len(viewers) or not len(movies):
            return schema.empty_table()
        movies, viewers = (t.combine_chunks() for t in (movies.sort_by("movieid"), viewers))
        factors = lambda t: t["features"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        items = movies["item"].to_numpy()
        place = np.full(items.max() + 1, -1)
        place[items] = np.arange(len(items))
        found, seen = LargestProducts(factors(movies)), viewers["seen"]
        rated, own, users = np.zeros(len(items), bool), [], factors(viewers)
        for start in range(0, len(users), VIEWERS_AT_ONCE):
            some = users[start:start + VIEWERS_AT_ONCE]
            for i, (user, bounds) in enumerate(zip(some, found.bounds(some)), start):
                known = place[seen[i].values.to_numpy()] if seen[i].is_valid else []
                rated[known] = True
                own.append(found.best(user, bounds, k, rated))
                rated[known] = False
        viewer = np.repeat(np.arange(len(users)), [len(rows) for rows, _ in own])
        return pa.Table.from_arrays([viewers["userid"].take(pa.array(viewer)),
                                     movies["movieid"].take(pa.array(np.concatenate([rows for rows, _ in own]))),
                                     pa.array(np.concatenate([products for _, products in own]))], schema=schema)
    return run


def movie_recommendations(spark: SparkSession, ratings: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Top ``k`` unrated movies per viewer: (userid, rank, movieid, score)."""
    model = fit_model(spark, _stored(rated_pairs(ratings)), seed=seed)
    blocks = -(-model.items.count() // MOVIES_PER_BLOCK)
    viewers = model.users.count()
    slices = max(-(-viewers // VIEWERS_PER_SLICE), min(4 * spark.sparkContext.defaultParallelism, -(-viewers // 1000)))
    block = F.pmod("item", F.lit(blocks)).alias("block")
    known = model.als.itemFactors.withColumnRenamed("id", "item").join(model.items, "item")
    movies = known.select("movieid", "item", "features", block, F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    seen = (ratings.select("userid", "movieid").distinct().join(known.select("movieid", "item"), "movieid")
            .groupBy("userid", block).agg(F.collect_list("item").alias("seen")))
    asked = (model.als.userFactors.withColumnRenamed("id", "user").join(model.users, "user")
             .select("userid", "features", F.pmod("user", F.lit(slices)).alias("slice"),
                     F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
             .join(seen, ["userid", "block"], "left"))
    schema = StructType([ratings.schema["userid"], ratings.schema["movieid"], StructField("product", FloatType())])
    best = (asked.groupBy("slice", "block").cogroup(movies.groupBy("slice", "block"))
            .applyInArrow(_search(k, to_arrow_schema(schema)), schema))
    scored = best.select("userid", "movieid", (F.col("product") + model.centre).alias("score"))
    w = Window.partitionBy("userid").orderBy(F.col("score").desc(), F.col("movieid").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("userid", F.col("rank").cast("int").alias("rank"), "movieid", "score"))


def run_rating_model_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_model_eval(spark, read_table(spark, base_dir, "film_ratings"))


def run_movie_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_recommendations(spark, read_table(spark, base_dir, "film_ratings"))
