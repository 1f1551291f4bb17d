"""Film scores corrected for viewers who rate everything high or low.

Every rating is explained as the overall mean plus the viewer's leniency plus the
film's quality; both are pulled towards zero by ``PENALTY`` imagined average
ratings.  For given film qualities the best leniencies are plain means, which
leaves one linear equation per film.  These are solved by conjugate gradients:
each step sends one number per film to its viewers and back, as two joins and two
sums over the ratings, so nothing but a few totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

PENALTY = 10.0
TOLERANCE = 1e-5
MAX_STEPS = 200


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _through_viewers(pairs: DataFrame, films: DataFrame, value: str, penalty: float) -> DataFrame:
    """(movieid, _back): for each film the sum over its viewers of the leniency
    that ``value`` of their films would give them."""
    lenient = (pairs.join(films.select("movieid", F.col(value).alias("_value")), "movieid").groupBy("userid")
               .agg((F.sum("_value") / (F.count(F.lit(1)) + penalty)).alias("_lenient")))
    return pairs.join(lenient, "userid").groupBy("movieid").agg(F.sum("_lenient").alias("_back"))


def adjusted_scores(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """(movieid, viewers, mean_rate, score) for every film with a rating.

    ``score`` is the overall mean plus the film's quality, within ``tolerance``
    of the exact minimum.  Repeated ratings of one film by one viewer count once
    with their mean; rates that are null or not finite, and rows without a viewer
    or film, are left out.
    """
    rate = F.col("rate").cast("double")
    finite = ratings.where(rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) != float("inf")))
    pairs = _stored(finite.select(F.col("userid").cast("long").alias("userid"), F.col("movieid").cast("long").alias("movieid"), rate.alias("rate"))
                    .dropna().groupBy("userid", "movieid").agg(F.avg("rate").alias("rate")), "rated-pairs")
    mean = pairs.agg(F.avg("rate")).collect()[0][0] or 0.0
    # The right-hand side: what is above the mean, less what lenient viewers explain.
    over = pairs.withColumn("_over", F.col("rate") - mean)
    lenient = over.groupBy("userid").agg((F.sum("_over") / (F.count(F.lit(1)) + penalty)).alias("_lenient"))
    films = (over.join(lenient, "userid").groupBy("movieid")
             .agg(F.count(F.lit(1)).alias("viewers"), F.avg("rate").alias("mean_rate"), F.sum(F.col("_over") - F.col("_lenient")).alias("left"))
             .withColumn("quality", F.lit(0.0)).withColumn("step", F.col("left") / (F.col("viewers") + penalty)))
    pairs, films = pairs.select("userid", "movieid"), _stored(films, "film-scores")
    weight = F.col("viewers") + penalty
    for _ in range(MAX_STEPS):
        back = _through_viewers(pairs, films, "step", penalty)
        films = _stored(films.join(back, "movieid").withColumn("image", weight * F.col("step") - F.col("_back")).drop("_back"), "film-scores")
        left, step, image = F.col("left"), F.col("step"), F.col("image")
        sums = films.agg(F.sum(left * left / weight).alias("old"), F.sum(step * image).alias("curve"),
                         F.sum(left * image / weight).alias("mixed"), F.sum(image * image / weight).alias("square"),
                         F.sum(left * left).alias("error")).collect()[0]
        # No equation has a smaller factor than the penalty, so this bounds every film's error.
        if not sums.error or sums.error ** 0.5 <= penalty * tolerance:
            break
        length = sums.old / sums.curve
        turn = max(0.0, sums.old - 2 * length * sums.mixed + length * length * sums.square) / sums.old
        films = films.select("movieid", "viewers", "mean_rate", (left - length * image).alias("left"), (F.col("quality") + length * step).alias("quality"),
                             ((left - length * image) / weight + turn * step).alias("step"))
    else:
        raise ArithmeticError(f"film scores did not settle in {MAX_STEPS} steps")
    return films.select("movieid", "viewers", "mean_rate", (F.col("quality") + mean).alias("score"))


def run_movie_scores_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted scores of every stored film with ratings."""
    return adjusted_scores(read_table(spark, base_dir, "film_ratings"))
