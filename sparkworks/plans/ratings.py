"""Film-rating analytics over three tables: ratings, viewers and films.

Tables (columns as stored):

* ratings ``film_ratings``: userid BIGINT, movieid BIGINT, rate DOUBLE, times STRING
* viewers: userid INT, sex STRING, age INT, occupation INT, zipcode INT
* films: movieid BIGINT, moviename STRING, movietype STRING

Joins are plain inner equi-joins: a rating without a matching viewer or film
drops out, and a repeated viewer or film row repeats the ratings it matches.
Means ignore null rates; row counts include them.  Title-grouped queries merge
films that share a title.

Scale notes.  Ratings are the big, skewed table (one viewer and one film each
hold several percent of all rows).  Wherever the answer allows it, ratings are
first reduced per movie or per viewer (a hash aggregate with map-side partial
results, so a hot key never reaches one task whole) and only the reduced rows
are joined to the dimension table; means travel as (rows, valued, sum) triples
and are finished after the last merge.  Joins of the raw ratings with a
dimension rely on adaptive execution: a small side becomes a broadcast from
runtime statistics and a skewed partition is split.  Explicit broadcasts are
used only for sides bounded by construction (one chosen viewer, k chosen
movies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import mean_of, mean_parts, merged_mean_parts, top_k
from sparkworks.sources.tables import read_table
from sparkworks.session import work_dir
from sparkworks.sources.text import register_delimited_table, write_quarantine

# Movies of the fixed-list average query.
DEFAULT_ITEM_IDS = (745, 750, 904, 905, 1094, 1236, 1256, 1279, 2064, 2997)


def _viewer_ids(viewers: DataFrame, sex: str | None = None) -> DataFrame:
    v = viewers if sex is None else viewers.where(F.col("sex") == F.lit(sex))
    return v.select(F.col("userid").cast("bigint").alias("userid"))


def _titles(films: DataFrame) -> DataFrame:
    return films.select("movieid", F.col("moviename").alias("title"))


def avg_rating_by_age(ratings: DataFrame, viewers: DataFrame,
                      movieid: int) -> DataFrame:
    """Mean rating of one movie per viewer age (null age is one group)."""
    one = ratings.where(F.col("movieid") == F.lit(movieid)).select("userid", "rate")
    # Reduce to one row per viewer before the join; the movie filter reaches
    # the parquet scan.
    per_user = one.groupBy("userid").agg(*mean_parts("rate"))
    v = viewers.select(F.col("userid").cast("bigint").alias("userid"), "age")
    return (per_user.join(v, "userid")
            .groupBy("age").agg(*merged_mean_parts())
            .select("age", mean_of().alias("avg_rating")))


def top_rated_titles(ratings: DataFrame, viewers: DataFrame, films: DataFrame,
                     sex: str = "M", more_than: int = 50, k: int = 10) -> DataFrame:
    """Best-rated titles among viewers of one sex, keeping titles with more
    than ``more_than`` such ratings; best mean first, ties by title."""
    # One row per (viewer, movie) before the viewer join: a viewer's rows
    # are then bounded by the number of films, however many ratings they gave.
    per_pair = ratings.groupBy("userid", "movieid").agg(*mean_parts("rate"))
    per_movie = (per_pair.join(_viewer_ids(viewers, sex), "userid")
                 .groupBy("movieid").agg(*merged_mean_parts()))
    per_title = (per_movie.join(_titles(films), "movieid")
                 .groupBy("title").agg(*merged_mean_parts())
                 .where(F.col("rows") > F.lit(more_than))
                 .select("title", mean_of().alias("avg_rating"),
                         F.col("rows").alias("total")))
    return top_k(per_title, [F.col("avg_rating").desc_nulls_last(),
                             F.col("title").asc_nulls_last()], k)


def most_active_user(ratings: DataFrame, viewers: DataFrame,
                     sex: str = "F") -> DataFrame:
    """The viewer of one sex with the most rating rows; ties to the smaller id."""
    per_user = ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    counted = (per_user.join(_viewer_ids(viewers, sex), "userid")
               .groupBy("userid").agg(F.sum("n").alias("n")))
    best = top_k(counted, [F.col("n").desc(), F.col("userid").asc()], 1)
    return best.select(F.col("userid").alias("user_id"), "n")


def user_top_items(ratings: DataFrame, userid, k: int = 10) -> DataFrame:
    """One viewer's ``k`` highest-rated rating rows, ranked 1..k.

    ``userid`` is a literal id or a one-row DataFrame with column ``userid``.
    Repeated rating rows stay, so a movie can fill two places.
    """
    if isinstance(userid, DataFrame):
        rows = ratings.join(F.broadcast(userid.select("userid")), "userid")
    else:
        rows = ratings.where(F.col("userid") == F.lit(userid))
    ranked = top_k(rows.select("movieid", "rate"),
                   [F.col("rate").desc_nulls_last(), F.col("movieid").asc()], k,
                   rank_col="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"),
                         F.col("movieid").alias("item_id"), "rate")


def avg_rating_for_items(ratings: DataFrame, films: DataFrame,
                         ids: Sequence[int] = DEFAULT_ITEM_IDS) -> DataFrame:
    """Mean rating over all viewers for listed movies, per title, best first."""
    ids = [int(i) for i in ids]
    per_movie = (ratings.where(F.col("movieid").isin(ids))
                 .groupBy("movieid").agg(*mean_parts("rate")))
    named = _titles(films.where(F.col("movieid").isin(ids)))
    return (per_movie.join(named, "movieid")
            .groupBy("title").agg(*merged_mean_parts())
            .select("title", mean_of().alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("title").asc_nulls_last()))


def _favourites(ratings: DataFrame, viewers: DataFrame, films: DataFrame, sex: str,
                k: int) -> tuple[DataFrame, DataFrame]:
    """All rating rows of the movies in the top ``k`` of the most active
    viewer of one sex, and the titles of just those movies.  The chosen
    viewer (one row) and movie ids (at most k) are bounded, so they are
    broadcast; the films side is cut to those ids before its join."""
    chosen = most_active_user(ratings, viewers, sex).select(
        F.col("user_id").alias("userid"))
    favourites = F.broadcast(user_top_items(ratings, chosen, k).select(
        F.col("item_id").alias("movieid")).distinct())
    rows = ratings.join(favourites, "movieid", "left_semi")
    titles = _titles(films).join(favourites, "movieid", "left_semi")
    return rows, titles


def top_user_favourites_avg(ratings: DataFrame, viewers: DataFrame,
                            films: DataFrame, sex: str = "F", k: int = 10) -> DataFrame:
    """Most active viewer of one sex, that viewer's top ``k`` movies, and
    their mean rating over all viewers per title.  No order."""
    rows, titles = _favourites(ratings, viewers, films, sex, k)
    per_movie = rows.groupBy("movieid").agg(*mean_parts("rate"))
    return (per_movie.join(titles, "movieid")
            .groupBy("title").agg(*merged_mean_parts())
            .select("title", mean_of().alias("avg_rating")))


def top_user_favourites_rows(ratings: DataFrame, viewers: DataFrame,
                             films: DataFrame, sex: str = "F", k: int = 10) -> DataFrame:
    """Same selection as :func:`top_user_favourites_avg`, one title per
    joined rating row, repeats kept."""
    rows, titles = _favourites(ratings, viewers, films, sex, k)
    return rows.select("movieid").join(titles, "movieid").select("title")


def movie_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per rated movie: rows, rows with a value, mean, and smallest title.

    Films are reduced to one row per id before the outer join, so repeated
    film rows never multiply the counts.
    """
    per_movie = ratings.groupBy("movieid").agg(*mean_parts("rate"))
    title = films.groupBy("movieid").agg(F.min("moviename").alias("title"))
    return (per_movie.join(title, "movieid", "left")
            .select("movieid", "title", F.col("rows").alias("ratings"),
                    F.col("valued").alias("rated"), mean_of().alias("avg_rating")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per rate value; null is its own row."""
    return ratings.groupBy("rate").agg(F.count(F.lit(1)).alias("n"))


def genre_avg_rating(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings and mean rating per genre; a rating counts once per genre of
    its film (``movietype`` split on '|', kept exactly)."""
    per_movie = ratings.groupBy("movieid").agg(*mean_parts("rate"))
    genres = (films.where(F.col("movietype").isNotNull())
              .select("movieid", F.explode(F.split("movietype", r"\|", -1)).alias("genre")))
    return (per_movie.join(genres, "movieid")
            .groupBy("genre").agg(*merged_mean_parts())
            .select("genre", F.col("rows").alias("ratings"), mean_of().alias("avg_rating")))


def ratings_by_occupation(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ratings and mean rating per viewer occupation (null is one group)."""
    per_user = ratings.groupBy("userid").agg(*mean_parts("rate"))
    v = viewers.select(F.col("userid").cast("bigint").alias("userid"), "occupation")
    return (per_user.join(v, "userid")
            .groupBy("occupation").agg(*merged_mean_parts())
            .select("occupation", F.col("rows").alias("ratings"),
                    mean_of().alias("avg_rating")))


def user_distinct_titles(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Sorted set of distinct titles each viewer has rated.

    Pairs are de-duplicated before and after the join so that each viewer's
    list is built from at most one row per distinct title.
    """
    pairs = ratings.select("userid", "movieid").distinct()
    titled = (pairs.join(_titles(films), "movieid")
              .select("userid", "title").distinct())
    return titled.groupBy("userid").agg(
        F.sort_array(F.collect_list("title")).alias("titles"))


MAX_SECONDS = (2**63 - 1) // 1_000_000


def latest_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Rows per viewer and the latest valid rating time (epoch seconds)."""
    # Integers that no timestamp can hold count as no time.
    number = F.when(F.col("times").rlike(r"^[+-]?[0-9]+\z"), F.col("times").try_cast("bigint"))
    secs = F.when(number.between(-MAX_SECONDS, MAX_SECONDS), number)
    return (ratings.groupBy("userid")
            .agg(F.count(F.lit(1)).alias("ratings"), F.max(secs).alias("_secs"))
            .select("userid", "ratings",
                    F.timestamp_seconds("_secs").alias("last_rated")))


def orphan_ratings(ratings: DataFrame, viewers: DataFrame,
                   films: DataFrame) -> DataFrame:
    """Rating rows naming an unknown viewer or movie, with flags saying which.

    The unknown ids are found on distinct ids first (an anti join of two
    reduced sides); the raw ratings are then joined only to those sets,
    which are usually small enough to broadcast at runtime and hold one row
    per id, so rating rows are never multiplied.
    """
    unknown_users = (ratings.select("userid").distinct()
                     .join(_viewer_ids(viewers).distinct(), "userid", "left_anti")
                     .withColumn("missing_user", F.lit(True)))
    unknown_movies = (ratings.select("movieid").distinct()
                      .join(films.select("movieid").distinct(), "movieid", "left_anti")
                      .withColumn("missing_movie", F.lit(True)))
    flagged = (ratings.join(unknown_users, "userid", "left")
               .join(unknown_movies, "movieid", "left")
               .select("userid", "movieid", "rate", "times",
                       F.coalesce("missing_user", F.lit(False)).alias("missing_user"),
                       F.coalesce("missing_movie", F.lit(False)).alias("missing_movie")))
    return flagged.where(F.col("missing_user") | F.col("missing_movie"))


def shared_titles(films: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct movie ids, with those ids."""
    return (films.where(F.col("moviename").isNotNull())
            .select(F.col("moviename").alias("title"), "movieid").distinct()
            .groupBy("title")
            .agg(F.sort_array(F.collect_list("movieid")).alias("ids"))
            .where(F.size("ids") >= 2))


def median_rating_per_movie_approx(ratings: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median of non-null rates per movie (quantile sketch with
    relative rank error 1/accuracy; partial sketches merge across tasks)."""
    return (ratings.where(F.col("rate").isNotNull())
            .groupBy("movieid")
            .agg(F.percentile_approx("rate", 0.5, accuracy).alias("median_rate")))


def raters_per_movie_approx(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per movie (HyperLogLog++ sketches)."""
    return ratings.groupBy("movieid").agg(
        F.approx_count_distinct("userid", rsd).alias("raters"))


# Declared schemas of the three rating tables stored as '::'-delimited text.
RATING_TABLE_SCHEMAS = {
    "viewers": "userid INT, sex STRING, age INT, occupation INT, zipcode INT",
    "films": "movieid BIGINT, moviename STRING, movietype STRING",
    "film_ratings": "userid BIGINT, movieid BIGINT, rate DOUBLE, times STRING",
}


def register_rating_tables(spark: SparkSession, database: str, locations: dict[str, str],
                           database_location: str | None = None) -> dict[str, DataFrame]:
    """Create ``database`` if missing and register each rating table over
    its text folder with its declared schema ('::' between fields, no
    quoting).  Fields past the declared ones are dropped; empty, missing and
    malformed fields read as null.  The tables are external: dropping one
    keeps its files."""
    return {name: register_delimited_table(spark, database, name, RATING_TABLE_SCHEMAS[name],
                                           path, sep="::", database_location=database_location)
            for name, path in locations.items()}


# ---------------------------------------------------------------------------
# Runners over a folder of stored tables: (spark, base_dir) -> DataFrame.

def _load(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "film_ratings"),
            read_table(spark, base_dir, "viewers"),
            read_table(spark, base_dir, "films"))


def run_avg_rating_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, _ = _load(spark, base_dir)
    return avg_rating_by_age(r, v, movieid=2116)


def run_top_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, f = _load(spark, base_dir)
    return top_rated_titles(r, v, f, sex="M", more_than=50, k=10)


def run_most_active_user(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, _ = _load(spark, base_dir)
    return most_active_user(r, v, sex="F")


def run_user_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    r, _, _ = _load(spark, base_dir)
    return user_top_items(r, 3001, k=10)


def run_avg_rating_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    r, _, f = _load(spark, base_dir)
    return avg_rating_for_items(r, f, DEFAULT_ITEM_IDS)


def run_top_user_favourites_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, f = _load(spark, base_dir)
    return top_user_favourites_avg(r, v, f, sex="F", k=10)


def run_top_user_favourites_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, f = _load(spark, base_dir)
    return top_user_favourites_rows(r, v, f, sex="F", k=10)


def run_movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    r, _, f = _load(spark, base_dir)
    return movie_rating_stats(r, f)


def run_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, base_dir, "film_ratings"))


def run_genre_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    r, _, f = _load(spark, base_dir)
    return genre_avg_rating(r, f)


def run_ratings_by_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, _ = _load(spark, base_dir)
    return ratings_by_occupation(r, v)


def run_user_distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    r, _, f = _load(spark, base_dir)
    return user_distinct_titles(r, f)


def run_latest_rating_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_rating_per_user(read_table(spark, base_dir, "film_ratings"))


def run_orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the orphan rows to a new quarantine table and return it."""
    r, v, f = _load(spark, base_dir)
    table = work_dir(spark, "orphan-ratings")
    write_quarantine(orphan_ratings(r, v, f), table)
    return spark.read.parquet(table)


def run_shared_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_titles(read_table(spark, base_dir, "films"))


def run_median_rating_per_movie_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return median_rating_per_movie_approx(read_table(spark, base_dir, "film_ratings"))


def run_raters_per_movie_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return raters_per_movie_approx(read_table(spark, base_dir, "film_ratings"))


# ---------------------------------------------------------------------------
# Single relational operators over the stored rating tables.

def run_project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column list with aliases and a computed column."""
    r = read_table(spark, base_dir, "film_ratings")
    return r.select(F.col("userid").alias("user_id"), F.col("movieid").alias("item_id"),
                    "rate", (F.col("rate") * F.lit(2)).alias("rate_x2"))


def run_filter_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows of one film by female viewers, each once: equality filters
    with a number and with a string."""
    r, v, _ = _load(spark, base_dir)
    return (r.where(F.col("movieid") == F.lit(2116)).join(_viewer_ids(v, "F"), "userid", "left_semi")
            .select("userid", "rate"))


def run_filter_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_ratings").where(
        F.col("movieid").isin(list(DEFAULT_ITEM_IDS)))


def run_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings with their viewer, joining a bigint key to an int key."""
    r, v, f = _load(spark, base_dir)
    return r.join(v.withColumn("userid", F.col("userid").cast("bigint")), "userid")


def run_join_star(spark: SparkSession, base_dir: str) -> DataFrame:
    r, v, f = _load(spark, base_dir)
    return (r.join(v.withColumn("userid", F.col("userid").cast("bigint")), "userid")
            .join(f, "movieid"))


def run_join_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of films that exist (an uncorrelated IN subquery)."""
    r, _, f = _load(spark, base_dir)
    return r.join(f.select("movieid"), "movieid", "left_semi").select(*r.columns)


def run_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_ratings").groupBy("userid").count()


def run_avg_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_ratings").groupBy("movieid").agg(
        F.avg("rate").alias("avg_rating"))


def run_aggregate_having(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "film_ratings").groupBy("movieid")
            .agg(F.avg("rate").alias("avg_rating"), F.count(F.lit(1)).alias("total"))
            .where(F.col("total") > F.lit(50)))


def run_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_ratings").select("userid", "movieid").distinct()


def run_collect_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted set of distinct movie ids per viewer."""
    return (read_table(spark, base_dir, "film_ratings").groupBy("userid")
            .agg(F.sort_array(F.collect_set("movieid")).alias("movieids")))


def run_order_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total descending order on an aggregate, ties by key."""
    return (read_table(spark, base_dir, "film_ratings").groupBy("movieid")
            .agg(F.avg("rate").alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("movieid")))


def run_top_k_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 rows by a column that is not returned."""
    r = read_table(spark, base_dir, "film_ratings")
    return top_k(r, [F.col("rate").desc_nulls_last(), F.col("movieid"), F.col("userid")], 10).select(
        "movieid")


def run_top_k_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global top 10 of an aggregate, and its argmax as k = 1."""
    counts = read_table(spark, base_dir, "film_ratings").groupBy("movieid").count()
    return top_k(counts, [F.col("count").desc(), F.col("movieid")], 10)


def run_cte_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two named steps with limits, the second reading the first."""
    r, v, _ = _load(spark, base_dir)
    chosen = most_active_user(r, v, "F").select(F.col("user_id").alias("userid"))
    return user_top_items(r, chosen, 10).select("item_id", "rate")
