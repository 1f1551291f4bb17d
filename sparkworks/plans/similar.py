"""Films with the most similar audiences.

Two films are as similar as the share of their viewers who rated both.  Viewers
with very many ratings would bring every pair of films together, so the
``HEAVY`` most active ones are not joined with themselves.  Each film keeps them
as a bit map of fixed size instead:

1. The other viewers' pairs of films are counted, and the bit maps of the two
   films add the active viewers they share.  This settles every pair that has
   any other viewer in common.
2. Pairs that share active viewers only matter to a film if such a pair could
   still reach its best ``k``.  Films of one size and bit map are equally
   similar to it, so a few of each kind stand for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.relational import top_k
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

HEAVY = 256
WORD = 64           # bits per column of a bit map
TASK_PAIRS = 1_000_000  # pairs of films that one task brings together


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("movieid").orderBy(F.desc("similarity"), "similar_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scored(pairs: DataFrame, films: DataFrame, words: list[str]) -> DataFrame:
    """Pairs with two or more viewers in common, ``shared`` of them outside the
    bit maps."""
    side = lambda name, mark: films.select(F.col("movieid").alias(name), F.col("viewers").alias(f"viewers_{mark}"),
                                           *[F.col(w).alias(f"{w}_{mark}") for w in words])
    common = sum((F.bit_count(F.col(f"{w}_a").bitwiseAND(F.col(f"{w}_b"))) for w in words), F.col("shared"))
    return (pairs.join(side("movieid", "a"), "movieid").join(side("similar_id", "b"), "similar_id")
            .withColumn("common", common.cast("long")).where("common >= 2")
            .select("movieid", "similar_id", "common",
                    (F.col("common") / (F.col("viewers_a") + F.col("viewers_b") - F.col("common"))).alias("similarity")))


def _counted(pairs: DataFrame, parts: int) -> DataFrame:
    """Times that each pair occurs.  The more films there are, the fewer pairs
    repeat, so they are dealt to tasks before they are counted."""
    return (pairs.select("movieid", "similar_id").repartition(parts, "movieid", "similar_id")
            .groupBy("movieid", "similar_id").agg(F.count(F.lit(1)).alias("shared")))


def similar_movies(ratings: DataFrame, k: int = 10, heavy: int = HEAVY) -> DataFrame:
    """movieid, rank, similar_id, common and similarity: for each film the ``k``
    films whose viewers overlap most with its own, of those with two or more
    viewers in common.  Any rating row counts as having rated; ties go to the
    smaller id; rows without a viewer or film are left out."""
    spark = ratings.sparkSession
    rated = ratings.select(F.col("movieid").cast("long").alias("movieid"), F.col("userid").cast("long").alias("userid")
                           ).dropna().distinct()
    active = top_k(rated.groupBy("userid").agg(F.count(F.lit(1)).alias("films")), [F.desc("films"), F.col("userid")],
                   heavy, "slot").select("userid", (F.col("slot") - 1).alias("slot"))
    path = work_dir(spark, "rated")
    rated.join(F.broadcast(active), "userid", "left").write.parquet(path)      # ``heavy`` rows at most
    rated = spark.read.parquet(path)

    words = [f"bits{i}" for i in range(-(-heavy // WORD))]
    bits = lambda i: F.coalesce(F.expr(f"bit_or(CASE WHEN slot DIV {WORD} = {i} THEN shiftleft(1L, slot % {WORD}) END)"), F.lit(0))
    films = rated.groupBy("movieid").agg(F.count(F.lit(1)).alias("viewers"), F.count("slot").alias("active"),
                                         F.min("slot").alias("top_slot"), *[bits(i).alias(w) for i, w in enumerate(words)])

    others = rated.where("slot IS NULL").select("userid", "movieid")
    # Viewers take little room, but their pairs don't: these decide on the number of tasks.
    met = others.groupBy("userid").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-met // TASK_PAIRS))
    dealt = others.repartition(parts, "userid")
    pairs = _counted(dealt.join(dealt.withColumnRenamed("movieid", "similar_id"), "userid").where("movieid < similar_id"), parts)
    scored = _scored(pairs, films, words)
    mirrored = scored.select(F.col("similar_id").alias("movieid"), F.col("movieid").alias("similar_id"), "common", "similarity")
    path = work_dir(spark, "similar")
    _ranked(scored.union(mirrored), k).write.parquet(path)
    best = spark.read.parquet(path)

    # Films whose active viewers alone could lift a pair above the k-th found.
    least = best.where(F.col("rank") == k).select("movieid", F.col("similarity").alias("least"))
    unsettled = (films.where("active >= 2").join(least, "movieid", "left")
                 .where(F.col("active") / F.col("viewers") >= F.coalesce("least", F.lit(0.0))))
    alike = Window.partitionBy("viewers", *words).orderBy("movieid")
    # The film itself may be one of its kind.
    kinds = films.where("active >= 2").withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    slots = rated.where("slot IS NOT NULL").select("movieid", "slot")
    # Two shared viewers leave one besides the film's most active one.
    seeking = slots.join(unsettled.select("movieid", "top_slot"), "movieid").where("slot > top_slot").select("movieid", "slot")
    offered = slots.join(kinds.select("movieid"), "movieid").select(F.col("movieid").alias("similar_id"), "slot")
    sizes = [rows.groupBy("slot").agg(F.count(F.lit(1)).alias(name)) for rows, name in ((seeking, "a"), (offered, "b"))]
    met = sizes[0].join(sizes[1], "slot").agg(F.sum(F.col("a") * F.col("b"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-met // TASK_PAIRS))
    pairs = _counted(seeking.join(offered, "slot").where("movieid != similar_id"), parts)
    # Only a film's best ones can matter, also where a pair has more viewers than these.
    late = _ranked(_scored(pairs.withColumn("shared", F.lit(0)), films, words), k).drop("rank")
    # A pair found before has its full count there, which is the larger one.
    both = best.drop("rank").unionByName(late).groupBy("movieid", "similar_id").agg(
        F.max("common").alias("common"), F.max("similarity").alias("similarity"))
    return _ranked(both, k).select("movieid", "rank", "similar_id", "common", "similarity")


def run_similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most similar films of every stored film."""
    return similar_movies(read_table(spark, base_dir, "film_ratings"))
