"""Collocations: neighbouring words that occur together more often than chance.

Pairs are counted inside each task before anything is shuffled, and the counts
are written once; how often each word stands first or second is summed from
them, so the texts are read a single time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import top_k
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

SEPARATORS = r"[ \t\n\r\f]+"

WORD_PAIRS_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM documents),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM docs WHERE len(w) > 1),
counts AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*)::DOUBLE AS n FROM pairs GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b,
                sum(n) OVER () AS t FROM counts),
cells AS (SELECT *, unnest([[n, a * b / t], [a - n, a * (t - b) / t], [b - n, (t - a) * b / t],
                            [t - a - b + n, (t - a) * (t - b) / t]]) AS c FROM sums WHERE n > a * b / t),
scored AS (SELECT first_word, second_word, n,
                  2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END) AS score FROM cells GROUP BY ALL)
SELECT row_number() OVER (ORDER BY round(score, 3) DESC, first_word, second_word)::INT AS rank,
       first_word, second_word, n::BIGINT AS n, score
FROM scored ORDER BY rank LIMIT 100
"""


def pair_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(first_word, second_word, n) for successive words of one text."""
    # The generator keeps the word array from being split again for each use.
    words = docs.select(F.explode(F.array(F.array_remove(F.split(text, SEPARATORS), ""))).alias("_words"))
    following = F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0)))
    pairs = F.arrays_zip(F.col("_words").alias("first_word"), following.alias("second_word"))
    return (words.select(F.inline(pairs).alias("first_word", "second_word")).where(F.col("second_word").isNotNull())
            .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")))


def _log_likelihood(n: Column, a: Column, b: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio of a two-by-two table against independence."""
    cells = [(n, a * b / total), (a - n, a * (total - b) / total), (b - n, (total - a) * b / total),
             (total - a - b + n, (total - a) * (total - b) / total)]
    return 2 * reduce(Column.__add__, [F.when(seen > 0, seen * F.ln(seen / chance)).otherwise(0.0) for seen, chance in cells])


def word_pairs(docs: DataFrame, k: int = 100, text: str = "text") -> DataFrame:
    """The ``k`` pairs of neighbouring words whose count chance explains least:
    (rank, first_word, second_word, n, score).

    Words are runs of anything but white space, as written.  Only pairs seen more
    often than expected count; scores equal to three decimals go by the words.
    Texts that are null or have a single word hold no pair.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "word-pairs")
    pair_counts(docs, text).write.parquet(path)
    counts = spark.read.parquet(path)
    total = F.lit(float(counts.agg(F.sum("n")).collect()[0][0] or 0))
    firsts = counts.groupBy("first_word").agg(F.sum("n").cast("double").alias("_a"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").cast("double").alias("_b"))
    n, a, b = F.col("n").cast("double"), F.col("_a"), F.col("_b")
    scored = (counts.join(firsts, "first_word").join(seconds, "second_word").where(n > a * b / total)
              .withColumn("score", _log_likelihood(n, a, b, total)))
    best = top_k(scored, [F.round("score", 3).desc(), F.col("first_word"), F.col("second_word")], k, rank_col="rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "first_word", "second_word", "n", "score")


def run_word_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred strongest word pairs of the stored documents."""
    return word_pairs(read_table(spark, base_dir, "documents"))
