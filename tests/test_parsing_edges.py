import pytest

from pyspark.sql import functions as F

from sparkworks.functions.text import is_blank, strict_long
from sparkworks.plans.ratings import latest_rating_per_user


def test_integers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), (" +12 ",), ("12\r",), ("12\n",), ("9" * 20,)], "t string")
    assert [r[0] for r in rows.select(strict_long("t")).collect()] == [12, 12, None, None, None]


def test_unicode_spaces_are_blank(spark):
    rows = spark.createDataFrame([("",), (" \t",), ("\u3000",), ("\u3000x",)], "t string")
    assert [r[0] for r in rows.select(is_blank("t")).collect()] == [True, True, True, False]


def test_times_beyond_any_timestamp_are_ignored(spark):
    rows = [(1, 1, 1.0, "100"), (1, 1, 1.0, "9" * 17), (1, 1, 1.0, "9" * 20), (1, 1, 1.0, "200\n"), (2, 1, 1.0, "9" * 17)]
    ratings = spark.createDataFrame(rows, "userid bigint, movieid bigint, rate double, times string")
    got = latest_rating_per_user(ratings).select("userid", "ratings", F.unix_seconds("last_rated")).orderBy("userid")
    assert [tuple(r) for r in got.collect()] == [(1, 4, 100), (2, 1, None)]
