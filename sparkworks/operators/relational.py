"""Generic relational operators shared by the jobs.

Each takes and returns DataFrames and is planned by Catalyst: top-k becomes
``TakeOrderedAndProject`` (each task keeps only its own k best rows), means are
kept as (sum, count) pairs so they can be pre-aggregated before a join, and
set difference keeps SQL ``EXCEPT`` semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` under a total order.

    ``order`` must end in a tie-break that makes the order total, so the
    answer does not depend on partitioning.  The sort is a per-task top-k
    followed by a merge of at most ``k`` rows per task; with ``rank_col`` the
    k survivors are numbered 1..k.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window runs over at most k rows, after the limit.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def mean_parts(rate: str, prefix: str = "") -> list[Column]:
    """Aggregates from which a mean and counts can be rebuilt after merging:
    number of rows, number of non-null values, and their sum."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.count(F.col(rate)).alias(f"{prefix}valued"),
        F.sum(F.col(rate)).alias(f"{prefix}value_sum"),
    ]


def merged_mean_parts(prefix: str = "") -> list[Column]:
    """Re-aggregate the columns produced by :func:`mean_parts`."""
    return [
        F.sum(f"{prefix}rows").alias(f"{prefix}rows"),
        F.sum(f"{prefix}valued").alias(f"{prefix}valued"),
        F.sum(f"{prefix}value_sum").alias(f"{prefix}value_sum"),
    ]


def mean_of(prefix: str = "") -> Column:
    """Mean of non-null values from :func:`mean_parts`; null when none."""
    valued = F.col(f"{prefix}valued")
    return F.when(valued > 0, F.col(f"{prefix}value_sum") / valued)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``EXCEPT``: distinct left rows absent from right, nulls equal.

    Catalyst rewrites it as an aggregate over a null-safe left anti join.
    """
    return left.subtract(right)


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first under ``order``.

    Implemented as ``max_by`` over a struct so it is a hash aggregate with
    map-side partial results, not a sort of each key's rows; a key holding a
    third of all rows is reduced inside each task before the shuffle.
    ``order`` columns are taken as descending priorities (larger wins).
    """
    others = [c for c in df.columns if c not in keys]
    ranking = F.struct(*order)
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, ranking).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))
