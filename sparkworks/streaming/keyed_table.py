"""A result table keyed by some columns, kept current by a stream.

A stateful streaming aggregation in update mode emits, for every key that
changed in a micro-batch, the key's complete new value.  Each micro-batch
appends those rows, tagged with the batch id, to a parquet folder; the table
as of now is, per key, the row of the largest batch id.

Why this is safe to restart: the streaming checkpoint makes Spark replay a
batch that did not commit with the same input and the same state version, so
a replay appends rows identical to the ones a failed attempt may have left,
and picking any row of the largest batch gives the same answer.  Nothing is
ever overwritten or deleted.

Why it scales: a micro-batch writes only the keys it changed, into a
bounded number of files, and reading the table is one aggregate with
map-side partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkworks.operators import latest_per_key

BATCH_COL = "_batch"


def create_keyed_table(spark: SparkSession, table_path: str, schema: StructType) -> None:
    """Make sure the table folder exists and carries its schema, so it can
    be read before the first micro-batch commits (appending no rows changes
    nothing for readers)."""
    empty = spark.createDataFrame([], schema).withColumn(BATCH_COL, F.lit(None).cast("bigint"))
    empty.write.mode("append").parquet(table_path)


def batch_writer(table_path: str, files_per_batch: int = 4):
    """A ``foreachBatch`` function appending a micro-batch's updated rows.

    The changed rows are shuffled into ``files_per_batch`` files so the
    table grows by a bounded number of files per batch, while the stateful
    stage before it keeps all of its partitions.
    """
    def write(updates: DataFrame, batch_id: int) -> None:
        (updates.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
         .repartition(files_per_batch)
         .write.mode("append").parquet(table_path))
    return write


def read_keyed_table(spark: SparkSession, table_path: str, schema: str,
                     keys: Sequence[str]) -> DataFrame:
    """Current rows of a keyed table written by :func:`batch_writer`."""
    log = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(table_path)
    return latest_per_key(log, list(keys), [F.col(BATCH_COL)]).drop(BATCH_COL)
