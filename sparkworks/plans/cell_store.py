"""A stored cell table in buckets, for small batches on a large table.

Cells lie in buckets by a hash of their row key.  A batch of mutations reads and
rewrites only the buckets it touches, in a folder of its own, and then notes the
new version: one small file that says where each bucket's current state lies.
The note appears whole or not at all, so readers see the table before or after a
batch, and a batch that stopped can simply be applied again.

Nothing is overwritten or deleted: folders that no version of interest names can
be removed by whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.plans.cells import (DECLARED_FAMILIES, STATE_SCHEMA, merge_mutations, stored_cells, valid_mutations)
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

VERSIONS = "version BIGINT, bucket INT, folder STRING"


@dataclass
class CellStore:
    """The cell table below ``path``.  One writer at a time; any number of readers."""
    spark: SparkSession
    path: str
    families: Sequence[str] = DECLARED_FAMILIES

    def create(self, buckets: int = 256) -> None:
        """Make an empty table whose number of buckets stays as it is.  A bucket
        should hold what one task can rewrite."""
        self._note(0, dict.fromkeys(range(buckets)), "errorifexists")

    def _note(self, version: int, folders: dict[int, str | None], mode: str = "append") -> None:
        rows = [(version, bucket, folder) for bucket, folder in folders.items()]
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode(mode).parquet(f"{self.path}/versions")

    def version(self) -> tuple[int, dict[int, str | None]]:
        """The current version and the folder of each bucket, null while empty."""
        notes = self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        newest = notes.agg(F.max("version")).collect()[0][0]
        return newest, {r.bucket: r.folder for r in notes.where(F.col("version") == newest).collect()}

    def _buckets(self, keys: DataFrame, count: int) -> list[int]:
        """Buckets of the row keys in ``keys``: never more than the table has."""
        return [r[0] for r in keys.select(_bucket(count)).distinct().collect()]

    def _state(self, folders: dict[int, str | None], buckets: Iterable[int]) -> DataFrame:
        paths = [f"{folders[b]}/bucket={b}" for b in buckets if folders[b] is not None]
        return self.spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], STATE_SCHEMA)

    def apply(self, mutations: DataFrame) -> list[int]:
        """Apply the valid ``mutations`` and return the buckets that were rewritten."""
        version, folders = self.version()
        touched = self._buckets(valid_mutations(mutations, self.families), len(folders))
        if touched:
            folder = f"{self.path}/state-{version + 1}-{uuid.uuid4().hex[:8]}"
            merged = merge_mutations(mutations, self._state(folders, touched), self.families)
            # Files of similar size, also where one row key holds most of a bucket.
            (merged.withColumn("bucket", _bucket(len(folders))).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(folder))
            self._note(version + 1, folders | dict.fromkeys(touched, folder))
        return sorted(touched)

    def cells(self) -> DataFrame:
        """Every current cell."""
        _, folders = self.version()
        return stored_cells(self._state(folders, folders))

    def get(self, keys: Sequence[str]) -> DataFrame:
        """Current cells of a few row keys, read from their buckets alone."""
        _, folders = self.version()
        wanted = self.spark.createDataFrame([(k,) for k in keys], "row_key string")
        state = self._state(folders, self._buckets(wanted, len(folders)))
        return stored_cells(state.where(F.col("row_key").isin(*keys)))


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("row_key"), F.lit(count)).cast("int")


def _median_seq(log: DataFrame) -> int:
    """The seq splitting the log into an earlier and a later half."""
    return int(log.agg(F.percentile_approx("seq", 0.5, 10000).alias("s")).first().s or 0)


def run_cells_put(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk put into a stored table: the earlier half of the log first, then the
    later half on top of what is stored."""
    log = read_table(spark, base_dir, "cell_mutations")
    split = F.lit(_median_seq(log))
    store = CellStore(spark, work_dir(spark, "cell-store"))
    store.create(buckets=32)
    store.apply(log.where(F.col("seq") <= split))
    store.apply(log.where(F.col("seq") > split))
    return store.cells()
