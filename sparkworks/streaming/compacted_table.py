"""A keyed result table that is folded to one row per key while a stream
keeps changing it.

A micro-batch writes the complete new values of the keys it changed to a log
folder of its own and then notes that it is done.  Folding merges the current
generation with the batches done since into a new generation, one row per key,
and then notes the generation with the last batch in it.  Readers take the
newest generation noted and the batches done after it.

Each step takes effect by its note alone, one small file that appears whole or
not at all:

- a batch that stops halfway isn't noted, so no generation claims it; its retry
  writes the same values again;
- a batch retried after it was folded writes to a folder that nobody reads;
- folding that stops halfway leaves a folder without a note, and the table as
  it was.

Nothing is overwritten or deleted.  Generations and logs older than the current
one serve no reader and can be removed by whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import latest_per_key

DONE = "batch BIGINT"
GENERATIONS = "generation BIGINT, last_batch BIGINT, folder STRING"


@dataclass
class CompactedTable:
    """A table below ``path`` with the columns ``schema``, keyed by ``keys``."""
    spark: SparkSession
    path: str
    schema: str
    keys: list[str]

    def create(self) -> None:
        """Make the table readable before its first batch.  Adds nothing to an
        existing one."""
        for name, schema in (("done", DONE), ("generations", GENERATIONS)):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.path}/{name}")
        self.spark.createDataFrame([], self.schema).write.mode("append").parquet(f"{self.path}/log/batch=-1")

    def _note(self, name: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Take in the changed keys of a micro-batch (for ``foreachBatch``)."""
        changed.write.mode("append").parquet(f"{self.path}/log/batch={batch_id}")
        self._note("done", DONE, (batch_id,))

    def _last_done(self) -> int:
        last = self.spark.read.schema(DONE).parquet(f"{self.path}/done").agg(F.max("batch")).collect()[0][0]
        return -1 if last is None else last

    def _generation(self) -> tuple[int, int, str | None]:
        """Number, last batch and folder of the current generation."""
        newest = (self.spark.read.schema(GENERATIONS).parquet(f"{self.path}/generations")
                  .orderBy(F.desc("generation"), F.desc("last_batch"), "folder").limit(1).collect())
        return tuple(newest[0]) if newest else (0, -1, None)

    def _folded(self, folder: str | None) -> DataFrame:
        schema = f"{self.schema}, batch BIGINT"
        return self.spark.createDataFrame([], schema) if folder is None else self.spark.read.schema(schema).parquet(folder)

    def _merged(self, last_done: int) -> DataFrame:
        _, last, folder = self._generation()
        log = (self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(f"{self.path}/log")
               .where((F.col("batch") > last) & (F.col("batch") <= last_done)))
        return latest_per_key(self._folded(folder).unionByName(log), self.keys, [F.col("batch")])

    def read(self) -> DataFrame:
        """Current rows, also between two foldings."""
        return self._merged(self._last_done()).drop("batch")

    def stored(self) -> DataFrame:
        """Rows of the current generation as they are stored."""
        return self._folded(self._generation()[2]).drop("batch")

    def compact(self) -> bool:
        """Fold all batches done so far; false if there are no new ones.  Can
        run beside the stream, but not beside another folding."""
        number, last, _ = self._generation()
        last_done = self._last_done()
        if last_done <= last:
            return False
        folder = f"{self.path}/generation-{number + 1}-{uuid.uuid4().hex[:8]}"
        self._merged(last_done).write.parquet(folder)
        self._note("generations", GENERATIONS, (number + 1, last_done, folder))
        return True
