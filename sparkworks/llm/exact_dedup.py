"""Exact duplicates by an index of live texts.

Texts are equal when they are identical after lower-casing A-Z; of equal texts
the document with the largest id stays.

The index is a table.  A text's SHA-256 decides its bucket, and each bucket
holds its live texts and a cuckoo filter over their digests.  An arriving text
that the filter doesn't know is new and goes in without a search.  One that the
filter seems to know is compared with the stored text.  A full filter is built
anew at twice its size from the stored digests.  Texts can be withdrawn, after
which they count as new.

Tasks reduce the copies they meet to one row before anything is shuffled, and
a bucket reads its rows as a stream, so a text that fills a third of the corpus
costs its bucket little.  Decisions return to the documents by a join on the
digest, which adaptive execution splits where one digest is frequent.

Defined results: a null text is empty, and empty texts are copies of each
other; rows with a null id count as copies but name a group only where no row
has an id; rows that share id and text are one document delivered repeatedly and
share a decision (:func:`without_copies` returns one of them); an empty table
gives an empty result.  Other columns don't matter, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.cuckoo_filter import CuckooFilter
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

BUCKET_BYTES = 32 << 20     # text per bucket of a new index
BATCH_BYTES = 8 << 20

# Kinds of index rows, in the order in which a bucket reads them.
FILTER, LIVE, WITHDRAWN, ARRIVED = range(4)
INDEX = "bucket INT, kind INT, digest BINARY, content BINARY, top_id BIGINT, copies BIGINT"
KEYS = "doc_id BIGINT, digest BINARY"


def _normal(text: str | None) -> bytes:
    # Of bytes, lower() changes A-Z only.
    return (text or "").encode().lower()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [sha256(_normal(t.as_py())).digest() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _rows(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Index rows in batches of bounded size."""
    names, kinds = [c.split()[0] for c in INDEX.split(", ")], [pa.int32()] * 2 + [pa.binary()] * 2 + [pa.int64()] * 2
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[3]) + 64
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def _routed(kind: int, buckets: int):
    """One row for each different text of a batch of documents."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            met: dict[bytes, list] = {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                copies = met.setdefault(_normal(text.as_py()), [None, 0])
                copies[0] = doc_id if copies[0] is None or (doc_id is not None and doc_id > copies[0]) else copies[0]
                copies[1] += 1
            for content, (top_id, copies) in met.items():
                digest = sha256(content).digest()
                yield int.from_bytes(digest[-4:], "big") % buckets, kind, digest, content, top_id, copies

    return lambda batches: _rows(texts(batches))


class Bucket:
    """Live texts of one bucket behind their filter."""

    def __init__(self, number: int):
        self.number = number
        self.filter = CuckooFilter()
        self.live: dict[bytes, list] = {}

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "big")

    def _stored(self, digest: bytes, content: bytes) -> list | None:
        if self._key(digest) not in self.filter:
            return None
        entry = self.live.get(digest)
        return entry if entry is not None and entry[0] == content else None

    def restore(self, digest: bytes, content: bytes, top_id: int | None, copies: int) -> None:
        """A text that the stored filter already holds."""
        self.live[digest] = [content, top_id, copies]

    def add(self, digest: bytes, content: bytes, top_id: int | None, copies: int) -> None:
        entry = self._stored(digest, content)
        if entry is not None:
            entry[1] = max((i for i in (entry[1], top_id) if i is not None), default=None)
            entry[2] += copies
            return
        self.live[digest] = [content, top_id, copies]
        if not self.filter.add(self._key(digest)):
            self._grow()

    def withdraw(self, digest: bytes, content: bytes) -> None:
        if self._stored(digest, content) is not None:
            del self.live[digest]
            self.filter.remove(self._key(digest))

    def _grow(self) -> None:
        size = self.filter.buckets
        while True:
            size *= 2
            self.filter = CuckooFilter(size)
            if all(self.filter.add(self._key(digest)) for digest in self.live):
                return

    def rows(self) -> Iterator[tuple]:
        yield self.number, FILTER, b"", self.filter.to_bytes(), None, None
        for digest, (content, top_id, copies) in self.live.items():
            yield self.number, LIVE, digest, content, top_id, copies


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets, one after the other, with their changes applied."""
    def rows() -> Iterator[tuple]:
        bucket = None
        for batch in batches:
            numbers, kinds, *values = (batch.column(i) for i in range(6))
            for number, kind, *value in zip(numbers.to_pylist(), kinds.to_pylist(), *values):
                digest, content, top_id, copies = (v.as_py() for v in value)
                if bucket is None or bucket.number != number:
                    if bucket is not None:
                        yield from bucket.rows()
                    bucket = Bucket(number)
                if kind == FILTER:
                    bucket.filter = CuckooFilter(marks=content)
                elif kind == LIVE:
                    bucket.restore(digest, content, top_id, copies)
                elif kind == WITHDRAWN:
                    bucket.withdraw(digest, content)
                else:
                    bucket.add(digest, content, top_id, copies)
        if bucket is not None:
            yield from bucket.rows()

    return _rows(rows())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def update_index(docs: DataFrame, path: str, previous: str | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Write the index after the texts of ``withdrawn`` left and those of
    ``docs`` arrived to the new folder ``path``, and return it.  ``previous`` is
    the folder of the index so far; a new index gets as many buckets as ``docs``
    needs, and later ones keep that number."""
    spark = docs.sparkSession
    if previous is None:
        volume = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
        buckets = max(8, -(-volume // BUCKET_BYTES))
        # Every bucket exists from the start, so that the table keeps their number.
        stored = spark.range(buckets).select(
            F.col("id").cast("int").alias("bucket"), F.lit(FILTER).alias("kind"), F.lit(b"").alias("digest"),
            F.lit(CuckooFilter().to_bytes()).alias("content"), F.lit(None).cast("long").alias("top_id"),
            F.lit(None).cast("long").alias("copies"))
    else:
        stored = spark.read.schema(INDEX).parquet(previous)
        buckets = stored.agg(F.max("bucket")).collect()[0][0] + 1
    changes = stored.union(_texts(docs).mapInArrow(_routed(ARRIVED, buckets), INDEX))
    if withdrawn is not None:
        changes = changes.union(_texts(withdrawn).mapInArrow(_routed(WITHDRAWN, buckets), INDEX))
    (changes.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
     .mapInArrow(_merged, INDEX).write.parquet(path))
    return spark.read.schema(INDEX).parquet(path)


def copies_of(docs: DataFrame, index: DataFrame) -> DataFrame:
    """doc_id, keep_id (the document that stays), group_size, kept and
    text_sha256 for every document whose text is live in ``index``."""
    live = index.where(F.col("kind") == LIVE).select("digest", F.col("top_id").alias("keep_id"),
                                                     F.col("copies").alias("group_size"))
    return _texts(docs).mapInArrow(_keys, KEYS).join(live, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """One document of each text, with all its columns."""
    live = index.where(F.col("kind") == LIVE).select(F.col("digest").alias("_digest"), F.col("top_id").alias("_top_id"))
    key = F.unhex(F.sha2(F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                     "abcdefghijklmnopqrstuvwxyz"), 256))
    same = (F.col("_digest") == F.col("_key")) & F.col("_top_id").eqNullSafe(F.col("doc_id").cast("long"))
    return (docs.withColumn("_key", key).join(live, same, "left_semi").dropDuplicates(["_key"])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def run_exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group and decision of every stored document."""
    docs = read_table(spark, base_dir, "documents")
    return copies_of(docs, update_index(docs, work_dir(spark, "live-texts")))
