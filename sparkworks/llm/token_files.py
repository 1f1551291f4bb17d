"""Token-id files: a corpus as concatenated ids with compact boundaries.

Documents are sorted by id and written as shards.  One shard file holds the
token ids of its documents back to back (two bytes each where the vocabulary
allows it, else four), then the document ends and the document ids, both
Elias-Fano coded, and a footer that says where each part starts.  A reader
fetches one document with two selects and one range read, or streams all.

    ids | ends | doc ids | footer (JSON) | footer length (4 bytes) | magic

A table ``manifest`` beside the shards lists them in order.  Each task attempt
writes a file of its own, and only files of finished attempts get into the
manifest, so retried or lost tasks leave readers unaffected.

Defined results: a null or empty text is a document holding only the end id;
rows with a null id come first; repeated rows are kept, in text order; an
empty table gives an empty manifest and no documents.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.elias_fano import EliasFano
from sparkworks.llm.word_hash import text_chunks, words_of
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

MAGIC = b"TOKEF001"
END_ID = 1
CACHED_WORDS = 2_000_000
READ_TOKENS = 1 << 21

MANIFEST = "shard INT, path STRING, n_docs BIGINT, n_tokens BIGINT"
DOCUMENTS = "doc_id BIGINT, place BIGINT, n_tokens BIGINT, ids BINARY"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space and never merge across it.
    Words met before are kept up to ``CACHED_WORDS``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._slot = np.zeros(0, np.int64)
        self._ids = np.zeros(0, self.dtype)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = self._ends[-1] + np.cumsum([len(i) for i in ids])
        slots = np.arange(len(words)) + len(self._ends) - 1
        self._ids = np.concatenate([self._ids, np.fromiter((x for i in ids for x in i), self.dtype)])
        self._ends = np.concatenate([self._ends, ends])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known, self._slot = known[order], np.concatenate([self._slot, slots])[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some rows at a time: all their ids in order, and each row's count."""
        for texts in text_chunks(column):
            words = words_of(texts, lower=False)
            hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self._known) > CACHED_WORDS:
                self._forget()
            at = np.searchsorted(self._known, hashes)
            new = np.ones(len(hashes), bool)
            inside = at < len(self._known)
            new[inside] = self._known[at[inside]] != hashes[inside]
            if new.any():
                data = texts.data.tobytes()
                self._learn(hashes[new], [data[words.starts[i]: words.ends[i]].decode("utf-8", "replace")
                                          for i in first[new]])
                at = np.searchsorted(self._known, hashes)
            slots = self._slot[at][which] if len(hashes) else np.zeros(0, np.int64)
            begins, lengths = self._ends[slots], self._ends[slots + 1] - self._ends[slots]
            skipped = np.cumsum(lengths) - lengths
            ids = self._ids[np.repeat(begins - skipped, lengths) + np.arange(int(lengths.sum()))]
            yield ids, np.bincount(words.rows, weights=lengths, minlength=len(texts.ends)).astype(np.int64)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id)


def _write_shard(tokenizer: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task = TaskContext.get()
        encoder = _encoder(tokenizer)
        target, root = pafs.FileSystem.from_uri(folder)
        path = f"{root}/shard-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        out, docs, counts = None, [], []
        for batch in batches:
            if out is None:
                out = target.open_output_stream(path, compression=None)
            docs.append(batch.column("doc_id"))
            for ids, lengths in encoder.encode(batch.column("text")):
                out.write(_with_end(ids, lengths, end_id).astype(encoder.dtype).tobytes())
                counts.append(lengths + 1)
        if out is None:
            return
        ids = pa.chunked_array(docs, pa.int64())
        ends = np.cumsum(np.concatenate(counts))
        parts = [EliasFano.encode(ends).to_bytes(), EliasFano.encode(ids.drop_null().to_numpy()).to_bytes()]
        footer = json.dumps({"width": encoder.dtype.itemsize, "tokens": int(ends[-1]), "docs": len(ends),
                             "null_ids": ids.null_count, "parts": [len(p) for p in parts]}).encode()
        for piece in (*parts, footer, struct.pack("<I", len(footer)), MAGIC):
            out.write(piece)
        out.close()
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([task.partitionId()], pa.int32()), "path": [f"{folder.rstrip('/')}/{path.rsplit('/', 1)[1]}"],
            "n_docs": [len(ends)], "n_tokens": [int(ends[-1])]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` of every document with the tokenizer file, append
    ``end_id`` to each and write the shards below ``folder`` (a new folder on
    storage that all executors reach).  Returns the manifest."""
    spark = docs.sparkSession
    target, root = pafs.FileSystem.from_uri(_uri(folder))
    target.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = ordered.mapInArrow(_write_shard(tokenizer, _uri(folder), end_id), MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{os.path.abspath(path)}"


class Shard:
    """One open shard file."""

    def __init__(self, path: str):
        system, inner = pafs.FileSystem.from_uri(path)
        self._file = system.open_input_file(inner)
        tail = len(MAGIC) + 4
        end = self._file.size() - tail
        size, magic = struct.unpack(f"<I{len(MAGIC)}s", self._file.read_at(tail, end))
        if magic != MAGIC:
            raise ValueError(f"not a token-id file: {path}")
        footer = json.loads(self._file.read_at(size, end - size))
        self.dtype = np.dtype(f"<u{footer['width']}")
        self.n_docs, self._null_ids = footer["docs"], footer["null_ids"]
        at = footer["tokens"] * footer["width"]
        self.ends = EliasFano.from_bytes(self._file.read_at(footer["parts"][0], at))
        self.doc_ids = EliasFano.from_bytes(self._file.read_at(footer["parts"][1], at + footer["parts"][0]))

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids of documents ``first`` to ``last - 1``."""
        begin = self.ends.select(first - 1) if first else 0
        width = self.dtype.itemsize
        data = self._file.read_at((self.ends.select(last - 1) - begin) * width, begin * width)
        return np.frombuffer(data, self.dtype)

    def documents(self, tokens: int = READ_TOKENS) -> Iterator[pa.RecordBatch]:
        """All documents in batches of about ``tokens`` ids."""
        ends, known = self.ends.values(), self.doc_ids.values()
        doc_ids = pa.concat_arrays([pa.nulls(self._null_ids, pa.int64()), pa.array(known, pa.int64())])
        row = 0
        while row < self.n_docs:
            begin = int(ends[row - 1]) if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, begin + tokens, "right")))
            cuts = np.concatenate([[begin], ends[row:stop]]) - begin
            data = self.ids(row, stop).astype("<u4")
            ids = pa.Array.from_buffers(pa.large_binary(), stop - row,
                                        [None, pa.py_buffer((cuts * 4).astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [doc_ids[row:stop], pa.array(begin + cuts[:-1]), pa.array(np.diff(cuts)), ids.cast(pa.binary())],
                ["doc_id", "place", "n_tokens", "ids"])
            row = stop


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
            for docs in Shard(path).documents():
                yield docs.set_column(1, "place", pa.array(docs.column("place").to_numpy() + before))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per shard, so this window stays small however large the corpus.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return (shards.repartition(max(1, manifest.count())).mapInArrow(_read_shards, DOCUMENTS)
            .withColumnRenamed("place", "start"))


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every stored document as token ids and read the files back."""
    folder = work_dir(spark, "token-files")
    docs = read_table(spark, base_dir, "documents")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return (read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
