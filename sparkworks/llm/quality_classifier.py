"""Quality score from a small convolutional network over raw bytes.

Learned filters look at every run of ``WIDTH`` bytes of a text.  The text is
cut into chunks; each filter's strongest response is kept per chunk, and a
chunk's last positions read on into the next one, so nothing between chunks is
missed.  The mean and the maximum of the chunk responses feed one logistic
unit.  Everything is numpy: training runs once on a bounded sample of labelled
documents, scoring streams through all documents in their own partitions.

Defined results: null and empty texts get the score of an all-zero chunk,
between 0 and 1 like any other; repeated rows get equal scores; without
labelled rows every score is 0.5; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.word_hash import text_chunks
from sparkworks.sources.tables import read_table

FILTERS = 12
WIDTH = 6
CHUNK = 512
GOOD = 0.7

# The labelled sample that the driver trains on: number of documents, and the
# largest text among them in bytes.
TRAIN_ROWS = 3000
TRAIN_BYTES = 20_000
EPOCHS = 6


@dataclass
class Network:
    taps: np.ndarray       # (WIDTH, 256, FILTERS): each filter's weight for a byte at a place
    bias: np.ndarray       # (FILTERS,)
    weights: np.ndarray    # (2 * FILTERS,): mean and maximum over chunks
    offset: np.ndarray     # (1,)

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))


def chunk_rows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of ``CHUNK + WIDTH - 1`` bytes, padded with zeros at the end of a
    text, and each text's first chunk number.  An empty text has one chunk."""
    counts = np.maximum(1, -(-(ends - starts) // CHUNK))
    first = np.cumsum(counts) - counts
    begins = np.repeat(starts - first * CHUNK, counts) + np.arange(counts.sum()) * CHUNK
    at = begins[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < np.repeat(ends, counts)[:, None]
    padded = data if len(data) else np.zeros(1, np.uint8)
    return np.where(inside, padded[np.minimum(at, len(padded) - 1)], 0).astype(np.uint8), first


def _responses(net: Network, chunks: np.ndarray) -> np.ndarray:
    total = np.take(net.taps[0], chunks[:, :CHUNK], axis=0)
    for k in range(1, WIDTH):
        total += np.take(net.taps[k], chunks[:, k: k + CHUNK], axis=0)
    return total


def pooled(net: Network, chunks: np.ndarray, step: int = 64) -> np.ndarray:
    """Each filter's strongest response per chunk, negatives cut to zero."""
    out = np.empty((len(chunks), FILTERS), np.float32)
    for i in range(0, len(chunks), step):
        out[i: i + step] = _responses(net, chunks[i: i + step]).max(axis=1)
    return np.maximum(out + net.bias, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(peaks: np.ndarray, first: np.ndarray) -> np.ndarray:
    counts = np.diff(np.append(first, len(peaks)))[:, None]
    return np.hstack([np.add.reduceat(peaks, first) / counts, np.maximum.reduceat(peaks, first)])


def score(net: Network, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text of a string column."""
    out = [np.zeros(0)]
    for texts in text_chunks(column, 1 << 20):
        chunks, first = chunk_rows(texts.data, texts.starts, texts.ends)
        out.append(_sigmoid(_features(pooled(net, chunks), first) @ net.weights + net.offset[0]))
    return np.concatenate(out).astype(np.float64)


def _gradients(net: Network, chunks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Network:
    responses = _responses(net, chunks)
    where = responses.argmax(axis=1)
    raw = np.take_along_axis(responses, where[:, None, :], axis=1)[:, 0] + net.bias
    peaks = np.maximum(raw, 0)
    x = _features(peaks, first)
    error = ((_sigmoid(x @ net.weights + net.offset[0]) - labels) / len(labels)).astype(np.float32)
    counts = np.diff(np.append(first, len(peaks)))
    text = np.repeat(np.arange(len(first)), counts)
    winners = (peaks == x[text, FILTERS:]).astype(np.float32)
    winners /= np.add.reduceat(winners, first)[text]  # equal chunks share the slope
    back = error[text, None] * (net.weights[:FILTERS] / counts[text, None] + net.weights[FILTERS:] * winners)
    back *= raw > 0
    taps = np.zeros_like(net.taps)
    column = np.arange(FILTERS)
    for k in range(WIDTH):
        np.add.at(taps[k], (np.take_along_axis(chunks, where + k, axis=1), column), back)
    return Network(taps, back.sum(axis=0), error @ x, error.sum(keepdims=True))


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, batch: int = 32, seed: int = 0) -> Network:
    """Fit by Adam on log loss.  With no texts the network answers 0.5."""
    net = Network.fresh(seed)
    if not texts:
        net.weights[:] = 0
        return net
    rng = np.random.default_rng(seed)
    coded = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
    truth = np.asarray(labels, np.float32)
    names = [f.name for f in fields(Network)]
    speed = {n: np.zeros_like(getattr(net, n)) for n in names}
    power = {n: np.zeros_like(getattr(net, n)) for n in names}
    steps, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            own = order[i: i + batch]
            ends = np.cumsum([len(coded[j]) for j in own])
            starts = np.append(0, ends[:-1])
            chunks, first = chunk_rows(np.concatenate([coded[j] for j in own]), starts, ends)
            slopes = _gradients(net, chunks, first, truth[own])
            steps += 1
            rate = 0.02 * (1 - steps / (total + 1))
            for n in names:
                g = getattr(slopes, n)
                speed[n] = 0.9 * speed[n] + 0.1 * g
                power[n] = 0.99 * power[n] + 0.01 * g * g
                step = speed[n] / (1 - 0.9 ** steps) / (np.sqrt(power[n] / (1 - 0.99 ** steps)) + 1e-6)
                setattr(net, n, (getattr(net, n) - rate * step).astype(np.float32))
    return net


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, largest: int = TRAIN_BYTES) -> Network:
    """Train on at most ``rows`` labelled documents of up to ``largest`` bytes.

    ``labels`` has (doc_id, quality).  The sample is fixed by a hash of the id,
    so it does not depend on partitioning."""
    # Sampled on the labels alone, so that only the chosen texts travel.
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    found = (docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= largest).select("doc_id", "text")
             .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "quality", "text").limit(rows).collect())
    return train([r.text for r in found], [r.quality for r in found])


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(net, batch.column("text")))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id BIGINT, score DOUBLE"))


def held_out(doc_id: str = "doc_id"):
    """The quarter of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every stored document with a network trained on its labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    net = train_on(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return score_documents(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
