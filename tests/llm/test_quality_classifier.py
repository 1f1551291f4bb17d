import numpy as np
import pyarrow as pa

from sparkworks.llm import quality_classifier as Q


def small_net():
    return Q.Network.fresh(3)


def by_hand(net, text):
    """The network's answer with plain loops."""
    data = (text or "").encode()
    peaks = []
    for at in range(0, max(1, len(data)), Q.CHUNK):
        piece = data[at: at + Q.CHUNK + Q.WIDTH - 1].ljust(Q.CHUNK + Q.WIDTH - 1, b"\0")
        sums = [sum(net.taps[k, piece[i + k]] for k in range(Q.WIDTH)) for i in range(Q.CHUNK)]
        peaks.append(np.maximum(np.max(sums, axis=0) + net.bias, 0))
    x = np.concatenate([np.mean(peaks, axis=0), np.max(peaks, axis=0)])
    return 1 / (1 + np.exp(-(x @ net.weights + net.offset[0])))


def test_score_covers_the_whole_text():
    texts = ["", None, "short", "a" * 511, "b" * 512, "c" * 513, "word é " * 200, "x" * 1500 + "end"]
    got = Q.score(small_net(), pa.array(texts))
    np.testing.assert_allclose(got, [by_hand(small_net(), t) for t in texts], rtol=1e-4)


def test_gradients_match_small_steps():
    net = small_net()
    data = [b"some text here", b"other words " * 60, b""]
    ends = np.cumsum([len(d) for d in data])
    chunks, first = Q.chunk_rows(np.frombuffer(b"".join(data), np.uint8), np.append(0, ends[:-1]), ends)
    labels = np.array([1, 0, 1], np.float32)

    def loss():
        p = Q._sigmoid(Q._features(Q.pooled(net, chunks), first).astype(np.float64) @ net.weights + net.offset[0])
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    slopes = Q._gradients(net, chunks, first, labels)
    for name, at in (("weights", 2), ("weights", Q.FILTERS + 1), ("offset", 0), ("bias", 4), ("taps", (2, ord("o"), 1))):
        value = getattr(net, name)
        old = value[at]
        value[at] = old + 1e-3
        up = loss()
        value[at] = old - 1e-3
        down = loss()
        value[at] = old
        assert abs((up - down) / 2e-3 - getattr(slopes, name)[at]) < 2e-3, (name, at)


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    net = Q.train_on(docs, none)
    assert [r.score for r in Q.score_documents(docs, net).collect()] == [0.5, 0.5]
    assert Q.score_documents(docs.limit(0), net).count() == 0


def test_held_out_labels_are_predicted(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = Q.run_quality_classifier(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    rows = got.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
