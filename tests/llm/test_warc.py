import base64
import gzip
import hashlib

import pyarrow.fs as pafs
import pytest

from sparkworks.llm import warc as W

# Made-up pages for the tests.
PAGES = [(5, "https://a.example/é ?x=1\r\nX: y", "<p>same</p>"), (3, "https://b.example/", "<p>same</p>"),
         (9, None, "<p>same</p>"), (4, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n\r\n\r\nÜ" * 9),
         (8, "u", "x" * 3_000_000), (3, "https://b.example/", "<p>same</p>"), (None, "u", "no id")]
SCHEMA = "page_id long, url string, html string"


def round_trip(spark, pages, folder, **options):
    streams = W.write_archives(pages, f"{folder}/streams", **options)
    return W.normalise_archives(streams, f"{folder}/records")


def expected(pages, least=0):
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == data and p is not None]
        first = min(same) if len(data) >= least and same else page_id
        revisit = page_id is not None and first < page_id
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 5])
def test_records_come_back_whole(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    got = W.read_archives(round_trip(spark, pages, f"file://{tmp_path}", min_payload=least)).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got),
                  key=str) == expected(PAGES, least)
    html = {p: (h or "").encode() for p, _, h in PAGES}
    assert all(bytes(r.payload) == html[r.page_id] for r in got if r.record_type == "response")


def test_every_record_is_a_member_of_its_own(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).coalesce(1)
    for path, records in round_trip(spark, pages, f"file://{tmp_path}").collect():
        store, inner = pafs.FileSystem.from_uri(path)
        data = store.open_input_file(inner).read()
        index = [x.split("\t") for x in store.open_input_file(f"{inner}.index").read().decode().splitlines()]
        assert len(index) == records
        parts = [data[int(a): int(a) + int(n)] for a, n, *_ in index]
        assert b"".join(parts) == data
        assert all(gzip.decompress(p).startswith(b"WARC/1.1\r\n") for p in parts)


def test_archive_of_many_members_gives_the_same_records(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    once = round_trip(spark, pages, f"file://{tmp_path}")
    twice = W.normalise_archives(once, f"file://{tmp_path}/again")
    key = lambda df: sorted(map(str, W.read_archives(df).drop("payload").collect()))
    assert key(twice) == key(once)


def test_cut_archive_is_an_error():
    import io
    whole = gzip.compress(b"x" * 100_000)
    assert b"".join(W._inflate(io.BytesIO(whole))) == b"x" * 100_000
    with pytest.raises(EOFError):
        list(W._inflate(io.BytesIO(whole[:-20])))


def test_empty_table(spark, tmp_path):
    files = round_trip(spark, spark.createDataFrame([], SCHEMA), f"file://{tmp_path}")
    assert W.read_archives(files).count() == 0
