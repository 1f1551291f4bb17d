"""Web archives: write, normalise and read WARC files.

Crawls often deliver an archive as one gzip stream, which can only be read
from its start.  The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and writes a sidecar index, so that any
record can then be fetched with one range read.  Records pass through in
pieces; memory does not grow with a record or a file.  A single stream cannot
be split, so the work spreads by file.

Pages with equal payloads are stored once: the one with the smallest id is a
``response`` record, the others are ``revisit`` records that name it.

Defined results: a null html is an empty payload; a null url or id is left
out of the record and read back as null; repeated rows of one page are all
responses; an empty table gives no files and no records.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

GZIP = 31  # zlib's window setting for gzip framing
PIECE = 1 << 20
LEVEL = 6
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path STRING, records BIGINT"
RECORDS = ("page_id BIGINT, record_type STRING, refers_to BIGINT, url STRING, "
           "payload_digest STRING, payload_bytes BIGINT, payload BINARY")


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{os.path.abspath(path)}"


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    system, root = pafs.FileSystem.from_uri(_uri(folder))
    system.create_dir(root, recursive=True)
    return system, root


def _record(page: dict) -> tuple[bytes, bytes]:
    """Header block and content block of a page's record."""
    revisit = page["refers_to"] is not None
    payload = page["payload"] or b""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['size']}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}"]
    if page["page_id"] is not None:
        lines.append(f"WARC-Record-ID: <urn:page:{page['page_id']}>")
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {quote(page['url'], safe=URL_SAFE)}")
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    lines += [f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n", block


URL_SAFE = ":/?#[]@!$&'()*+,;=%-._~"  # characters that a URI keeps as they are


def with_revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """page_id, url, payload, size, sha1 and ``refers_to``: for a page whose
    payload of at least ``min_payload`` bytes an earlier page has too, that
    page's smallest id.  Revisits lose their payload."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    base = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    base = base.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    # Digests alone are grouped, with partial results in each task; only those
    # of several pages meet the payloads again.
    first = (base.where(F.col("size") >= min_payload).groupBy("sha1")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
             .where("pages > 1").drop("pages"))
    joined = base.join(first, "sha1", "left")
    refers = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
    return joined.select("page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"),
                         "size", "sha1", refers.alias("refers_to"))


def _attempt(suffix: str) -> str:
    from pyspark import TaskContext
    task = TaskContext.get()
    return f"{task.partitionId():06d}-{task.taskAttemptId()}{suffix}"


def _write_stream(folder: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        name, out, records = _attempt(".warc.gz"), None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                for part in (*_record(page), b"\r\n\r\n"):
                    out.write(packer.compress(part))
                records += 1
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{_uri(folder)}/{name}"], "records": [records]})
    return run


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, level: int = LEVEL) -> DataFrame:
    """One record per page, each partition's records as one gzip stream in a
    file below ``folder``.  Returns the written files (path, records)."""
    files = with_revisits(pages, min_payload).mapInArrow(_write_stream(folder, level), FILES)
    return _listed(files, f"{folder}/files")


def _listed(files: DataFrame, path: str) -> DataFrame:
    """Run the writing tasks once; only finished attempts get listed."""
    files.write.parquet(path)
    return files.sparkSession.read.schema(FILES).parquet(path)


def _inflate(source) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one or many members, in pieces."""
    stream, begun = zlib.decompressobj(GZIP), False
    while data := source.read(PIECE):
        while data:
            piece = stream.decompress(data, PIECE)
            begun = True
            if piece:
                yield piece
            if stream.eof:
                data, stream, begun = stream.unused_data, zlib.decompressobj(GZIP), False
            else:
                data = stream.unconsumed_tail
    if begun:
        if rest := stream.flush():
            yield rest
        if not stream.eof:
            raise EOFError("the gzip stream ends early")


class _Reader:
    """Bytes up to a mark, or a number of bytes, from a stream of pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._left = pieces, b""

    def _more(self) -> bool:
        piece = next(self._pieces, None)
        self._left += piece or b""
        return piece is not None

    def until(self, mark: bytes) -> bytes:
        while (at := self._left.find(mark)) < 0:
            if not self._more():
                if self._left.strip():
                    raise EOFError("the archive ends inside a record")
                return b""
        found, self._left = self._left[:at + len(mark)], self._left[at + len(mark):]
        return found

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self._left and not self._more():
                raise EOFError("the archive ends inside a record")
            part, self._left = self._left[:n], self._left[n:]
            n -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").strip().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _normalise(folder: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, inner = pafs.FileSystem.from_uri(path)
            stem = re.sub(r"\.warc(\.gz)?$", "", inner.rsplit("/", 1)[1])
            name = f"{stem}-{_attempt('.warc.gz')}"
            offset, index = 0, []
            with store.open_input_stream(inner, compression=None) as source, \
                    system.open_output_stream(f"{root}/{name}", compression=None) as out:
                reader = _Reader(_inflate(source))
                while head := reader.until(b"\r\n\r\n"):
                    head = head.lstrip(b"\r\n")
                    fields = _fields(head)
                    packer, size = zlib.compressobj(level, zlib.DEFLATED, GZIP), 0

                    def put(data: bytes) -> int:
                        out.write(data)
                        return len(data)

                    size += put(packer.compress(head))
                    for part in reader.take(int(fields["content-length"])):
                        size += put(packer.compress(part))
                    b"".join(reader.take(4))
                    size += put(packer.compress(b"\r\n\r\n") + packer.flush())
                    index.append(f"{offset}\t{size}\t{fields.get('warc-type', '')}\t{fields.get('warc-record-id', '')}\n")
                    offset += size
            with system.open_output_stream(f"{root}/{name}.index", compression=None) as side:
                side.write("".join(index).encode())
            yield pa.RecordBatch.from_pydict({"path": [f"{_uri(folder)}/{name}"], "records": [len(index)]})
    return run


def _by_file(files: DataFrame) -> DataFrame:
    return files.select("path").repartition(max(1, files.count()))


def normalise_archives(files: DataFrame, folder: str, level: int = LEVEL) -> DataFrame:
    """Rewrite each archive in column ``path`` below ``folder`` with one gzip
    member per record, and beside it ``<name>.index`` with a line per record:
    offset, length, type and record id, separated by tabs."""
    return _listed(_by_file(files).mapInArrow(_normalise(folder, level), FILES), f"{folder}/files")


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and content block of the record at ``offset``."""
    plain = zlib.decompress(file.read_at(length, offset), GZIP)
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = _fields(head)
    return fields, rest[:int(fields["content-length"])]


def _page(fields: dict[str, str], block: bytes) -> tuple:
    def page_number(name: str) -> int | None:
        found = re.search(r"urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    http, _, payload = block.partition(b"\r\n\r\n")
    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
    whole = fields["warc-type"] == "response"
    if whole and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
    return (page_number("warc-record-id"), fields["warc-type"], page_number("warc-refers-to"),
            fields.get("warc-target-uri"), digest, size, payload if whole else None)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for path in (p for b in batches for p in b.column("path").to_pylist()):
        store, inner = pafs.FileSystem.from_uri(path)
        rows, held = [], 0
        with store.open_input_file(inner) as file, \
                store.open_input_stream(f"{inner}.index", compression=None) as side:
            for line in side.read().decode().splitlines():
                offset, length = map(int, line.split("\t")[:2])
                rows.append(_page(*read_record(file, offset, length)))
                held += len(rows[-1][-1] or b"")
                if held > 8 * PIECE or len(rows) == 10_000:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)


def read_archives(files: DataFrame) -> DataFrame:
    """The page records of normalised archives, found through their indexes.
    ``payload`` is null for revisits; digests of responses are checked."""
    return _by_file(files).mapInArrow(_read, RECORDS)


def run_warc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every stored page, normalise the archives and read them back."""
    folder = work_dir(spark, "warc")
    streams = write_archives(read_table(spark, base_dir, "pages"), f"{folder}/streams")
    archives = normalise_archives(streams, f"{folder}/records")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
