"""Web archives with a two-level capture index.

``write_archive`` writes each page as a WARC record, one gzip member per
record, and an index over all of them: captures sorted by their reversed-host
URL key, packed into compressed blocks, and a sparse directory holding each
block's first key.  A look-up bisects the directory, unpacks one block and
reads just the record's byte range.

Tasks write archive files themselves, each attempt under a name of its own;
only files of attempts that succeed are in the index, so a task that is run
again leaves nothing wrong behind.  Files are written and read through
pyarrow's file systems, so the folder may lie in any store they know.
"""

import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
BLOCK_CAPTURES = 3000
STRETCH_BYTES = 8 << 20
_CAPTURE = "url_key string, page_id long, file string, start long, size long"


def url_key(url: str | None) -> str:
    """Sort key of an address: host labels reversed, then path and query; pages of a site lie together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").lower(), parts.port
    except ValueError:
        return f"){url}"
    labels = ",".join(reversed(host.split("."))) if host else ""
    port = f":{port}" if port and port not in (80, 443) else ""
    return f"{labels}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that only points to the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url)}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head.append(f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode("utf-8", "replace") + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; a revisit's payload is absent."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = {f: re.search(r"page:(-?\d+)", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To")}
    return {
        "page_id": page["WARC-Record-ID"] and int(page["WARC-Record-ID"][1]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page["WARC-Refers-To"] and int(page["WARC-Refers-To"][1]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, refers_to``: of equal payloads of some size, all but the largest id refer to it.

    Only digests are grouped; a payload that a third of all pages share is
    one row per task before the shuffle.  Null html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    keyed = rows.withColumn("digest", F.sha1("html"))
    return keyed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` rows as WARC files and their capture index under a new folder."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(f"{path}/archive", recursive=True)
        out, name, place = None, "", 0
        for batch in batches:
            captures = []
            for page_id, url, page, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None or place > FILE_BYTES:
                    if out:
                        out.close()
                    name, place = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/archive/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                packed = packer.compress(record(page_id, url, page.encode("utf-8", "replace"), refers_to, date)) + packer.flush()
                out.write(packed)
                captures.append((url_key(url), page_id, name, place, len(packed)))
                place += len(packed)
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            columns = zip(*captures, strict=True) if captures else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["url_key", "page_id", "file", "start", "size"]
            )
        if out:
            out.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_CAPTURES):
                rows = batch.slice(start, BLOCK_CAPTURES).to_pylist()
                lines = "\n".join(json.dumps(list(r.values())) for r in rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[0]["url_key"]]), pa.array([uuid.uuid4().hex]), pa.array([zlib.compress(lines.encode())])],
                    names=["first_key", "block", "captures"],
                )

    spark = pages.sparkSession
    with_revisits(pages).mapInArrow(write, _CAPTURE).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    order = ["url_key", "page_id", "file", "start"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks.mapInArrow(pack, "first_key string, block string, captures binary").write.parquet(f"{folder}/blocks")
    spark.read.parquet(f"{folder}/blocks").select("first_key", "block").write.parquet(f"{folder}/directory")


def _unpack(captures: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(captures).decode().split("\n")]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, found through its index.

    Captures are ordered by file and place, so each file is read forward.
    ``payload`` is null for revisits; sizes and digests are always those of
    the full payload, for responses counted anew from the bytes read.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for captures in batch.column(0):
                _, _, files, starts, sizes = zip(*_unpack(captures.as_py()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(starts), pa.array(sizes)], names=["file", "start", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        source, current = None, None
        for whole in batches:
            for first in range(0, whole.num_rows, 200):
                rows = []
                for file, start, size in zip(*(c.to_pylist() for c in whole.slice(first, 200).columns), strict=True):
                    if file != current:
                        source, current = store.open_input_file(f"{path}/archive/{file}"), file
                    found = parse_record(zlib.decompress(source.read_at(size, start), 31))
                    if found["payload"] is not None:
                        found["payload_bytes"] = len(found["payload"])
                        found["payload_digest"] = hashlib.sha1(found["payload"]).hexdigest()
                    rows.append(found)
                yield pa.RecordBatch.from_pylist(rows, schema=records)

    records = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    captures = spark.read.parquet(f"{folder}/blocks").select("captures").mapInArrow(entries, "file string, start long, size long")
    # Files are read in stretches, dealt out by the bytes they hold rather than by the small index rows.
    stretch = F.floor(F.col("start") / STRETCH_BYTES)
    total = spark.read.parquet(f"{folder}/captures").agg(F.sum("size")).first()[0] or 0
    return captures.repartition(2 * total // STRETCH_BYTES + 1, "file", stretch).sortWithinPartitions("file", "start").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string",
    )


class CaptureIndex:
    """Look-ups of single addresses; holds the sparse directory, one key per block."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        rows = spark.read.parquet(f"{folder}/directory").orderBy("first_key").collect()
        self.keys, self.blocks = [r["first_key"] for r in rows], [r["block"] for r in rows]

    def find(self, url: str) -> list[dict]:
        """All records of an address."""
        key = url_key(url)
        low, high = max(0, bisect.bisect_left(self.keys, key) - 1), bisect.bisect_right(self.keys, key)
        if low == high:
            return []
        blocks = self.spark.read.parquet(f"{self.folder}/blocks").where(F.col("block").isin(self.blocks[low:high]))
        store, path = _open(self.folder)
        found = []
        for row in blocks.select("captures").collect():
            captures = _unpack(bytes(row["captures"]))
            at = bisect.bisect_left(captures, key, key=lambda c: c[0])
            while at < len(captures) and captures[at][0] == key:
                _, _, file, start, size = captures[at]
                with store.open_input_file(f"{path}/archive/{file}") as source:
                    found.append(parse_record(zlib.decompress(source.read_at(size, start), 31)))
                at += 1
        return found
