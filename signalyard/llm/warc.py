"""WARC archives: write pages as records with an index, and read records back by byte range.

Each record is a gzip member of its own.  Writing gives an index first (file,
offset, length, URL and payload digest of every record); reading takes any
selection of index rows, orders them by file and offset, and merges near
ranges into one read.

Payloads of at least `SHARED_BYTES` bytes are stored once: of the pages with
an equal one, that with the greatest key holds it (`response`) and the others
point to it (`revisit`).

Archives lie in the session's shared folder, reached on executors through
pyarrow's file systems.  Every task attempt writes files of its own name and
only those of the attempt that counts are in the index, so a lost executor
leaves at most a file that nothing points to.

Defined results: a null payload is an empty one; rows with the greatest key
twice are both responses; a null key is less than any other; an empty table
gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.staging import staged
from signalyard.session import new_work_folder

SHARED_BYTES = 1000
MAX_FILE_BYTES = 1 << 30
READ_GAP = 64 << 10  # a gap up to this size is read along rather than skipped
READ_BYTES = 8 << 20
SPLIT_BYTES = 64 << 20  # one task's share of an archive when reading

INDEX = "url string, digest string, record_type string, file string, offset bigint, length bigint"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address, as Hadoop writes it."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    body = http if refers_to is not None else http + payload
    name = f"urn:page:{quote(key, safe='')}" if key is not None else f"urn:uuid:{uuid.uuid4()}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else quote(c) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Type, reference, payload length and digest of a record, and its payload (None in a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    found = {"record_type": fields["WARC-Type"], "refers_to": None, "payload_bytes": length, "payload": payload,
             "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()}
    if found["record_type"] == "revisit":
        found |= {"refers_to": unquote(fields["WARC-Refers-To"][len("<urn:page:"):-1]), "payload": None}
    elif len(payload) != length or hashlib.sha1(payload).hexdigest() != found["payload_digest"]:
        raise ValueError(f"damaged record: {fields['WARC-Record-ID']}")
    return found


def write_archives(df: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write every row as a record; return the stored index: `key` and the columns of `INDEX`."""
    spark = df.sparkSession
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"),
                     F.coalesce(F.encode(F.col(f"`{payload}`"), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= SHARED_BYTES).select("key", "digest")
    holders = large.groupBy("digest").agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = large.join(holders, "digest").where(~F.col("key").eqNullSafe(F.col("holder")))
    revisits = revisits.select(F.col("key").alias("again"), F.col("digest").alias("same"), "holder").distinct()
    decided = rows.join(revisits, F.col("key").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same")), "left")
    kind = rows.schema["key"].dataType.simpleString()
    folder = new_work_folder(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                places = []
                for key_, url_, body, digest, holder in zip(*(batch.columns[i] for i in (0, 1, 2, 3, 4)), strict=True):
                    if out is None or at >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    record = _record(key_.as_py(), url_.as_py(), body.as_py(), digest.as_py(), holder.as_py(), date)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    places.append((name, at, len(member)))
                    at += len(member)
                files, offsets, lengths = zip(*places, strict=True) if places else ((), (), ())
                kinds = ["response" if h is None else "revisit" for h in batch.column(4).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(3), pa.array(kinds, pa.string()),
                     pa.array([f"{folder}/{f}" for f in files], pa.string()), pa.array(offsets, pa.int64()),
                     pa.array(lengths, pa.int64())],
                    names=["key", "url", "digest", "record_type", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    text = decided.select(F.col("key").cast("string").alias("key"), "url", "payload", "digest",
                          F.col("holder").cast("string").alias("holder"))
    index = staged(text.mapInArrow(write, f"key string, {INDEX}"), "warc-index")
    return index.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)


def read_records(index: DataFrame, key: str = "page_id", payloads: bool = False) -> DataFrame:
    """Read the records of any selection of index rows.

    Columns: `key`, payload_bytes, payload_digest (SHA-1, hexadecimal),
    record_type, refers_to and, when asked for, payload (null in a revisit).
    """
    kind = index.schema[key].dataType.simpleString()
    chosen = index.select(F.col(f"`{key}`").alias("key"), "file", "offset", "length")
    split = F.floor(F.col("offset") / SPLIT_BYTES)
    shares = chosen.groupBy("file", split).agg(F.sum("length").alias("length")).agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("length"), F.count(F.lit(1)).alias("n")).first()
    # tasks by the bytes to read: the index alone is too small to tell
    tasks = max(1, -(-shares.length // SPLIT_BYTES), min(shares.n, index.sparkSession.sparkContext.defaultParallelism))
    ordered = chosen.repartition(tasks, "file", split).sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (batch.column(i).to_pylist() for i in (1, 2, 3))
            start = 0
            while start < len(files):
                stop, end = start + 1, offsets[start] + lengths[start]
                while (stop < len(files) and files[stop] == files[start] and offsets[stop] <= end + READ_GAP
                       and offsets[stop] + lengths[stop] - offsets[start] <= READ_BYTES):
                    end = offsets[stop] + lengths[stop]
                    stop += 1
                store, path = open_store(files[start])
                with store.open_input_file(path) as source:
                    data = source.read_at(end - offsets[start], offsets[start])
                found = []
                for i in range(start, stop):
                    at = offsets[i] - offsets[start]
                    found.append(parse_record(zlib.decompress(data[at:at + lengths[i]], 31)))
                columns = [pa.array([f[c] for f in found], t) for c, t in columns_read]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *columns],
                                                 names=["key", *[c for c, _ in columns_read]])
                start = stop

    columns_read = [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string())] + [("payload", pa.binary())] * payloads
    schema = f"key {kind}, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    records = ordered.mapInArrow(read, schema + ", payload binary" * payloads)
    return records.withColumn("refers_to", F.col("refers_to").cast(kind)).withColumnRenamed("key", key)
