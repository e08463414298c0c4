"""Web archives with an index: write WARC records, then read any selection back.

Writing yields an index first: one row per record with its file, offset,
length, URL and payload digest. A reader filters the index like any table,
sorts what it selected by file and offset, joins neighbouring records to one
byte range, and fetches each range with a single read.

Pages with equal payloads are stored once: the page with the smallest id
becomes the ``response`` record and the others are ``revisit`` records that
name it. Every record is a gzip member of its own, as the format asks for, so
it can be read without the rest of its file.

The index is the record of what was written. Each task writes to files with
fresh names, and Spark keeps the index rows of one successful attempt per task,
so files left by lost or repeated attempts are never read.

Null html counts as an empty payload. A page without URL is filed under its
record id and reads back with a null URL. Extra columns are dropped.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import small_batches, stage, table
from haulmetrics.session import table_path

#: A task starts a new archive file beyond this size.
FILE_BYTES = 1 << 30
#: Byte ranges are joined over gaps up to GAP_BYTES, and read in pieces of about RANGE_BYTES.
GAP_BYTES = 64 << 10
RANGE_BYTES = 4 << 20
#: One task reads selected records from a stretch of this size of one file.
STRETCH_BYTES = 32 << 20

INDEX = "page_id long, record_type string, refers_to long, url string, digest string, file string, offset long, length long"
READ = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, "
        "payload binary")


def _record_id(page_id: int) -> str:
    return f"urn:page:{page_id}"


def _digest(hex_sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_sha1)).decode()


def _lines(first: str, fields: dict[str, object]) -> bytes:
    return (first + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()


def _record(page: dict, date: str) -> bytes:
    """One gzipped WARC record. Revisits keep the HTTP header, which holds the payload's length, and no payload."""
    revisit = page["record_type"] == "revisit"
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["payload_bytes"]})
    block += b"" if revisit else page["payload"]
    target = _record_id(page["page_id"]) if page["url"] is None else quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")
    head = _lines("WARC/1.1", {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<{_record_id(page['page_id'])}>", "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{_digest(page['sha1'])}",
        "WARC-Refers-To": f"<{_record_id(page['refers_to'])}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _parse(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one gzipped record."""
    head, rest = gzip.decompress(record).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, _fields(http), payload


def with_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Pages with payload, digest, record type, and the page that a revisit refers to.

    Only digests that occur twice or more meet in the join, and adaptive
    execution splits the partition of a payload that very many pages share.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    firsts = (pages.where(F.col("payload_bytes") >= min_revisit_bytes)
              .groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("sha1", "first"))
    revisit = (F.col("first") != F.col("page_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    return (pages.join(firsts, "sha1", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("first")))
            .withColumn("payload", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload"))).drop("first"))


def write_archives(records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives under ``folder``; return their index, staged.

    ``folder`` is a location that every executor can write to.
    """
    date = f"{date or datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, offset = None, "", 0
        for rows in small_batches(batches):
            index = []
            for page in (dict(zip(rows, values)) for values in zip(*rows.values())):
                if out is None or offset > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page, date)
                out.write(record)
                index.append((page["page_id"], page["record_type"], page["refers_to"], page["url"], _digest(page["sha1"]),
                              name, offset, len(record)))
                offset += len(record)
            yield _rows(index, INDEX)
        if out is not None:
            out.close()

    columns = ("page_id", "url", "payload", "payload_bytes", "sha1", "record_type", "refers_to")
    return stage(records.select(*columns).mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that ``index`` selects, as they stand in the archives under ``folder``.

    The digest is computed from the payload read; a revisit states that of its
    response. Without ``payload`` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, spans in _ranges(batch.to_pandas()):
                with store.open_input_file(f"{root}/{name}") as file:
                    data = file.read_at(spans[-1][0] + spans[-1][1] - start, start)
                yield _rows([_found(*_parse(data[o - start:o - start + n]), payload) for o, n in spans], READ)

    place = index.select("file", "offset", "length")
    tasks = (place.agg(F.sum("length")).first()[0] or 0) // STRETCH_BYTES + 1
    return (place.repartition(tasks, "file", F.floor(F.col("offset") / STRETCH_BYTES))
            .sortWithinPartitions("file", "offset").mapInArrow(read, READ))


def _found(fields: dict[str, str], http: dict[str, str], payload: bytes, keep: bool) -> tuple:
    page_id = int(fields["WARC-Record-ID"].strip("<>").rsplit(":", 1)[1])
    refers_to, target = fields.get("WARC-Refers-To"), fields["WARC-Target-URI"]
    if refers_to is None:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (page_id, fields["WARC-Type"], None if refers_to is None else int(refers_to.strip("<>").rsplit(":", 1)[1]),
            None if target == _record_id(page_id) else target, size, digest, payload if keep else None)


def _ranges(index: pd.DataFrame) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """File, start and records (offset, length) of each byte range worth one read; ``index`` is sorted."""
    file, start, spans = None, 0, []
    for name, offset, length in index.itertuples(index=False):
        end = spans[-1][0] + spans[-1][1] if spans else 0
        if spans and (name != file or offset - end > GAP_BYTES or offset - start > RANGE_BYTES):
            yield file, start, spans
            spans = []
        if not spans:
            file, start = name, offset
        spans.append((offset, length))
    if spans:
        yield file, start, spans


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all records back, and report their payloads and references."""
    folder = f"{table_path(spark, 'llm/archives')}/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    index = write_archives(with_revisits(table(spark, data_dir, "pages")), folder)
    return read_records(index, folder, payload=False).drop("payload")
