"""WARC archives: one gzip member per record, written and read by Spark tasks.

Pages with the same payload are stored once: the latest is a response record, the
others revisit it. Every record carries SHA-1 digests of its block and payload. The
reader goes through an archive from start to end: it inflates one member at a time,
cuts the record by its content length and verifies both digests. It takes archives of
other writers too, with any record ids and types.
"""

from __future__ import annotations

import base64
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W
from civicflow.session import work_dir

_PREFIX = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_file(path: str, mode: str) -> BinaryIO:
    """A stream of plain bytes to or from a path of any storage that Arrow knows by its
    scheme; by default Arrow would compress files named .gz once more."""
    from pyarrow import fs
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    system, path = fs.FileSystem.from_uri(path)
    if mode == "w":
        system.create_dir(path.rpartition("/")[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_stream(path, compression=None)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """A response record, or a revisit of another page's, as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", safe=urllib.parse.quote("", safe="") + "%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_PREFIX}{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def members(stream: BinaryIO, size: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a stream, inflated one by one."""
    rest = stream.read(size)
    while rest:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data if inflate.eof else stream.read(size)
        yield b"".join(parts)
        rest = rest or stream.read(size)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _matches(stated: str | None, data: bytes) -> bool:
    """Whether a stated SHA-1 digest is that of the data; without one, nothing is verified."""
    return bool(stated) and stated.lower().startswith("sha1:") and stated[5:].upper() == digest(data)


def _page(record_id: str | None) -> int | None:
    """The page of a record id that ``record`` made."""
    number = (record_id or "").removeprefix(_PREFIX)
    return int(number) if record_id and number != record_id and number.lstrip("-").isdecimal() else None


def parse(member: bytes) -> dict:
    """One record: its ids, type, payload and whether length and digests hold. Records
    that hold no HTTP message, such as warcinfo, have their whole block as payload."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    else:
        http, payload = b"", block
    revisit = fields["warc-type"] == "revisit"
    record_id, refers_to = (fields[x].strip("<>") if x in fields else None for x in ("warc-record-id", "warc-refers-to"))
    stated = fields.get("warc-payload-digest")
    original = _fields(http).get("content-length", "")
    return {
        "page_id": _page(record_id), "record_id": record_id, "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"].strip("<>") if "warc-target-uri" in fields else None,
        "payload": None if revisit else payload,
        "payload_bytes": len(payload) if not revisit else int(original) if original.isdecimal() else None,
        "payload_digest": stated.partition(":")[2] if stated else None,
        "refers_to": _page(refers_to), "refers_to_id": refers_to,
        "verified": len(block) == length and rest[length:] == b"\r\n\r\n" and _matches(fields.get("warc-block-digest"), block)
                    and (revisit or not http or _matches(stated, payload)),
    }


def _written(folder: str, date: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a name of its own for every attempt: only files of finished tasks are listed
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        count = 0
        with open_file(path, "w") as out:
            for batch in batches:
                for row in zip(*(batch.column(x) for x in ("page_id", "url", "html", "refers_to"))):
                    page_id, url, html, refers_to = (x.as_py() for x in row)
                    out.write(record(page_id, url, (html or "").encode(), date, refers_to))
                    count += 1
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])
    return work


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("refers_to_id", pa.string()),
                        ("verified", pa.bool_())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_file(path, "r") as stream:
                held, size = [], 0
                for member in members(stream):
                    held.append(parse(member))
                    size += len(member)
                    if size > W.BLOCK * 4:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """Write a record per page into new archives in ``folder``, which all executors
    must share. Returns ``path`` and ``records`` per archive, read back from a table
    in the folder, so that nothing is written twice. Payloads of at least ``least``
    bytes are stored once. Null html is an empty payload; page_id must be unique and
    not null.
    """
    spark = pages.sparkSession
    W.small_batches(spark)
    keys = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                        F.octet_length(F.coalesce("html", F.lit(""))).alias("size")).where(F.col("size") >= least)
    latest = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (keys.join(latest, "digest").where("page_id != refers_to")
                .select(F.col("page_id").alias("revisit_id"), "refers_to"))
    rows = pages.select("page_id", "url", "html")
    (rows.join(revisits, rows.page_id == revisits.revisit_id, "left").drop("revisit_id")
     .mapInArrow(_written(folder, date), "path string, records long").write.parquet(f"{folder}/list"))
    return spark.read.parquet(f"{folder}/list")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives named in column ``path``: ``record_id``,
    ``record_type``, ``url``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to_id`` and ``verified``, which is
    false where a digest is missing. ``page_id`` and ``refers_to`` name the pages of
    records that ``write_archives`` wrote and are null for others."""
    tasks = max(1, files.count())
    return files.select("path").repartition(tasks, "path").mapInArrow(
        _read, "page_id long, record_id string, record_type string, url string, payload binary, payload_bytes long, "
               "payload_digest string, refers_to long, refers_to_id string, verified boolean")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the checkpoint folder and read them back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archives(write_archives(pages, work_dir(spark, "archives")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")
