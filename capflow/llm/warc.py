"""WARC archives with an index first.

Every task writes its records to archive files of its own and returns one index row per
record: file, offset, length, URL and digest.  Readers filter the index like any table,
and the selected records are fetched in file order, neighbours in one read.  A task that
is run again writes new files; only those of the attempt that counted are in the index.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import shared_folder, written

INDEX = "file string, offset long, length long, url string, digest string, record_id string, record_type string"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
TASK_BYTES = 16 << 20  # of archives that one task reads


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record_bytes(record_id: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to else http + (payload or b"")
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": PROFILE if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload_bytes": size,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _write(batches: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    store, top = open_folder(folder)
    out, name, offset = None, "", 0
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            if out is None or offset > FILE_BYTES:
                if out is not None:
                    out.close()
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{top}/{name}", compression=None)
            refers_to = r.refers_to if isinstance(r.refers_to, str) else None
            url = r.url if isinstance(r.url, str) else None
            payload = r.payload.encode("utf-8", "replace") if isinstance(r.payload, str) else None
            data = record_bytes(r.record_id, url, payload, r.size, r.digest, refers_to, date)
            out.write(data)
            rows.append((f"{folder}/{name}", offset, len(data), url, r.digest, r.record_id, "revisit" if refers_to else "response"))
            offset += len(data)
        yield pd.DataFrame(rows, columns=["file", "offset", "length", "url", "digest", "record_id", "record_type"])
    if out is not None:
        out.close()


def write_archives(pages: DataFrame, least_bytes: int = 1000, date: str = "2000-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Write one record per row of (page_id, url, html) and return the index.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of ``least_bytes``
    or more the page with the largest id is stored, the others are revisits of it.  Pages
    without an id are always stored.  The record of page 7 has the id ``urn:page:7``.
    ``folder`` must be one that all executors share; by default a new one is taken below
    ``spark.checkpoint.dir``.  An empty table writes nothing and gives an empty index.
    """
    folder = folder or shared_folder(pages.sparkSession, "archives")
    store, top = open_folder(folder)
    store.create_dir(top)
    html = F.coalesce(F.col("html"), F.lit(""))
    sizes = written(pages.select(F.col("page_id").alias("page"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size")), "payloads").where(
        F.col("size") >= least_bytes
    )
    stored = sizes.groupBy("digest").agg(F.max("page").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "stored")
    revisits = written(sizes.join(stored, "digest").where("page <> stored").select("page", F.col("digest").alias("copy"), "stored").distinct(), "revisits")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    # An id may stand on pages with different payloads.
    records = records.join(revisits, (F.col("page_id") == F.col("page")) & (F.col("digest") == F.col("copy")), "left")
    records = records.select(
        name("page_id").alias("record_id"),
        "url",
        F.when(F.col("stored").isNull(), F.col("html")).alias("payload"),
        F.octet_length("html").alias("size"),
        "digest",
        F.when(F.col("stored").isNotNull(), name("stored")).alias("refers_to"),
    )
    return written(records.mapInPandas(lambda rows: _write(rows, folder, date), INDEX), "archive-index")


def _read(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    opened, source = "", None
    for batch in batches:
        end = batch["offset"] + batch["length"]
        new_file = batch["file"] != batch["file"].shift()
        far = batch["offset"] - end.shift(fill_value=0) > GAP_BYTES
        for _, run in batch.groupby((new_file | far | ((batch["length"].cumsum() // READ_BYTES).diff() > 0)).cumsum()):
            if run["file"].iloc[0] != opened:
                if source is not None:
                    source.close()
                opened = run["file"].iloc[0]
                store, path = open_folder(opened)
                source = store.open_input_file(path)
            start = int(run["offset"].iloc[0])
            block = source.read_at(int(run["offset"].iloc[-1] + run["length"].iloc[-1]) - start, start)
            found = [parse_record(block[o - start : o - start + n]) for o, n in zip(run["offset"], run["length"])]
            yield pd.DataFrame(found, columns=columns)
    if source is not None:
        source.close()


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, parsed.

    Rows are dealt out by file and offset, so each task reads its files from front to back.
    There are as many tasks as the records' bytes need, however small the index is.
    """
    fields = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long" + ", payload binary" * with_payload
    columns = [f.split()[0] for f in fields.split(", ")]
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    placed = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInPandas(lambda rows: _read(rows, columns), fields)
