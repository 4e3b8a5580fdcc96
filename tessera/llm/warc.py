"""WARC archives of web pages: a deterministic sharded writer and a reader.

Pages are dealt out by ranges of ids, whose bounds follow from the ids alone, and sorted. Each range is written as gzip members, one per record, with
a new file whenever the compressed size reaches the limit. Record ids, digests and lengths are made
anew from the page, so the same pages give the same files. Files are written under temporary
names; the list of files of the successful attempts is stored first, then each file takes its final
name, and the manifest lists it. Both steps can be repeated after a lost executor.

Of pages with equal payloads the one with the smallest page_id is a response, the others are revisit records that
refer to it and carry no payload. Payloads under ``min_revisit_bytes`` are always stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import one_task_each, open_folder
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

FILES = "name string, temporary string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn[len("<urn:page:") : -1]
    return int(number) if number else None


def _one_line(url: str) -> str:
    """A header value: line ends would break the header, so they are percent-encoded."""
    return url.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit when ``refers_to`` is given."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {_one_line(url)}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        *([] if refers_to is None else [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def first_copies(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """page_id, digest and refers_to of each page whose payload a page with a smaller id has too.

    Only ids and digests are shuffled. Pages that share a payload are counted per digest first, and the pages stand on
    the side of the join that Spark can split when one payload is very common.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.where(F.octet_length(payload) >= min_revisit_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, "digest").where("refers_to is not null and not page_id <=> refers_to").distinct()


def id_ranges(ids: DataFrame, pages_each: int, most: int = 50_000) -> np.ndarray:
    """Lower bounds of ranges of page_id that hold about ``pages_each`` pages, or as many more as ``most`` ranges need.

    The bounds come from the ids whose hash falls into a small share of all hashes, about 40 for each range. So they depend on the ids alone, not on how the
    table is stored or read.
    """
    pages = ids.count()
    ranges = min(most, math.ceil(pages / pages_each))
    sample = ids.where(F.pmod(F.xxhash64("page_id"), F.lit(max(1, pages // (40 * max(1, ranges))))) == 0)
    found = np.sort(np.array([r.page_id for r in sample.where("page_id is not null").toLocalIterator()], dtype=np.int64))
    return np.unique(found[np.arange(1, ranges) * len(found) // max(1, ranges)]) if len(found) else found


class _Archive:
    """One archive file under its temporary name."""

    def __init__(self, folder: str, part: int, file: int):
        self.fs, root = open_folder(folder)
        self.name = f"pages-{part:06d}-{file:05d}.warc.gz"
        self.temporary = f"{self.name}.{uuid.uuid4().hex}.tmp"
        self.out = self.fs.open_output_stream(f"{root}/{self.temporary}", compression=None)
        self.records = self.bytes = 0

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, compresslevel=6, mtime=0)
        self.out.write(member)
        self.records += 1
        self.bytes += len(member)

    def close(self) -> dict:
        self.out.close()
        return {"name": self.name, "temporary": self.temporary, "records": self.records, "bytes": self.bytes}


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    pages_each: int = 2_000,
) -> DataFrame:
    """Write one record per page and return the manifest of archive files.

    The same pages give the same files, name by name and byte by byte. Each range of about ``pages_each`` ids has files of its own.

    A null html is an empty payload; a null url leaves out the target header. Copies of the first
    page's own row are responses like it. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    schema = pa.schema([("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, part, files = [], None, None, 0
        earlier: dict[tuple[int | None, str], int] = {}  # first copies of the current page's payloads
        for batch in batches:
            for here, page_id, is_page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_page:
                    if earlier and next(iter(earlier))[0] != page_id:
                        earlier.clear()
                    earlier[page_id, digest] = refers_to
                    continue
                if here != part or (out and out.bytes >= file_bytes):
                    if out:
                        done.append(out.close())
                    part, files, out = here, files + 1 if here == part else 0, None
                payload = (html or "").encode()
                refers_to = earlier.get((page_id, hashlib.sha256(payload).hexdigest())) if earlier else None
                out = out or _Archive(folder, part, files)
                out.add(record_bytes(page_id, url, payload, refers_to, date))
        if out:
            done.append(out.close())
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    def take_final_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds the file already moved.
                if files.get_file_info(f"{root}/{row['temporary']}").type == fs.FileType.File:
                    files.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    # What a page refers to travels as a row of its own that sorts just before the page, so payloads are shuffled once.
    copies = first_copies(rows, min_revisit_bytes).withColumn("is_page", F.lit(False))
    both = rows.withColumn("is_page", F.lit(True)).unionByName(copies, allowMissingColumns=True)
    bounds = id_ranges(rows.select("page_id"), pages_each)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, side="right"))

    placed = both.select(range_of(F.coalesce("page_id", F.lit(-(1 << 63)))).alias("part"), "page_id", "is_page", "url", "html", "digest", "refers_to")
    ordered = placed.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "page_id", "is_page", "url", "html")
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/written")
    written = spark.read.schema(FILES).parquet(f"{folder}/written")
    written.mapInArrow(take_final_name, FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.schema(FILES).parquet(f"{folder}/manifest").drop("temporary")


def warc_records(files: fs.FileSystem, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a gzipped archive, one member at a time."""
    with files.open_input_stream(path, compression=None) as raw:
        member, pending, data = zlib.decompressobj(31), [], raw.read(1 << 20)
        while data:
            pending.append(member.decompress(data))
            data = member.unused_data
            if member.eof:
                yield _parsed(b"".join(pending))
                member, pending = zlib.decompressobj(31), []
            data = data or raw.read(1 << 20)


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    headers = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
    return headers, rest[: int(headers["content-length"])]


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives.

    Length and digest describe the full payload, for revisits too. They are computed from the stored payload of a
    response, and a response whose stored digest differs raises ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = [_described(*record) for record in warc_records(files, f"{root}/{name}")]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ]))

    return one_task_each(manifest).mapInArrow(read, RECORDS)


def _described(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['warc-record-id']} is damaged")
    return {
        "page_id": _page_id(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "record_type": headers["warc-type"],
        "refers_to": _page_id(headers["warc-refers-to"]) if revisit else None,
    }


def run_warc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder and read them back."""
    folder = fresh_dir(spark, "warc")
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return read_warc(write_warc(pages, folder), folder)
