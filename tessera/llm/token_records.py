"""Token ids as length-delimited binary records with an offset index.

A data file is a run of records. Each record is

* the payload's length, unsigned 64 bits, and the masked CRC-32 of those eight bytes;
* the payload: the document's id, signed 64 bits (the lowest value stands for null), then its token ids,
  16 bits each when the vocabulary allows it, else 32;
* the masked CRC-32 of the payload.

All numbers are little-endian. Beside each data file lies an index of the records' offsets and
the file's end, unsigned 64 bits each, so a reader can fetch records in any order.

Documents are range-partitioned and sorted by id, so the files taken in order hold the corpus in
ascending id order. Every attempt of a task writes under new names; the manifest, which Spark writes as
a table when all tasks are done, names the files that count.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import masked_crc, one_task_each, open_folder
from tessera.llm.tokens import default_tokenizer, encoder, slices_by_size
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

MANIFEST = "part long, file long, name string, id_bytes int, records long, tokens long, bytes long"
_NULL_ID = -(1 << 63)


class _Writer:
    """One data file and its index."""

    def __init__(self, folder: str, part: int, file: int, id_bytes: int):
        self.fs, root = open_folder(folder)
        self.part, self.file, self.id_bytes = part, file, id_bytes
        self.name = f"tokens-{part:06d}-{file:05d}-{uuid.uuid4().hex}"
        self.path = f"{root}/{self.name}"
        self.out = self.fs.open_output_stream(self.path + ".rec")
        self.offsets, self.tokens = [0], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        payload = struct.pack("<q", _NULL_ID if doc_id is None else doc_id) + ids.astype(f"<u{self.id_bytes}").tobytes()
        size = struct.pack("<Q", len(payload))
        self.out.write(b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload)))))
        self.offsets.append(self.offsets[-1] + len(payload) + 16)
        self.tokens += len(ids)

    def close(self) -> tuple:
        self.out.close()
        with self.fs.open_output_stream(self.path + ".idx") as index:
            index.write(np.array(self.offsets, dtype="<u8").tobytes())
        return (self.part, self.file, self.name, self.id_bytes, len(self.offsets) - 1, self.tokens, self.offsets[-1])


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, file_bytes: int = 256_000_000
) -> DataFrame:
    """Write the ids of all documents, each followed by ``end_id``, and return the manifest.

    A null text has no ids of its own. Null doc_ids come first; rows with the same doc_id follow
    each other, ordered by text. An empty table leaves an empty manifest. Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        id_bytes = 2 if len(enc.strings) <= 1 << 16 else 4
        part, done, out = TaskContext.get().partitionId(), [], None
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for some in slices_by_size(texts):
                for doc_id, ids in zip(doc_ids[some], enc.encode(texts[some])):
                    out = out or _Writer(folder, part, len(done), id_bytes)
                    out.add(doc_id, np.append(ids, np.uint32(end_id)))
                    if out.offsets[-1] >= file_bytes:
                        done.append(out.close())
                        out = None
        if out:
            done.append(out.close())
        names = [c.split()[0] for c in MANIFEST.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=_manifest_schema())

    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _manifest_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in MANIFEST.split(", "))])


def records_of(folder: str, name: str, id_bytes: int, block: int = 8_000_000) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of one data file in order; a checksum that does not fit raises ValueError."""
    files, root = open_folder(folder)
    with files.open_input_stream(f"{root}/{name}.idx") as index:
        offsets = np.frombuffer(index.read(), dtype="<u8").tolist()
    with files.open_input_stream(f"{root}/{name}.rec") as data:
        first = 0
        while first < len(offsets) - 1:
            last = first + 1
            while last < len(offsets) - 1 and offsets[last + 1] - offsets[first] <= block:
                last += 1
            chunk = data.read(offsets[last] - offsets[first])
            for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1]):
                yield _record(chunk[a - offsets[first] : b - offsets[first]], id_bytes)
            first = last


def _record(data: bytes, id_bytes: int) -> tuple[int | None, np.ndarray]:
    size, size_crc = struct.unpack_from("<QI", data)
    payload = data[12:-4]
    if size_crc != masked_crc(data[:8]) or size != len(payload) or struct.unpack("<I", data[-4:])[0] != masked_crc(payload):
        raise ValueError("a token record is damaged")
    doc_id = struct.unpack_from("<q", payload)[0]
    return None if doc_id == _NULL_ID else doc_id, np.frombuffer(payload, dtype=f"<u{id_bytes}", offset=8)


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record: doc_id, start (tokens of all records before it), n_tokens and ids_crc32.

    The checksum is over the ids as unsigned 32-bit numbers, whatever width the file has.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for doc_id, ids in records_of(folder, file["name"], file["id_bytes"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # One row per data file: the running total is over the manifest, not over documents.
    in_order = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)))
    return one_task_each(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records in the shared folder and read the files back."""
    folder = fresh_dir(spark, "token-records")
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return read_token_records(write_token_records(docs, folder, default_tokenizer()), folder)
