"""Append-only outputs with commit markers.

Every write goes to a folder that did not exist before, and becomes visible
only when a marker naming it is created under ``_commits``. Readers look at
markers only, so a job that dies half-way leaves an orphan folder that is
never read, a rerun writes a fresh folder, and nothing that was once
committed is deleted or overwritten. Marker names sort in commit order.
Markers are written elsewhere and then renamed, so each is whole or not there.

A compacted output names all earlier commits, which readers then pass over.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"
UNFINISHED = "_unfinished"
COMPACTED = "compacted-"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_marker(spark: SparkSession, root: str, name: str, payload: dict) -> None:
    """Create a small JSON file among the commits; fails if it already exists, so a marker is never replaced."""
    fs, unfinished = _fs(spark, f"{root}/{UNFINISHED}/{name}-{uuid.uuid4().hex[:12]}")
    out = fs.create(unfinished, False)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()
    _, marker = _fs(spark, f"{root}/{COMMITS}/{name}")
    fs.mkdirs(marker.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    # Without options a rename refuses an existing target.
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(unfinished, marker, options)


def read_marker(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        size = fs.getFileStatus(p).getLen()
        buf = spark._jvm.java.io.ByteArrayOutputStream()
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 4096, False)
        raw = bytes(buf.toByteArray())
        assert len(raw) == size
    finally:
        stream.close()
    return json.loads(raw.decode("utf-8"))


def committed(spark: SparkSession, root: str) -> list[str]:
    return list_names(spark, f"{root}/{COMMITS}")


def is_committed(spark: SparkSession, root: str, name: str) -> bool:
    return exists(spark, f"{root}/{COMMITS}/{name}")


def write_committed(df: DataFrame, root: str, name: str, extra: Callable[[str], dict] | None = None) -> bool:
    """Write ``df`` to a fresh folder under ``root`` and commit it as ``name``.

    Returns False, changing nothing, when ``name`` is or becomes committed by
    someone else: a replayed batch is then a no-op. ``extra(folder)`` may add fields to the
    marker once the files are written.
    """
    spark = df.sparkSession
    if is_committed(spark, root, name):
        return False
    folder = f"{root}/data/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    payload = {"folder": folder, "schema": df.schema.json()}
    if extra is not None:
        payload.update(extra(folder))
    try:
        create_marker(spark, root, name, payload)
    except Py4JJavaError:
        if is_committed(spark, root, name):  # another writer was faster
            return False
        raise
    return True


def _empty(spark: SparkSession, schema_json: str) -> DataFrame:
    return spark.createDataFrame([], T.StructType.fromJson(json.loads(schema_json)))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The most recently committed output under ``root``, or None when nothing is committed."""
    names = committed(spark, root)
    if not names:
        return None
    marker = read_marker(spark, f"{root}/{COMMITS}/{names[-1]}")
    return _read(spark, marker)


def read_all(spark: SparkSession, root: str) -> DataFrame | None:
    """The union of every committed output under ``root``, or None when nothing is committed."""
    return _read_all(spark, root, committed(spark, root))


def _read_all(spark: SparkSession, root: str, names: list[str]) -> DataFrame | None:
    last = max((n for n in names if n.startswith(COMPACTED)), default=None)
    replaced = set(read_marker(spark, f"{root}/{COMMITS}/{last}")["replaces"]) if last else set()
    markers = [read_marker(spark, f"{root}/{COMMITS}/{n}") for n in names if n not in replaced]
    if not markers:
        return None
    folders = [m["folder"] for m in markers if list_names(spark, m["folder"])]
    if not folders:
        return _empty(spark, markers[-1]["schema"])
    return spark.read.schema(T.StructType.fromJson(json.loads(markers[-1]["schema"]))).parquet(*folders)


def compact(spark: SparkSession, root: str, resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
    """Commit ``resolve`` of all outputs so far in their place; False if there are none or another compaction was faster.

    Outputs committed in the meantime are not replaced.
    """
    names = committed(spark, root)
    rows = _read_all(spark, root, names)
    if rows is None:
        return False
    earlier = [n for n in names if n.startswith(COMPACTED)]
    number = int(earlier[-1].removeprefix(COMPACTED)) + 1 if earlier else 0
    return write_committed(resolve(rows), root, f"{COMPACTED}{number:09d}", extra=lambda folder: {"replaces": names})


def _read(spark: SparkSession, marker: dict) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(marker["schema"]))
    if not list_names(spark, marker["folder"]):
        return _empty(spark, marker["schema"])
    return spark.read.schema(schema).parquet(marker["folder"])
