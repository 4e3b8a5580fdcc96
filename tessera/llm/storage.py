"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import re
import zlib

from pyarrow import fs
from pyspark.sql import DataFrame


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and the folder's path in it."""
    # Hadoop writes local folders with a single slash.
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant so that checksums of data with checksums in it stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def one_task_each(files: DataFrame) -> DataFrame:
    """A small table of files, dealt out so that every file is read by a task of its own."""
    return files.repartition(max(1, files.count()))
