"""Task-side file I/O for binary formats that Spark has no writer for.

I/O uses Arrow's file systems, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from eventmart.tables import files

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise ``FileExistsError`` if not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.make_folder(spark, folder).toASCIIString()


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the full URI of an existing folder."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    return files.make_folder(spark, folder).toASCIIString()


def part_name(suffix: str) -> str:
    """Return the current task's file name, which sorts by partition and is stable on retry."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success. A failed task leaves it behind."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = posixpath.join(path, f".{name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(path, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
