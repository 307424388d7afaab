"""File I/O from within Spark tasks, on any shared filesystem that Arrow supports."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from heliotally.sources.files import Location

# On an object store, every unbuffered read is a separate request.
_READ_AHEAD_BYTES = 4 << 20


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return a URI that tasks can resolve. Raise if it already exists."""
    folder = Location(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.make_folder()
    return folder.uri()


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for reading raw bytes, with a read-ahead buffer of several megabytes."""
    filesystem, path = FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _READ_AHEAD_BYTES)


@contextmanager
def publish_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    Readers never see a partial file, and task retries are idempotent: they overwrite the file
    with identical content.
    """
    filesystem, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{folder}/{name}")
