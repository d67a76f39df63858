"""Write text files with explicit file names, which Spark's built-in writers do not support.

Executors stream each file to a hidden temporary path and then rename it over the target, so an
executor failure or task retry never leaves a partially written output file.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, regexp_replace, replace

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_safe_path(folder: str, *segments: Column) -> Column:
    """Build a path under `folder`, escaping data-derived segments to prevent path traversal."""
    escaped = (replace(segment, lit("/"), lit("%2F")) for segment in segments)
    safe_segments = (
        regexp_replace(segment, r"\A\.{0,2}\z", "%$0") for segment in escaped
    )
    return concat_ws("/", lit(folder), *safe_segments)


def write_named_files(chunks_df: DataFrame) -> int:
    """Overwrite each path with its text chunks in row_no order. Return the number of files."""
    sorted_df = chunks_df.repartition("path").sortWithinPartitions("path", "row_no")
    return (
        sorted_df.select("path", "text")
        .mapInArrow(_write_partition, "path string")
        .count()
    )


def _write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for path, file_chunks in groupby(chunks, itemgetter("path")):
        _write_file(path, (chunk["text"] for chunk in file_chunks))
        yield pa.record_batch({"path": [path]})


def _write_file(uri: str, chunks: Iterable[str]) -> None:
    file_system, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to an Arrow file system and path."""
    scheme, separator, remainder = uri.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), posixpath.abspath(
            remainder or uri.removeprefix("file:")
        )
    host, _, path = remainder.partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"
