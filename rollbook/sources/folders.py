"""Read folders into DataFrames with one row per file.

The columns are file_id, center, file_name, landed_at, path, length and the content. A file's center
is its parent folder's name, unless `centers` maps that name to another label, and its ID is a hash
of its path. Spark skips files whose names start with `_`; these are listed with null content.
"""

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, element_at, lit, split, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rollbook.functions.text import look_up

Centers = Mapping[str, str] | None

# Maximum micro-batch size, used unless a file count limit is given.
MICRO_BATCH_BYTES = 100 * 2**30
# Spark reader options for standard CSV with a header row, failing on any malformed record.
STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
}
# Name prefixes of the marker files that writers create alongside data files.
_MARKER_PREFIXES = ("_SUCCESS", "_PENDING", "_CHECKSUM", "_committed_", "_started_")


class InvalidInputError(ValueError):
    """Raised when an input fails validation, before anything is written.

    `faults`, if given, lists all validation errors.
    """

    def __init__(self, message: str, faults: DataFrame | None = None):
        super().__init__(message)
        self.faults = faults


def csv_files(
    spark: SparkSession, paths: Sequence[str], centers: Centers = None
) -> DataFrame:
    """Recursively read all files at the paths, with their UTF-8 content in `csv_text`."""
    return _decode_content(_with_file_metadata(_read_files(spark, paths), centers))


def workbook_files(
    spark: SparkSession, paths: Sequence[str], centers: Centers = None
) -> DataFrame:
    """Recursively read all files at the paths, with their binary content in `xlsx_bytes`."""
    return _with_file_metadata(_read_files(spark, paths), centers).withColumnRenamed(
        "content", "xlsx_bytes"
    )


def stream_csv_files(
    spark: SparkSession,
    folder: str,
    centers: Centers = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files that land under a folder, with the same columns as `csv_files`."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return _decode_content(
        _with_file_metadata(_load_file_stream(reader, folder, max_files), centers)
    )


def stream_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from the files that land in a folder, using an explicit schema.

    CSV headers must match the schema's columns. An invalid CSV file fails the stream.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(enforceSchema=False, **STRICT_CSV_OPTIONS)
    return _load_file_stream(reader, folder, max_files)


def _load_file_stream(
    reader: DataStreamReader, folder: str, max_files: int | None
) -> DataFrame:
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(folder)


def _read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files on the executors, adding the empty and hidden files that Spark silently skips.

    Empty files are found by comparing the scan's input file list with its output, by path only.
    """
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    input_paths = [unquote(uri).replace(":///", ":/", 1) for uri in scan.inputFiles()]
    max_depth = max((file_path.count("/") for file_path in input_paths), default=0)
    hidden_paths = [
        file_path
        for path in paths
        for file_path in _list_hidden_files(spark, path, max_depth + 1)
    ]
    if not input_paths and not hidden_paths:
        raise InvalidInputError(f"No files found at: {', '.join(paths)}")
    contents = pa.array(
        [b""] * len(input_paths) + [None] * len(hidden_paths), pa.binary()
    )
    listing = spark.createDataFrame(
        pa.table({"path": input_paths + hidden_paths, "content": contents})
    )
    skipped_files = listing.join(scan.select("path"), "path", "left_anti").withColumn(
        "length", lit(0)
    )
    return scan.unionByName(skipped_files, allowMissingColumns=True)


def _list_hidden_files(spark: SparkSession, path: str, max_depth: int) -> Iterator[str]:
    """Yield `_`-prefixed, non-marker files in visible folders, up to `max_depth` path segments."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    root = fs.makeQualified(hadoop_path(path)).toString()
    levels = range(max(max_depth - root.count("/"), 2))
    for pattern in (root, *(f"{root}{'/[^_.]*' * level}/_*" for level in levels)):
        for status in fs.globStatus(hadoop_path(pattern)) or ():
            name = status.getPath().getName()
            if (
                name.startswith("_")
                and not name.startswith(_MARKER_PREFIXES)
                and status.isFile()
            ):
                yield status.getPath().toString()


def _with_file_metadata(files: DataFrame, centers: Centers) -> DataFrame:
    parts = split("path", "/")
    folder = element_at(parts, -2)
    return files.select(
        xxhash64("path").alias("file_id"),
        (coalesce(look_up(folder, centers), folder) if centers else folder).alias(
            "center"
        ),
        element_at(parts, -1).alias("file_name"),
        col("modificationTime").alias("landed_at"),
        "path",
        "length",
        "content",
    )


def _decode_content(files: DataFrame) -> DataFrame:
    return files.withColumn("csv_text", col("content").cast("string")).drop("content")
