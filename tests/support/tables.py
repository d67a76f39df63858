"""Helpers for building small tables in job tests. All student data is synthetic."""

import itertools
import os
import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.cli import build_parser

_MTIME_COUNTER = itertools.count(int(time.time()) - 100_000)


def student(name: str, **overrides) -> dict:
    return {
        "first_name": name,
        "last_name": "Doe",
        "full_name": f"Doe, {name}",
        "email": "doe@example.org",
        "center": "North",
        **overrides,
    }


def make_fact(name: str, month: int, lvs: int = 1, **overrides) -> dict:
    level_fields = {
        "subject": "Math",
        "wks_level": f"MA{lvs}",
        "lvs": lvs,
        "wks_no": "10",
    }
    return {
        **student(name),
        **level_fields,
        "progress_date": date(2026, month, 1),
        **overrides,
    }


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def session_without_coalescing(spark: SparkSession) -> SparkSession:
    """Return a session with AQE coalescing off, so small shuffles partition like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def write_file(path: Path, content: str | bytes) -> str:
    """Write a file with a later modification time than any this helper wrote before."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (mtime := next(_MTIME_COUNTER), mtime))
    return str(path)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), buffer)
    write_file(path, buffer.getvalue().to_pybytes())


def stored(folder: Path | str, *columns: str) -> list[tuple]:
    """Read a table with a standard Parquet reader and return its rows as sorted tuples."""
    rows = pq.read_table(folder).to_pylist()
    return sorted(
        (tuple(row[name] for name in columns or row) for row in rows), key=str
    )


def run(spark: SparkSession, *args: str, **options) -> dict[str, DataFrame] | None:
    """Parse the arguments and options with the CLI parser and run the selected command."""
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    parsed_args = vars(build_parser().parse_args([*args, *flags]))
    return parsed_args.pop("command")(spark, **parsed_args)
