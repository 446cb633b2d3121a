"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import io
import json
import math
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from birthroll.schemas import INPUT_TABLES

STATES = [("CA", "California"), ("DC", "District of Columbia"), ("NY", "New York")]


def add_parquet_file(folder: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to a table in a data directory."""
    schema = to_arrow_schema(INPUT_TABLES[table])
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a temporary file and rename it so streaming readers never see a partial file.
    temp_file = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4()}.parquet")


def write_tables(folder: Path, n_files: int = 1, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        for part in range(n_files):
            add_parquet_file(folder, table, tables.get(table, [])[part::n_files])
    return str(folder)


def make_zip_bytes(
    members: Mapping[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def read_job_sql(job, name: str) -> str:
    """Read the named SQL file from the job's package."""
    package = job.__module__.rpartition(".")[0]
    return (files(package) / f"{name}.sql").read_text(encoding="utf-8")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            conn.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(table)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return sorted row tuples, comparing floats last so rounding errors don't affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            enumerate(row), key=lambda cell: isinstance(cell[1], float)
        )
        return [(i, value is not None, value) for i, value in floats_last]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare two results as multisets of rows, with a tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        for left, right in zip(actual_row, expected_row):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)
    assert len(actual) == len(expected)


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the block's task metrics from an event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = []
    folder.mkdir()
    log_conf = jvm.org.apache.spark.SparkConf(False).set(
        "spark.eventLog.compress", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "log").read_bytes().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_scanned_rows(metrics: list[dict]) -> int:
    """Count the rows read from files by the tasks captured with :func:`task_metrics`."""
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)


def list_files_recursively(folder: Path | str) -> set[Path]:
    """Return all files in a directory and its subdirectories."""
    return {path for path in Path(folder).rglob("*") if path.is_file()}
