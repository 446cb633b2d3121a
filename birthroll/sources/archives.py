"""Readers for ZIP archives, which Spark's file sources do not decompress.

ZIP is not splittable, so each archive is decompressed by a single task. That task only emits
line-aligned blocks, which are repartitioned across the cluster before being split and parsed.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from birthroll.functions.feed import NOTES_SUFFIX

BLOCK_BYTES = 1 << 20
_BATCH_CHARACTERS = 16 << 20
_BATCH_ROWS = 10_000

# Errors the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Record = dict[str, Any]


def read_archive_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ZIP files of up to 2 GiB each as ``(archive_id, zip_bytes)``, using the path as ID."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.select(
        F.col("path").alias("archive_id"), F.col("content").alias("zip_bytes")
    )


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return ``(archive_id, member_name, n_bytes, error)`` for each member of each valid archive.

    A corrupt archive produces a single row with only ``archive_id`` and ``error`` set.
    """
    return _map_archives(
        archives_df, _iter_members, "member_name string, n_bytes bigint"
    )


def scan_zip(archives_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``(archive_id, member_name, line_no, line_text, error)`` for each line.

    Notes files are skipped. A corrupt archive produces no lines, only a single row with
    ``archive_id`` and ``error`` set.
    """
    blocks_df = _map_archives(
        archives_df,
        lambda archive: _iter_text_blocks(archive, block_bytes),
        "member_name string, first_line_no bigint, text string",
    )
    repartitioned_df = blocks_df.repartition(
        "archive_id", "member_name", "first_line_no"
    )
    lines_df = repartitioned_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("at", "line_text")
    )
    line_no = (F.col("first_line_no") + F.col("at")).alias("line_no")
    return lines_df.select("archive_id", "member_name", line_no, "line_text", "error")


def _map_archives(
    archives_df: DataFrame,
    read_fn: Callable[[zipfile.ZipFile], Iterable[_Record]],
    columns_ddl: str,
) -> DataFrame:
    record_schema = StructType.fromDDL(f"{columns_ddl}, error string")
    schema = StructType([archives_df.schema["archive_id"], *record_schema])
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[_Record]:
        for batch in batches:
            for archive_id, content in zip(
                batch["archive_id"].to_pylist(), batch["zip_bytes"]
            ):
                try:
                    archive = _open_verified_archive(content.as_py())
                except _CORRUPT_ARCHIVE_ERRORS as exc:
                    yield {"archive_id": archive_id, "error": repr(exc)}
                else:
                    yield from (
                        {"archive_id": archive_id, **record}
                        for record in read_fn(archive)
                    )

    return archives_df.select("archive_id", "zip_bytes").mapInArrow(
        lambda batches: _iter_bounded_batches(iter_records(batches), arrow_schema),
        schema,
    )


def _open_verified_archive(content: bytes) -> zipfile.ZipFile:
    """Open an archive and verify its checksums by reading every member in full."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member in archive.infolist():
        with archive.open(member) as stream:
            while stream.read(BLOCK_BYTES):
                pass
    return archive


def _iter_members(archive: zipfile.ZipFile) -> Iterator[_Record]:
    for member in archive.infolist():
        yield {"member_name": member.filename, "n_bytes": member.file_size}


def _iter_text_blocks(archive: zipfile.ZipFile, block_bytes: int) -> Iterator[_Record]:
    for member in archive.infolist():
        if member.filename.endswith(NOTES_SUFFIX):
            continue
        line_no = 1
        with archive.open(member) as stream:
            while block := stream.read(block_bytes) + stream.readline():
                text = (
                    block.decode(errors="replace")
                    .replace("\r\n", "\n")
                    .removesuffix("\n")
                )
                yield {
                    "member_name": member.filename,
                    "first_line_no": line_no,
                    "text": text,
                }
                line_no += text.count("\n") + 1


def _iter_bounded_batches(
    records: Iterable[_Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_chars = [], 0
    for record in records:
        batch.append(record)
        n_chars += len(record.get("text", ""))
        if n_chars >= _BATCH_CHARACTERS or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_chars = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
