"""Tests for archive and feed file ingestion. Corrupt archives and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from birthroll.plans.ingest import jobs as ingest
from birthroll.plans.load import jobs as load
from birthroll.schemas import FEED_LINES
from birthroll.session import local_table
from birthroll.sources.archives import scan_zip
from birthroll.sources.feed_files import scan_national_csv, write_feed_files
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_table
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    read_job_sql,
    write_tables,
    make_zip_bytes,
)

MEMBERS = {
    "yob1990_2024.txt": b"a\r\n\r\nb\rc\r\r\nlast\r",
    "yob.txt": b"\n",
    "NOTES.PDF": b"caf\xc3\xa9 \xff\x00\n",
    "empty.txt": b"",
    "notes.pdf": b"skipped\n",
}
LINES = [
    ("yob1990_2024.txt", 1, "a"),
    ("yob1990_2024.txt", 2, ""),
    ("yob1990_2024.txt", 3, "b\rc\r"),
    ("yob1990_2024.txt", 4, "last\r"),
    ("yob.txt", 1, ""),
    ("NOTES.PDF", 1, "caf\u00e9 \ufffd\x00"),
]


@pytest.fixture
def deliveries(tmp_path) -> str:
    valid_zip = make_zip_bytes(MEMBERS)
    uncompressed_zip = make_zip_bytes(
        {"good.txt": "fine\n", "bad.txt": "payload\n"}, zipfile.ZIP_STORED
    )
    bad_checksum_zip = uncompressed_zip.replace(b"payload", b"garbage")
    contents = [
        valid_zip,
        valid_zip,
        valid_zip[:-10],
        bad_checksum_zip,
        b"",
        make_zip_bytes({}),
    ]
    archives = [
        (i, "delivery.zip", content) for i, content in enumerate(contents, start=1)
    ]
    return write_tables(tmp_path, feed_archives=archives)


def test_corrupt_archives_are_skipped_and_reported(spark, deliveries, tmp_path):
    lines = ingest.unpack_archives(spark, deliveries, f"{tmp_path}/out")
    assert_same_rows(
        lines, [(archive_id, *line) for archive_id in (1, 2) for line in LINES]
    )
    unreadable = TableStore(spark, f"{tmp_path}/out").read("unreadable_archives")
    assert to_sorted_rows(unreadable.select("archive_id")) == [(3,), (4,), (5,)]


def test_scan_zip_output_is_independent_of_block_size(spark, deliveries):
    first_archive = scan_table(spark, deliveries, "feed_archives").filter(
        "archive_id = 1"
    )
    assert_same_rows(
        scan_zip(first_archive, block_bytes=2).drop("archive_id", "error"), LINES
    )


def test_manifest_routes_every_member(spark, deliveries):
    members = [
        ("yob1990_2024.txt", "national", 2024, 16),
        ("yob.txt", "national", None, 1),
        ("NOTES.PDF", "state", None, 9),
        ("empty.txt", "state", None, 0),
        ("notes.pdf", "skipped", None, 8),
    ]
    assert_same_rows(
        ingest.route_archive_members(spark, deliveries),
        [(archive_id, *member) for archive_id in (1, 2) for member in members]
        + [(archive_id, None, "unreadable", None, None) for archive_id in (3, 4, 5)],
    )


def test_unpack_archives_matches_python_reference(spark, medium_data):
    expected = []
    for row in pq.read_table(f"{medium_data}/feed_archives.parquet").to_pylist():
        if zipfile.is_zipfile(content := io.BytesIO(row["zip_bytes"])):
            archive = zipfile.ZipFile(content)
            for name in (
                name for name in archive.namelist() if not name.endswith(".pdf")
            ):
                *lines, tail = re.split(
                    r"\r?\n", archive.read(name).decode(errors="replace")
                )
                numbered_lines = enumerate(lines + [tail] * bool(tail), start=1)
                expected += [
                    (row["archive_id"], name, *line) for line in numbered_lines
                ]
    assert_same_rows(ingest.unpack_archives(spark, medium_data), expected)


def test_load_from_archives_matches_sql_over_feed_lines(spark, awkward_data):
    expected = run_sql(
        awkward_data, read_job_sql(load.load_star_from_archives, "facts_from_lines")
    )
    assert_same_rows(load.load_star_from_archives(spark, awkward_data), expected)


def test_every_line_is_accepted_rejected_or_skipped(spark, awkward_data, tmp_path):
    rejected = ingest.quarantine_feed_lines(spark, awkward_data, str(tmp_path))
    counts = dict(to_sorted_rows(TableStore(spark, str(tmp_path)).read("line_counts")))
    assert sum(counts.values()) == scan_table(spark, awkward_data, "feed_lines").count()
    assert (counts["rejected"], counts["skipped"]) == (rejected.count(), 6)
    assert len(list(tmp_path.glob("rejected_lines/*/reason=*"))) == 6


def test_any_number_of_extra_fields_is_ignored(spark, tmp_path):
    raw_lines = ["Ada,F,5" + ",x" * 30_000, '"Ada",F,5' + ',"x"' * 30_000]
    lines = [
        ("in", "yob2000.txt", *numbered_line) for numbered_line in enumerate(raw_lines)
    ]
    data_dir = write_tables(tmp_path, feed_lines=lines)
    parsed = ingest.route_feeds(spark, data_dir).select("nm_label", "sex_code", "total")
    assert to_sorted_rows(parsed) == [("Ada", "F", 5)] * 2


def test_parses_fields_written_by_stdlib_csv_writer(spark, tmp_path):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\\#\t\u00e9', k=rng.randrange(4))) for _ in range(6)]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
    lines = [
        ("in", "CA.TXT", *numbered_line)
        for numbered_line in enumerate(buffer.getvalue().splitlines())
    ]
    parsed = ingest.route_feeds(spark, write_tables(tmp_path, feed_lines=lines))
    assert_same_rows(
        parsed.select("line_no", "st_abbr", "sex_code", "nm_label"),
        [
            (line_no, *[fields[i] or None for i in (0, 1, 3)])
            for line_no, fields in enumerate(records)
        ],
    )


def test_national_scan_does_not_open_state_files(spark, tmp_path):
    (tmp_path / "yob2000.txt").write_text("Ada,F,5\n")
    (tmp_path / "CA.TXT.gz").write_text("not compressed, so opening it would fail")
    national = scan_national_csv(spark, [str(tmp_path)]).drop("folder")
    assert to_sorted_rows(national) == [("yob2000.txt", "Ada", "F", 2000, 5)]


def test_large_file_is_written_as_ordered_part_files(spark, tmp_path):
    lines = [("in", "CA.TXT", line_no, str(line_no)) for line_no in range(400, 0, -1)]
    write_feed_files(local_table(spark, lines, FEED_LINES), f"{tmp_path}/out")
    part_files = sorted(tmp_path.glob("out/folder=in/file_name=CA.TXT/part-*"))
    assert len(part_files) > 1
    assert "".join(path.read_text() for path in part_files).split() == list(
        map(str, range(1, 401))
    )


def test_write_feed_files_rejects_embedded_newlines(spark, tmp_path):
    lines = local_table(spark, [("in", "CA.TXT", 3, "one\r\ntwo")], FEED_LINES)
    with pytest.raises(Exception, match="inside the line at in CA.TXT 3"):
        write_feed_files(lines, f"{tmp_path}/out")
