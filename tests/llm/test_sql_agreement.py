"""Check that jobs with a SQL equivalent return the same rows as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from birthroll.llm import jobs
from tests.support import assert_same_rows, read_job_sql

SQL_FILES_BY_JOB = {
    jobs.group_near_duplicates: "duplicate_groups",
    jobs.exact_neighbours: "highest_products",
    jobs.repeated_passages: "kept_words",
    jobs.url_verdicts: "judged_urls",
}


@pytest.mark.parametrize("job", SQL_FILES_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium_data, job):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'")
        expected = conn.sql(read_job_sql(job, SQL_FILES_BY_JOB[job])).to_arrow_table()
    result = job(spark, medium_data)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
