"""Test jobs on the sample corpus, against reference SQL where available, and on empty tables."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs, sql
from tallyhouse.llm.__main__ import JOBS, main
from tests.support import assert_same_rows

TABLES = ("documents", "pages", "conversations")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, sql.EXACT_DUPLICATES),
        (jobs.document_quality, sql.BASE_QUALITY),
        (jobs.near_duplicates, sql.NEAR_DUPLICATES),
        (jobs.url_verdicts, sql.URL_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
        )
    expected = connection.sql(statement)
    assert_same_rows(
        job(spark, sample_dir).select(*expected.columns).collect(),
        expected.fetchall(),
        expected.columns,
    )


@pytest.mark.parametrize("job", JOBS.values())
def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path, job):
    for table in TABLES:
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(Path(sample_dir, filename)).empty_table(),
            tmp_path / filename,
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["page_texts", "--data-dir", sample_dir, "--result-dir", f"{tmp_path}/texts"])
    assert (
        spark.read.parquet(f"{tmp_path}/texts").count()
        == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    )
