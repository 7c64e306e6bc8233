"""Every built-in job that can be expressed in SQL matches its reference query."""

import inspect

import pytest

from tests.support.compare import assert_matches_sql, collect_rows, query_duckdb_rows
from tests.support.marks import parametrize_jobs, on_empty_tables
from tillhouse.queries import (
    audits,
    audits_sql,
    estimates,
    estimates_sql,
    merges,
    merges_sql,
    rejects,
    rejects_sql,
    sales,
    sales_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    validation,
    validation_sql,
)

SQL_MODULES = {
    audits: audits_sql,
    estimates: estimates_sql,
    merges: merges_sql,
    rejects: rejects_sql,
    sales: sales_sql,
    storage: storage_sql,
    streams: streams_sql,
    upkeep: upkeep_sql,
    validation: validation_sql,
}
CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in SQL_MODULES.items()
    for name, job in inspect.getmembers(job_module, inspect.isfunction)
    if hasattr(sql_module, name.upper())
]
TIME_DEPENDENT_JOBS = {
    "archive_restore_plan",
    "cohort_retention",
    "late_arrivals",
    "object_expiry",
    "quarantine_orders",
    "quarantine_summary",
    "stream_hourly_department_demand",
}


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql(result, sf_dir, sql):
    assert_matches_sql(result, sf_dir, sql)


@on_empty_tables
@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql_on_empty_tables(result, sf_dir, sql):
    assert_matches_sql(result, sf_dir, sql)


@pytest.mark.parametrize(
    ("job", "sql"), [case for case in CASES if case.id in TIME_DEPENDENT_JOBS]
)
def test_job_matches_reference_sql_in_non_utc_time_zone(
    spark, awkward_dir, configure, job, sql
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


@parametrize_jobs(merges.first_load_partitioned)
def test_initial_load_writes_expected_partitions(result, sf_dir):
    assert_matches_sql(
        result.drop_columns("file_count"),
        sf_dir,
        merges_sql.FIRST_LOAD_PARTITION_CONTENTS,
    )
    assert {row["file_count"] for row in collect_rows(result)} == {1}


@parametrize_jobs(upkeep.compact_tables)
def test_compaction_preserves_data_in_one_file_per_small_partition(result, sf_dir):
    contents = result.drop_columns(["files_before", "files_after"])
    assert_matches_sql(contents, sf_dir, upkeep_sql.COMPACTED_PARTITION_CONTENTS)
    assert all(
        row["files_before"] >= row["write_days"] and row["files_after"] == 1
        for row in collect_rows(result)
    )


@parametrize_jobs(validation.dedup_by_key)
def test_unordered_dedup_keeps_one_intact_valid_row_per_key(result, sf_dir):
    candidates = {
        tuple(row.items())
        for row in query_duckdb_rows(sf_dir, validation_sql.VALID_ITEMS_WITH_COPIES)
    }
    deduplicated = [tuple(row.items()) for row in collect_rows(result)]
    assert set(deduplicated) <= candidates
    assert sorted(row[:2] for row in deduplicated) == sorted(
        {row[:2] for row in candidates}
    )
