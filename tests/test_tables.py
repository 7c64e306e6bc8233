"""Tests for merging into a partitioned Parquet table, including recovery from interrupted writes."""

import dataclasses
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType

from tests.support.compare import collect_sorted_tuples
from tests.support.faults import InjectedFailure, stop_in
from tests.support.shuffles import measure_shuffle_bytes
from tillhouse.operators import joins
from tillhouse.operators.conform import MissingColumnsError
from tillhouse.runtime import folders
from tillhouse.sinks import tables
from tillhouse.sinks.staging import StagingArea
from tillhouse.sinks.tables import IncompleteTableError, ParquetTable
from tillhouse.sources.file_tasks import replace_files

SCHEMA = (
    StructType()
    .add("key", LongType())
    .add("shelf", StringType())
    .add("note", StringType())
)
ARROW_SCHEMA = pa.schema({"key": pa.int64(), "shelf": pa.string(), "note": pa.string()})

INITIAL_ROWS = [
    (1, "a", "old"),
    (2, "a", "old"),
    (3, "b/c 50%", "old"),
    (4, "d", "old"),
    (5, "e", "old"),
]
UPSERT_ROWS = [(1, "a", None), (3, None, "moved"), (6, "d", "new")]
EXPECTED_ROWS = [
    (1, "a", None),
    (2, "a", "old"),
    (3, None, "moved"),
    (4, "d", "old"),
    (5, "e", "old"),
    (6, "d", "new"),
]


def rows(spark, values):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in values], ARROW_SCHEMA
        )
    )


def make_table(spark, base_dir):
    return ParquetTable(
        spark, str(base_dir / "shop [1]" / "stock"), SCHEMA, ("key",), ("shelf",)
    )


def snapshot_data_files(table):
    """Map each data file's path to its modification time and row keys."""
    paths = Path(table.path).rglob("*.parquet")
    return {
        path: (path.stat().st_mtime_ns, pq.ParquetFile(path).read()["key"].to_pylist())
        for path in paths
    }


def get_rewritten_keys(table, before):
    return sorted(
        key
        for path, state in snapshot_data_files(table).items()
        if before.get(path) != state
        for key in state[1]
    )


@pytest.fixture
def absent(spark, tmp_path):
    return make_table(spark, tmp_path)


@pytest.fixture
def table(spark, absent):
    absent.create(rows(spark, INITIAL_ROWS))
    return absent


def test_merge_rewrites_only_matching_files_exactly_once(spark, table):
    table.append(rows(spark, [(7, "a", "old"), (8, "a", "old")]), apart=col("key"))
    before = snapshot_data_files(table)
    staging_dir = Path(table.path).parent / "_staging" / "stock"
    staged_inodes = []

    def record_unchanged_row_inodes():
        contents = {
            path: pq.ParquetFile(path).read().to_pydict()
            for path in staging_dir.rglob("*.parquet")
        }
        staged_inodes.extend(
            path.stat().st_ino
            for path, columns in contents.items()
            if 2 in columns.get("key", ())
        )

    assert table.merge(rows(spark, UPSERT_ROWS), record_unchanged_row_inodes) == len(
        UPSERT_ROWS
    )
    assert collect_sorted_tuples(table.read()) == [
        *EXPECTED_ROWS,
        (7, "a", "old"),
        (8, "a", "old"),
    ]
    assert get_rewritten_keys(table, before) == [1, 2, 3, 6] and not list(
        staging_dir.iterdir()
    )
    assert staged_inodes == [
        path.stat().st_ino
        for path, (_, keys) in snapshot_data_files(table).items()
        if 2 in keys
    ]


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_merge_does_not_shuffle_unchanged_rows_in_large_files(
    spark, absent, configure, monkeypatch, few_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "_FEW_KEYS", few_keys)
    monkeypatch.setattr(
        tables, "_COPY_BYTES", 4_000_000 // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 2)
    absent.create(
        spark.range(40_000).selectExpr(
            "id AS key", "string(id % 2) AS shelf", "sha2(string(id), 512) note"
        )
    )
    expected = {
        row[0]: row for row in [*collect_sorted_tuples(absent.read()), *UPSERT_ROWS]
    }
    assert (
        measure_shuffle_bytes(spark, lambda: absent.merge(rows(spark, UPSERT_ROWS)))
        < 1_000_000
    )
    assert collect_sorted_tuples(absent.read()) == list(expected.values())
    assert absent.delete(lambda df: df.filter("key < 10")) == 10
    assert collect_sorted_tuples(absent.read()) == list(expected.values())[10:]


def test_large_first_batch_replaces_only_matching_baseline_rows(
    spark, absent, monkeypatch
):
    monkeypatch.setattr(tables, "_FEW_KEYS", 0)
    dataclasses.replace(absent, baseline=rows(spark, INITIAL_ROWS)).merge(
        rows(spark, UPSERT_ROWS)
    )
    assert collect_sorted_tuples(absent.read()) == EXPECTED_ROWS


def test_empty_first_batch_creates_readable_table(spark, absent):
    assert not absent.exists()
    assert absent.merge(rows(spark, [])) == 0
    assert absent.exists() and collect_sorted_tuples(absent.read()) == []


def test_partition_values_round_trip_as_strings(spark, absent):
    partition_values = [
        "007",
        "7",
        " Café ",
        "café",
        "a=b",
        "x:y",
        "100%25",
        "a+b",
        "null",
        None,
        "é" * 300,
        "\x00",
    ]
    absent.merge(
        rows(spark, [(n, shelf, "old") for n, shelf in enumerate(partition_values)])
    )
    updated_rows = [
        (n, shelf, "new") for n, shelf in enumerate(partition_values[5:] + [""] * 5)
    ]
    absent.merge(rows(spark, updated_rows))
    assert collect_sorted_tuples(absent.read()) == [
        (n, shelf or None, note) for n, shelf, note in updated_rows
    ]


def test_create_replaces_leftover_data_and_schema(spark, absent):
    spark.range(3).selectExpr("id", "id AS other").write.partitionBy("other").parquet(
        absent.path
    )
    absent.create(rows(spark, UPSERT_ROWS))
    assert collect_sorted_tuples(absent.read()) == UPSERT_ROWS


def test_composite_key_matches_on_all_columns(spark, absent):
    table = dataclasses.replace(absent, keys=("shelf", "key"), partition_by=())
    table.create(rows(spark, [(1, "a", "old"), (1, "b", "old")]))
    table.merge(rows(spark, [(1, "b", "new"), (2, "a", "new")]))
    assert collect_sorted_tuples(table.read()) == [
        (1, "a", "old"),
        (1, "b", "new"),
        (2, "a", "new"),
    ]


def test_batch_with_missing_columns_leaves_table_unchanged(spark, table):
    for write in (table.merge, table.create):
        with pytest.raises(MissingColumnsError, match="note"):
            write(rows(spark, UPSERT_ROWS).drop("note"))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_before_write_hook_can_abort_merge(spark, table):
    def abort_merge():
        raise InjectedFailure

    with pytest.raises(InjectedFailure):
        table.merge(rows(spark, UPSERT_ROWS), before_write=abort_merge)
    table.recover()
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_read_returns_baseline_until_first_commit(spark, absent):
    table = dataclasses.replace(absent, baseline=rows(spark, INITIAL_ROWS))
    with stop_in(StagingArea, "commit"), pytest.raises(InjectedFailure):
        table.merge(rows(spark, [(9, "z", "never committed")]))
    assert not table.exists() and collect_sorted_tuples(table.read()) == INITIAL_ROWS
    table.merge(rows(spark, UPSERT_ROWS))
    assert collect_sorted_tuples(absent.read()) == EXPECTED_ROWS


def test_recover_completes_first_write_after_partial_rename(spark, absent):
    def rename_one_partition_then_fail(_, staging_path, target_path):
        Path(target_path).mkdir()
        Path(staging_path, "shelf_folder=a").rename(Path(target_path, "shelf_folder=a"))
        raise InjectedFailure

    with patch.object(folders, "rename", rename_one_partition_then_fail), pytest.raises(
        InjectedFailure
    ):
        absent.create(rows(spark, INITIAL_ROWS))
    assert not absent.exists()
    absent.recover()
    assert collect_sorted_tuples(absent.read()) == INITIAL_ROWS


def test_repeated_write_failures_preserve_rows_and_do_not_block_next_batch(
    spark, table
):
    for write in (table.merge, table.merge, table.create):
        with stop_in(ParquetTable, "_stage_table", after=True), pytest.raises(
            InjectedFailure
        ):
            write(rows(spark, [(2, "z", "unwritable")]))
        assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    table.merge(rows(spark, UPSERT_ROWS))
    assert collect_sorted_tuples(table.read()) == EXPECTED_ROWS


@pytest.mark.parametrize("files_moved", [0, 2, 4])
def test_partially_published_merge_blocks_reads_until_next_merge_completes_it(
    spark, table, files_moved
):
    def move_some_files_then_fail(moves_df, *args):
        replace_files(moves_df.orderBy("target").limit(files_moved), *args)
        raise InjectedFailure

    with patch.object(
        tables, "replace_files", move_some_files_then_fail
    ), pytest.raises(InjectedFailure):
        table.merge(rows(spark, UPSERT_ROWS))
    with pytest.raises(IncompleteTableError):
        table.read()
    table.merge(rows(spark, [(1, "a", "later")]))
    table.recover()
    assert collect_sorted_tuples(table.read()) == [
        (1, "a", "later"),
        *EXPECTED_ROWS[1:],
    ]


@pytest.mark.parametrize(
    ("write", "expected"),
    [("create", UPSERT_ROWS), ("compact", [*INITIAL_ROWS, (7, "a", "new")])],
)
def test_recover_restores_rows_after_interrupted_partition_overwrite(
    spark, table, write, expected
):
    table.merge(rows(spark, [(7, "a", "new")]))
    with stop_in(ParquetTable, "_overwrite"), pytest.raises(InjectedFailure):
        table.create(rows(spark, UPSERT_ROWS)) if write == "create" else table.compact()
    rows(spark, []).write.mode("overwrite").parquet(f"{table.path}/shelf_folder=a")
    assert not table.exists()
    table.recover()
    assert collect_sorted_tuples(table.read()) == expected


def test_delete_purges_rows_from_files_even_when_partition_becomes_empty(table):
    before = snapshot_data_files(table)
    assert [table.delete(lambda df: df.filter("key IN (1, 3)")) for _ in range(2)] == [
        2,
        0,
    ]
    assert sorted(
        key for _, keys in snapshot_data_files(table).values() for key in keys
    ) == [2, 4, 5]
    assert get_rewritten_keys(table, before) == [2] and collect_sorted_tuples(
        table.read()
    ) == [INITIAL_ROWS[1], *INITIAL_ROWS[3:]]


def test_compaction_uses_target_file_size_and_is_idempotent(spark, table):
    bulk_df = spark.range(10, 8010).selectExpr(
        "id AS key", "'a' AS shelf", "md5(string(id)) AS note"
    )
    table.append(bulk_df, apart=col("key") % 12)
    before = snapshot_data_files(table)
    expected = collect_sorted_tuples(table.read())
    assert table.compact(file_bytes=100_000) == 1
    after = snapshot_data_files(table)
    assert len(after) - 3 in (2, 3) and not {3, 4, 5} & set(
        get_rewritten_keys(table, before)
    )
    assert (
        table.compact(file_bytes=100_000) == 0
        and snapshot_data_files(table) == after
        and collect_sorted_tuples(table.read()) == expected
    )


BATCH_STRATEGY = st.dictionaries(
    st.integers(0, 5), st.sampled_from(["a", "b", "c", None]), max_size=6
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(batches=st.lists(BATCH_STRATEGY, min_size=3, max_size=3))
def test_merge_matches_dict_update_semantics(spark, tmp_path_factory, batches):
    table, expected = make_table(spark, tmp_path_factory.mktemp("table")), {}
    for batch_no, batch in enumerate([*batches, batches[0]]):
        updates = {key: (key, shelf, str(batch_no)) for key, shelf in batch.items()}
        table.merge(rows(spark, updates.values()))
        expected |= updates
    assert collect_sorted_tuples(table.read()) == [
        expected[key] for key in sorted(expected)
    ]
