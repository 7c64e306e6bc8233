"""Tasks hold only a few files in memory at a time. File contents are synthetic, not valid workbooks."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa

from tillhouse.sources import file_tasks, workbooks

FILE_BYTES = 100_000


def test_write_task_receives_files_in_small_batches(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    original_for_each = file_tasks._for_each
    batch_sizes = []
    file_exprs = (
        "timestamp_seconds(id) AS modified_at",
        f"binary(repeat('x', {FILE_BYTES})) AS file_bytes",
    )
    files_df = spark.range(60 * parallelism, numPartitions=parallelism).selectExpr(
        "string(id) AS file_path", *file_exprs
    )

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def for_each_spy(df, *args):
        batch_sizes.extend(
            row.size
            for row in df.mapInArrow(measure_batch_sizes, "size long").collect()
        )
        return original_for_each(df, *args)

    with patch.object(file_tasks, "_for_each", for_each_spy):
        file_tasks.write_files(files_df, str(tmp_path))
    assert max(batch_sizes) < 20 * FILE_BYTES
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [
        FILE_BYTES
    ] * 60 * parallelism


def test_workbook_parser_copies_one_file_at_a_time():
    batch = pa.record_batch(
        {
            "file_path": list(map(str, range(200))),
            "file_bytes": [b"x" * FILE_BYTES] * 200,
        }
    )
    schema = pa.schema({"file_path": pa.string(), "part_no": pa.int32()})
    tracemalloc.start()
    try:
        assert (
            sum(
                parsed_batch.num_rows
                for parsed_batch in workbooks._parse_workbooks(
                    [batch], schema, workbooks.FIRST_SHEET
                )
            )
            == 200
        )
        assert tracemalloc.get_traced_memory()[1] < 20 * FILE_BYTES
    finally:
        tracemalloc.stop()


def test_read_task_yields_files_in_small_batches(spark, tmp_path):
    for file_index in range(60):
        (tmp_path / str(file_index)).write_bytes(b"x" * FILE_BYTES)
    listing_df = spark.range(60).selectExpr(
        "string(id) AS file_path", "timestamp_seconds(id) AS modified_at"
    )
    with patch.object(
        type(listing_df),
        "mapInArrow",
        lambda df, func, _: list(func(df.toArrow().to_batches())),
    ):
        batches = file_tasks.read_files(listing_df, str(tmp_path), 1)
    assert (
        sum(batch.num_rows for batch in batches) == 60
        and max(batch.nbytes for batch in batches) < 20 * FILE_BYTES
    )
