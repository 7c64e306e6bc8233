"""Map landed files in the raw zone to their tables and read them as typed rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence

from tillhouse.operators.frames import union_by_name
from tillhouse.runtime.tasks import ensure_parallelism
from tillhouse.sources import csv_files, file_tasks, headers, workbooks
from tillhouse.spec import TableSpec

RAW_PREFIX = "raw"

FILE_ORDER_COLUMNS = ("modified_at", "file_path", "record_no")
"""Sort key for delivery order: a record with a greater key was sent later."""

_BYTES_PER_TASK = 32 * 2**20
_OPEN_COST_BYTES = 16 * 2**10


@dataclass(frozen=True)
class LandedFiles:
    """A fixed set of raw files, with each table's files under ``<prefix>/<table>/``.

    ``listing`` has one row per file, with ``file_path`` and ``modified_at``. If ``root`` is unset,
    it also contains the content as ``file_bytes``. Otherwise it contains ``size_bytes``, and tasks
    read the content from ``root``, splitting each CSV file into blocks of ``block_bytes``.
    ``sheet`` selects the workbook sheets to read. ``strict`` rejects CSV files with unexpected
    columns, inconsistent field counts or values of the wrong type.
    """

    listing: DataFrame
    root: str | None = None
    prefix: str = RAW_PREFIX
    sheet: str | None = workbooks.FIRST_SHEET
    strict: bool = False
    block_bytes: int = 16 * 2**20

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, prefix: str = RAW_PREFIX, **options
    ) -> "LandedFiles":
        """Snapshot the file listing under ``root/prefix``. Later arrivals are left for the next run."""
        return cls(file_tasks.list_files(spark, root, prefix), root, prefix, **options)

    def belongs_to(self, spec: TableSpec) -> Column:
        """Return a predicate matching files in the table's directory that have its file suffix."""
        table_prefix = f"{self.prefix.strip('/')}/{spec.name}/".lstrip("/")
        return col("file_path").startswith(table_prefix) & col("file_path").endswith(
            spec.file_suffix
        )

    def contents(self, predicate: Column) -> DataFrame:
        """Return ``file_path``, ``modified_at`` and ``file_bytes`` for files matching ``predicate``."""
        files_df = self.listing.filter(predicate)
        return (
            files_df
            if self.root is None
            else file_tasks.read_files(
                files_df, self.root, _estimate_num_tasks(files_df)
            )
        )

    def workbook_contents(self, predicate: Column | None = None) -> DataFrame:
        """Return the ``contents`` of matching workbooks (all by default), distributed across cores."""
        is_workbook = col("file_path").endswith(workbooks.SUFFIX)
        files_df = self.contents(is_workbook if predicate is None else predicate)
        return files_df if self.root else ensure_parallelism(files_df)

    def csv_records(self, spec: TableSpec) -> DataFrame:
        """Parse a table's CSV files into records of untyped fields."""
        is_table_file = self.belongs_to(spec)
        if self.root is None:
            return csv_files.parse_records(self.contents(is_table_file), spec)
        files_df = self.listing.filter(is_table_file)
        block_numbers = sequence(lit(0), floor(col("size_bytes") / self.block_bytes))
        blocks_df = files_df.select(
            "file_path", "modified_at", explode(block_numbers).alias("block")
        )
        read_blocks = partial(
            file_tasks.read_line_blocks, root=self.root, block_bytes=self.block_bytes
        )
        return csv_files.parse_records_in_blocks(
            blocks_df, partial(read_blocks, tasks=_estimate_num_tasks(files_df)), spec
        )

    def scan(self, spec: TableSpec) -> DataFrame:
        """Read a table's files once, returning each file's validation status and typed rows.

        Every row has ``file_path``, ``modified_at``, ``status``, ``missing_columns``,
        ``record_no`` and the source columns. Each file has exactly one status row, with
        ``record_no`` 0; only accepted files also have data rows. Use ``get_file_statuses`` and
        ``data_rows`` to separate them.
        """
        if spec.file_suffix == csv_files.SUFFIX:
            return csv_files.scan(self.csv_records(spec), spec, self.strict)
        if spec.file_suffix == workbooks.SUFFIX:
            return workbooks.scan(
                self.workbook_contents(self.belongs_to(spec)), spec, self.sheet
            )
        raise ValueError(f"No reader for the {spec.file_suffix} files of {spec.name}")

    def check(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return ``table_name``, ``status`` and ``missing_columns`` per file, including unmatched files."""
        matches_any_table = reduce(or_, map(self.belongs_to, specs))
        status_dfs = [
            self._verdicts(spec).withColumn("table_name", lit(spec.name))
            for spec in specs
        ]
        unmatched_df = self.listing.filter(~matches_any_table).select(
            "file_path", lit(headers.IGNORED).alias("status")
        )
        return union_by_name([*status_dfs, unmatched_df]).select(
            "file_path", "table_name", "status", "missing_columns"
        )

    def _verdicts(self, spec: TableSpec) -> DataFrame:
        if spec.file_suffix == workbooks.SUFFIX:
            return workbooks.check(
                self.workbook_contents(self.belongs_to(spec)), spec, self.sheet
            )
        return get_file_statuses(self.scan(spec))


def _estimate_num_tasks(files_df: DataFrame) -> int:
    total_cost_bytes = (
        files_df.agg(F.sum(col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    return max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // _BYTES_PER_TASK,
    )


def get_file_statuses(scan_df: DataFrame) -> DataFrame:
    """Return one row per scanned file, with its ``status`` and ``missing_columns``."""
    return scan_df.filter(col("record_no") == 0).select(
        "file_path", "status", "missing_columns"
    )


def data_rows(scan_df: DataFrame) -> DataFrame:
    """Return the typed rows of accepted files, including the ``FILE_ORDER_COLUMNS``."""
    return scan_df.filter(col("record_no") > 0).drop("status", "missing_columns")
