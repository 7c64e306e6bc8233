"""A keyed, partitioned table in a plain Parquet folder that any engine can read.

Each table assumes a single writer. Every write is fully staged first, so a failure during staging
leaves the table unchanged. Publishing is not atomic, but it can be safely interrupted at any point:
reads then raise an error until the next write, or ``recover``, finishes publishing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    format_string,
    greatest,
    least,
    lit,
    md5,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillhouse.functions.text import empty_to_null, sanitize_folder_name
from tillhouse.operators.conform import require_columns
from tillhouse.operators.frames import empty_dataframe, union_by_name
from tillhouse.operators.joins import (
    semi_join,
    anti_join,
    lookup_join,
    prune_to_batch_keys,
    split_by_key_bitmap,
)
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import checkpoint_dataframe, write_and_measure
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.staging import (
    OverwriteScope,
    StagingArea,
    list_data_files,
    filter_by_files,
    pair_files,
)
from tillhouse.sources.file_tasks import replace_files

# Subfolders of a write's staging folder: the new data files and the plan for publishing them.
_FILES, _PLAN = "files", "plan"
_APART = "written_apart"
# Maximum number of replaced keys to broadcast directly.
_FEW_KEYS = 2**15
# Retained rows in files at least this large are copied without a shuffle. Smaller files are combined with the batch.
_LARGE_FILE_BYTES = 2**20
# Target Parquet bytes per copy task. Each task sorts its input, which takes about ten times this size in memory.
_COPY_BYTES = 16 * 2**20
_MOST_COPY_SCANS = 32

_PrepareFn = Callable[[str], tuple[OverwriteScope | None, int]]
"""Populates a staging folder. Returns the overwrite scope (None if nothing was staged) and a count for the caller."""


class IncompleteTableError(RuntimeError):
    """Raised when a write is still publishing its files or was interrupted while doing so."""


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at ``path`` whose rows are unique on ``keys``.

    Not every string is a valid folder name, so string columns in ``partition_by`` stay in the data files.
    The table is partitioned instead by a ``<name>_folder`` column derived with ``sanitize_folder_name``.

    ``baseline`` seeds the table with rows stored elsewhere. Reads return those rows until the
    table is first written, and the first merge writes them together with the batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    baseline: DataFrame | None = None

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The physical partition columns."""
        return tuple(
            f"{name}_folder" if name in self._texts else name
            for name in self.partition_by
        )

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: the declared columns followed by any derived partition columns."""
        return StructType(
            [
                *self.schema,
                *(StructField(f"{name}_folder", StringType()) for name in self._texts),
            ]
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even with an empty batch, and has no partially published write."""
        return folders.exists(self.spark, self.path) and not self._staging.unfinished()

    def read(self) -> DataFrame:
        """Read the table with its declared schema. Raises ``IncompleteTableError`` rather than return partial data."""
        if self._staging.unfinished():
            raise IncompleteTableError(
                f"A write to {self.path} is unfinished; run it again or recover the table"
            )
        if folders.exists(self.spark, self.path):
            return self._scan(self.path).select(self.schema.names)
        empty = empty_dataframe(self.spark, self.schema)
        return (
            empty
            if self.baseline is None
            else self._conform(union_by_name([empty, self.baseline]))
        )

    def partitions(self, *figures: Column) -> DataFrame:
        """Aggregate ``row_count``, ``min_key``, ``max_key``, ``figures`` and ``file_count`` per non-empty partition."""
        key = self.keys[0]
        by_partition = self._located(self.path).groupBy(*self.partition_by, "_home")
        stats = by_partition.agg(
            F.count("*").alias("row_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            *figures,
        )
        return stats.join(self._homes(self.path), "_home").drop("_home", "size_bytes")

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, replacing any existing data and schema."""
        self._write(
            lambda work_dir: (self._stage_table(self._conform(rows), work_dir), 0)
        )

    def append(self, rows: DataFrame, apart: Column | None = None) -> None:
        """Append rows with new keys to an existing table. Each value of ``apart`` is written to separate files."""
        no_files = empty_dataframe(self.spark, StructType().add("_file", StringType()))
        self._write(
            lambda work_dir: (
                self._stage_files(self._conform(rows), no_files, work_dir, apart),
                0,
            )
        )

    def merge(
        self, rows: DataFrame, before_write: Callable[[], None] | None = None
    ) -> int:
        """Upsert rows with distinct keys, creating the table if needed, and return the upserted row count.

        Rows match on the keys alone, so a key can move between partitions. Only files that contain a
        matched key are rewritten, each once. ``before_write`` is called after staging completes; if it
        raises, the table is left unchanged.
        """

        def prepare(work_dir: str) -> tuple[OverwriteScope | None, int]:
            materialize_batch = partial(self._set_aside, self._conform(rows), work_dir)
            if not self.exists():
                batch, row_count, _ = materialize_batch()
                return (
                    self._stage_table(
                        self._baseline_without(batch, row_count, work_dir).union(batch),
                        work_dir,
                    ),
                    row_count,
                )
            (batch, row_count, key_filter), existing = run_concurrently(
                self.spark, materialize_batch, partial(self._located, self.path)
            )
            if not row_count:
                return None, 0
            to_rebalance, to_copy, outdated = self._survivors(
                existing, batch, key_filter, work_dir
            )
            return (
                self._stage_files(
                    to_rebalance.union(batch), outdated, work_dir, placed=to_copy
                ),
                row_count,
            )

        return self._write(prepare, before_write)

    def delete(self, filter_fn: Callable[[DataFrame], DataFrame]) -> int:
        """Delete the rows ``filter_fn`` selects by rewriting their files, and return the deleted row count."""

        def prepare(work_dir: str) -> tuple[OverwriteScope | None, int]:
            to_delete, row_count, key_filter = self._set_aside(
                filter_fn(self.read()).select(*self.keys), work_dir
            )
            if not self.exists():
                return (
                    self._stage_table(
                        anti_join(self.read(), to_delete, self.keys), work_dir
                    ),
                    row_count,
                )
            if not row_count:
                return None, 0
            to_rebalance, to_copy, outdated = self._survivors(
                self._located(self.path), to_delete, key_filter, work_dir
            )
            return (
                self._stage_files(to_rebalance, outdated, work_dir, placed=to_copy),
                row_count,
            )

        return self._write(prepare)

    def compact(self, file_bytes: int = 128 * 2**20) -> int:
        """Compact partitions with more files than a target size of ``file_bytes`` requires, and return their count.

        Their rows are staged once, which also gives their actual size, and then overwrite the partitions.
        """

        def prepare(work_dir: str) -> tuple[OverwriteScope | None, int]:
            fragmented = self._homes(self.path).where(
                col("file_count") > ceil(col("size_bytes") / file_bytes)
            )
            rows, fragmented = filter_by_files(
                self._located(self.path), fragmented, folders.join(work_dir, "crowded")
            )
            if fragmented.isEmpty():
                return None, 0
            self._stage_table(rows.select(self.schema.names), work_dir)
            sizes = self._homes(folders.join(work_dir, _FILES)).drop("file_count")
            num_files = greatest(
                least(floor(col("size_bytes") / file_bytes), col("file_count") - 1),
                lit(1),
            )
            plan = (
                fragmented.drop("size_bytes")
                .join(sizes, "_home")
                .select("_home", num_files.alias("_parts"))
            )
            _, metrics = write_and_measure(
                plan, folders.join(work_dir, _PLAN), size=F.count("*")
            )
            return OverwriteScope.PARTITIONS, metrics["size"]

        return self._write(prepare)

    def recover(self) -> None:
        """Finish any write that was interrupted while publishing its files."""
        for folder, scope in self._staging.unfinished().items():
            self._publish(folder, scope)
            self._staging.settle(folder)

    def _write(
        self, prepare: _PrepareFn, before_write: Callable[[], None] | None = None
    ) -> int:
        self.recover()
        work_dir = self._staging.begin()
        try:
            scope, count = prepare(work_dir.path)
            if before_write:
                before_write()
        except Exception:
            work_dir.remove()
            raise
        if scope:
            self._staging.commit(work_dir.path, scope)
            self._publish(work_dir.path, scope)
        work_dir.remove(first=scope and scope.value)
        return count

    def _set_aside(
        self, rows: DataFrame, work_dir: str
    ) -> tuple[DataFrame, int, Column]:
        """Materialize ``rows`` and return them with their count and a key range filter for skipping row groups."""
        key = col(self.keys[0])
        is_integral = isinstance(self.schema[self.keys[0]].dataType, IntegralType)
        bounds = {"low": F.min(key), "high": F.max(key)} if is_integral else {}
        materialized, metrics = write_and_measure(
            rows, folders.join(work_dir, "batch"), size=F.count("*"), **bounds
        )
        key_filter = (
            key.isNull() | key.between(metrics["low"], metrics["high"])
            if is_integral
            else lit(True)
        )
        return materialized, metrics["size"], key_filter

    def _baseline_without(
        self, batch: DataFrame, size: int, work_dir: str
    ) -> DataFrame:
        """Return the baseline rows whose keys are not in the first batch, which has ``size`` rows."""
        rows = self.read()
        if self.baseline is None:
            return rows
        if size > _FEW_KEYS:
            matched = semi_join(rows.select(*self.keys), batch, self.keys)
            batch, metrics = write_and_measure(
                matched, folders.join(work_dir, "matched"), size=F.count("*")
            )
            size = metrics["size"]
        return union_by_name(self._without(rows, batch, size))

    def _survivors(
        self, existing: DataFrame, batch: DataFrame, key_filter: Column, work_dir: str
    ) -> tuple[DataFrame, DataFrame | None, DataFrame]:
        """Find the files that contain a batch key, scanning only keys, and return their unmatched rows and the files.

        The rows are returned in two parts: those to rebalance across partitions, and those from large
        files (None if there are no such files), which are copied without a shuffle.
        """
        columns = self.schema.names
        file_hash = xxhash64("_file")
        is_large = col("_file_bytes") >= _LARGE_FILE_BYTES
        candidates = existing.where(key_filter).select(
            *self.keys, "_file_bytes", file_hash.alias("_file_no")
        )
        matched, metrics = write_and_measure(
            semi_join(candidates, batch, self.keys),
            folders.join(work_dir, "matched"),
            size=F.count("*"),
            large=bool_or(is_large),
        )
        # A hash collision is harmless: it only causes both files to be rewritten.
        files = (
            existing.where(key_filter)
            .select("_file", "_file_bytes")
            .distinct()
            .withColumn("_file_no", file_hash)
        )
        matched_files = prune_to_batch_keys(files, matched, ["_file_no"]).select(
            "_file", "_file_bytes"
        )
        affected, outdated = filter_by_files(
            existing, matched_files, folders.join(work_dir, "outdated")
        )
        drop_matched = partial(self._without, replaced=matched, size=metrics["size"])
        small_file_rows = union_by_name(
            drop_matched(affected.where(~is_large).select(columns))
        )
        if not metrics["large"]:
            return small_file_rows, None, outdated
        large_bytes = outdated.where(is_large).agg(F.sum("_file_bytes")).first()[0]
        # Spark splits each scan across all cores, so using several scans reduces the task size.
        num_scans = min(
            large_bytes // (_COPY_BYTES * self.spark.sparkContext.defaultParallelism)
            + 1,
            _MOST_COPY_SCANS,
        )
        large_file_rows = affected.where(is_large)
        scans = (
            large_file_rows.where(pmod(file_hash, lit(num_scans)) == i).select(columns)
            for i in range(num_scans)
        )
        return (
            small_file_rows.union(drop_matched(large_file_rows.select(columns))[0]),
            union_by_name(drop_matched(scan)[1] for scan in scans),
            outdated,
        )

    def _without(
        self, rows: DataFrame, replaced: DataFrame, size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Anti join against the ``size`` replaced keys. Return the few rows that need a shuffle, then the rest."""
        if size <= _FEW_KEYS:
            return empty_dataframe(self.spark, rows.schema), anti_join(
                rows, broadcast(replaced), self.keys
            )
        candidates, unmatched = split_by_key_bitmap(rows, replaced, self.keys)
        return anti_join(candidates, replaced, self.keys), unmatched

    def _stage_table(
        self,
        rows: DataFrame,
        work_dir: str,
        apart: Column | None = None,
        placed: DataFrame | None = None,
    ) -> OverwriteScope:
        """Stage rows, rebalancing all but ``placed`` so small partitions get one file and large ones are split."""
        rows = self._with_folders(rows)
        partition_columns = self.folder_columns
        if apart is not None:
            rows = rows.withColumn(_APART, apart)
            partition_columns = (*partition_columns, _APART)
        rows = rows.hint("rebalance", *partition_columns)
        if placed is not None:
            rows = rows.union(self._with_folders(placed))
        self._writer(rows, partition_columns).parquet(folders.join(work_dir, _FILES))
        return (
            OverwriteScope.TABLE
            if folders.exists(self.spark, self.path)
            else OverwriteScope.NOTHING
        )

    def _stage_files(
        self,
        rows: DataFrame,
        outdated: DataFrame,
        work_dir: str,
        apart: Column | None = None,
        placed: DataFrame | None = None,
    ) -> OverwriteScope:
        """Stage rows and plan the moves: each new file replaces an outdated one in its partition or gets a new name."""
        self._stage_table(rows, work_dir, apart, placed)
        replaced = outdated.select(
            folders.to_relative_path(self.spark, self.path, "_file").alias("file")
        )
        listings = list_data_files(self.spark, folders.join(work_dir, _FILES)), replaced
        pairs = pair_files(
            *(listing.withColumn("home", self._home("file")) for listing in listings)
        )
        new_path = format_string("%spart-%s.parquet", "home", md5("source"))
        moves = pairs.select("source", coalesce("target", new_path).alias("target"))
        moves.write.parquet(folders.join(work_dir, _PLAN))
        return OverwriteScope.FILES

    def _publish(self, work_dir: str, scope: OverwriteScope) -> None:
        """Publish staged files to the table. Every step is idempotent."""
        staged_path = folders.join(work_dir, _FILES)
        plan_path = folders.join(work_dir, _PLAN)
        if scope is OverwriteScope.FILES:
            moves = folders.read_parquet(
                self.spark, plan_path, "source string, target string"
            )
            replace_files(moves, staged_path, self.path, self._empty_file())
        elif scope is OverwriteScope.PARTITIONS:
            file_counts = folders.read_parquet(
                self.spark, plan_path, "_home string, _parts bigint"
            )
            rows = lookup_join(self._located(staged_path), file_counts, "_home")
            repartitioned = rows.repartition(
                "_home", pmod(xxhash64(*self.keys), "_parts")
            )
            self._overwrite(repartitioned.select(self.stored_schema.names), "dynamic")
        elif scope is OverwriteScope.TABLE:
            self._overwrite(self._scan(staged_path), "static")
        elif not folders.exists(self.spark, self.path):
            folders.rename(self.spark, staged_path, self.path)
        elif folders.exists(self.spark, staged_path):
            # Object stores rename a folder file by file, so an earlier rename may have been interrupted partway.
            remaining = list_data_files(self.spark, staged_path).select(
                col("file").alias("source"), col("file").alias("target")
            )
            replace_files(
                checkpoint_dataframe(remaining),
                staged_path,
                self.path,
                self._empty_file(),
            )

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        writer = self._writer(rows, self.folder_columns)
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
            self.path
        )

    def _writer(
        self, rows: DataFrame, partition_columns: tuple[str, ...]
    ) -> DataFrameWriter:
        """Return a writer that sorts each file by key, so later merges can skip row groups by their statistics."""
        return rows.sortWithinPartitions(
            *partition_columns, *self.keys
        ).write.partitionBy(*partition_columns)

    def _empty_file(self) -> bytes:
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.folder_columns]
        )
        sink = pa.BufferOutputStream()
        pq.ParquetWriter(sink, to_arrow_schema(data_schema)).close()
        return sink.getvalue().to_pybytes()

    def _scan(self, folder: str) -> DataFrame:
        return folders.read_parquet(self.spark, folder, self.stored_schema)

    def _located(self, folder: str) -> DataFrame:
        file_metadata = {
            "_file": col("_metadata.file_path"),
            "_file_bytes": col("_metadata.file_size"),
        }
        rows = self._scan(folder).withColumns(file_metadata)
        return rows.withColumn(
            "_home", self._home(folders.to_relative_path(self.spark, folder, "_file"))
        )

    def _home(self, relative_path: Column | str) -> Column:
        """Extract the partition folder from a relative file path, including the trailing slash."""
        return regexp_extract(
            relative_path, rf"\A(?:[^/]*/){{{len(self.partition_by)}}}", 0
        )

    def _homes(self, folder: str) -> DataFrame:
        by_partition = list_data_files(self.spark, folder).groupBy(
            self._home("file").alias("_home")
        )
        return by_partition.agg(
            F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes")
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the declared schema and convert empty partition values to null."""
        require_columns(rows, self.path, self.schema.names)
        return rows.to(self.schema).withColumns(
            {name: empty_to_null(col(name)) for name in self._texts}
        )

    def _with_folders(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {f"{name}_folder": sanitize_folder_name(col(name)) for name in self._texts}
        )

    @property
    def _texts(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if isinstance(self.schema[name].dataType, StringType)
        ]

    @property
    def _staging(self) -> StagingArea:
        return StagingArea.beside(self.spark, self.path)
