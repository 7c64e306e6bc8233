"""Quarantine sink that stores rejected rows as JSON Lines, in one folder per table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get_json_object,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructType

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.frames import empty_dataframe, union_by_name
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ordered import with_exclusive_running_total
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import materialize_and_measure, materialize, observe
from tillhouse.sinks.staging import (
    StagingArea,
    list_data_files,
    filter_by_files,
    pair_files,
)
from tillhouse.sinks.writers import PRECISE_TIMESTAMP_OPTIONS, with_isolated_append
from tillhouse.sources.file_tasks import replace_files
from tillhouse.spec import TableSpec

LINE_SCHEMA = "entry_id bigint, table_name string, json_text string"

_REJECTED_FILES_FOLDER = "_refused_files"
_LINEAGE_SCHEMA = "line_id bigint, batch_no int, landed_at timestamp, file_path string, record_no bigint"
_REJECTION_SCHEMA = (
    "failed_rules string, cause string, reject_reason string, rejected_at timestamp"
)
_REJECTED_FILE_SCHEMA = (
    "file_path string, status string, missing_columns string, rejected_at timestamp"
)


@dataclass(frozen=True)
class JsonLinesTable:
    """A table of ``json_text`` lines backed by the text files under a folder. Supports in-place deletes."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read all lines, with the source file path in ``_file``."""
        if not folders.exists(self.spark, self.folder):
            return empty_dataframe(
                self.spark, StructType.fromDDL("json_text string, _file string")
            )
        lines = self.spark.read.text(
            folders.escape_glob(self.folder), recursiveFileLookup=True
        )
        return lines.select(
            col("value").alias("json_text"), col("_metadata.file_path").alias("_file")
        )

    def delete(self, filter_fn: Callable[[DataFrame], DataFrame]) -> int:
        """Delete and count the lines ``filter_fn`` selects. If interrupted, a rerun handles the remaining files."""
        to_delete, metrics = materialize_and_measure(
            filter_fn(self.read()).select("_file", "json_text"), size=count("*")
        )
        if not metrics["size"]:
            return 0
        work_dir = StagingArea.beside(self.spark, self.folder).begin()
        staged_path = folders.join(work_dir.path, "files")
        matched_files = to_delete.select("_file").distinct()
        affected, outdated = filter_by_files(
            self.read(), matched_files, folders.join(work_dir.path, "outdated")
        )
        relative_path = folders.to_relative_path(self.spark, self.folder, "_file")
        retained = anti_join(affected, to_delete, ["_file", "json_text"]).select(
            "json_text", md5("_file").alias("home")
        )
        retained.repartition("home").write.partitionBy("home").text(staged_path)
        moves = pair_files(
            list_data_files(self.spark, staged_path).withColumn(
                "home", regexp_extract("file", r"=(\w+)/", 1)
            ),
            outdated.select(relative_path.alias("file"), md5("_file").alias("home")),
        )
        replace_files(materialize(moves), staged_path, self.folder, blank=b"")
        work_dir.remove()
        return metrics["size"]


@dataclass(frozen=True)
class Quarantine:
    """A store for rejected rows, rooted at ``folder``.

    Writes are appends, except that a write with a ``load_id`` overwrites an earlier one with the same
    ID, which makes replaying that load idempotent. Rejects are rare, so they are rebalanced into
    full-sized files to avoid writing one small file per task.
    """

    spark: SparkSession
    folder: str

    @property
    def files(self) -> JsonLinesTable:
        """The rejected rows of all tables, as raw JSON lines."""
        return JsonLinesTable(self.spark, self.folder)

    def append(
        self,
        spec: TableSpec,
        rejects: DataFrame,
        run_time: datetime,
        load_id: str | None = None,
    ) -> int:
        """Add ``reject_reason`` and ``rejected_at``, write the rows, and return the row count."""
        audit_columns = {
            "reject_reason": lit(spec.reject_reason),
            "rejected_at": timestamp_literal(run_time),
        }
        observed, observation = observe(
            rejects.hint("rebalance").withColumns(audit_columns), size=count("*")
        )
        self._write(observed, folders.join(self.folder, spec.name), load_id)
        return observation.get["size"]

    def note_refused(
        self,
        spec: TableSpec,
        checks: DataFrame,
        run_time: datetime,
        load_id: str | None = None,
    ) -> None:
        """Record file-level rejections, with the reason for each."""
        timestamped = checks.hint("rebalance").withColumn(
            "rejected_at", timestamp_literal(run_time)
        )
        self._write(
            timestamped,
            folders.join(self.folder, _REJECTED_FILES_FOLDER, spec.name),
            load_id,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's rejected rows, with their lineage and rejection reasons."""
        return self._read_json(
            self._folders_of(spec),
            f"{_LINEAGE_SCHEMA}, {spec.row_schema.toDDL()}, {_REJECTION_SCHEMA}",
        )

    def refused_files(self, spec: TableSpec) -> DataFrame:
        """Read the file-level rejections that ``note_refused`` recorded for a table."""
        return self._read_json(
            self._existing(f"{_REJECTED_FILES_FOLDER}/{spec.name}"),
            _REJECTED_FILE_SCHEMA,
        )

    def lines(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Read the raw lines of the given tables, with an ``entry_id`` that increases with rejection time."""
        sort_columns = [
            "rejected_at",
            "file_modification_time",
            "file_path",
            "file_block_start",
            "place",
        ]
        table_lines = [
            self.spark.read.text(paths, recursiveFileLookup=True).select(
                lit(spec.name).alias("table_name"),
                col("value").alias("json_text"),
                get_json_object("value", "$.rejected_at").alias("rejected_at"),
                *(f"_metadata.{name}" for name in sort_columns[1:-1]),
                monotonically_increasing_id().alias("place"),
                lit(1).alias("one"),
            )
            for spec in specs
            if (paths := self._folders_of(spec))
        ]
        schema = StructType.fromDDL(LINE_SCHEMA)
        if not table_lines:
            return empty_dataframe(self.spark, schema)
        return with_exclusive_running_total(
            union_by_name(table_lines), [], sort_columns, "one", "entry_id"
        ).select(schema.names)

    def _write(self, df: DataFrame, folder: str, load_id: str | None) -> None:
        writer = df.write.options(**PRECISE_TIMESTAMP_OPTIONS)
        if load_id is None:
            with_isolated_append(writer).json(folder)
        else:
            writer.mode("overwrite").json(folders.join(folder, f"load-{load_id}"))

    def _read_json(self, paths: list[str], ddl: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, StructType.fromDDL(ddl))
        return (
            self.spark.read.schema(ddl)
            .options(recursiveFileLookup=True, timeZone="UTC")
            .json(paths)
        )

    def _folders_of(self, spec: TableSpec) -> list[str]:
        """Return a table's existing folders, written by ``append`` or imported by ``write_quarantine_lines``."""
        return self._existing(spec.name, f"table_name={spec.name}")

    def _existing(self, *names: str) -> list[str]:
        paths = (folders.join(self.folder, name) for name in names)
        return [
            folders.escape_glob(path)
            for path in paths
            if folders.exists(self.spark, path)
        ]


def write_quarantine_lines(lines: DataFrame, folder: str) -> None:
    """Write ``json_text`` unchanged to a new quarantine, partitioned by ``table_name``."""
    lines.select("table_name", "json_text").write.partitionBy("table_name").text(folder)
