"""Stage writes in a folder next to the table before publishing them."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr

from tillhouse.operators.joins import semi_join
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import write_and_measure

_STAGED_MARKER = "_SETTLED"
_NUM_HASH_BUCKETS = 2**16


class OverwriteScope(Enum):
    """What a staged write overwrites. Each value names the marker file created once staging is complete."""

    NOTHING = "_REPLACES_NOTHING"
    FILES = "_REPLACES_FILES"
    PARTITIONS = "_REPLACES_PARTITIONS"
    TABLE = "_REPLACES_TABLE"


@dataclass(frozen=True)
class StagingArea:
    """A staging folder with one subfolder per write. Finished writes remove theirs; interrupted writes do not."""

    spark: SparkSession
    path: str

    @classmethod
    def beside(cls, spark: SparkSession, table_path: str) -> "StagingArea":
        """Return the staging area for ``table_path``, located outside the table so readers do not see it."""
        parent, separator, name = table_path.rstrip("/").rpartition("/")
        return cls(spark, f"{parent}{separator}_staging/{name}")

    def begin(self) -> folders.ManagedFolder:
        """Return a new staging folder for a single write."""
        return folders.ManagedFolder(self.spark, self.path, "write")

    def commit(self, folder: str, scope: OverwriteScope) -> None:
        """Record that the write in ``folder`` is fully staged and must now be published."""
        folders.touch(self.spark, folders.join(folder, scope.value))

    def settle(self, folder: str) -> None:
        """Mark an interrupted write as resolved. Its files are left for manual cleanup."""
        folders.touch(self.spark, folders.join(folder, _STAGED_MARKER))

    def unfinished(self) -> dict[str, OverwriteScope]:
        """Return the folder and overwrite scope of each write that is committed but not known to be published."""
        write_folders = (
            folders.join(self.path, name)
            for name in folders.list_child_names(self.spark, self.path)
        )
        markers = {
            folder: folders.list_child_names(self.spark, folder)
            for folder in write_folders
        }
        return {
            folder: scope
            for folder, names in markers.items()
            for scope in OverwriteScope
            if scope.value in names and _STAGED_MARKER not in names
        }


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative path (``file``) and ``size_bytes`` of each data file in a folder, without reading it."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders.escape_glob(folder))
    )
    relative_path = folders.to_relative_path(spark, folder, "_metadata.file_path")
    return listing.select(
        relative_path.alias("file"), col("length").alias("size_bytes")
    )


def filter_by_files(
    df: DataFrame, files: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``files`` and return the matching rows of ``df`` along with the materialized copy.

    The join key is the first column of ``files``, a file-level attribute. Only its 16-bit hashes are collected;
    they let Spark prune nearly all other files, and a semi join removes the false positives. The join avoids a
    shuffle by broadcasting the paths, which Spark already holds in memory as part of the file listing.
    """
    join_key = files.columns[0]
    bucket_expr = f"pmod(xxhash64({join_key}), {_NUM_HASH_BUCKETS})"
    materialized, metrics = write_and_measure(
        files, output_folder, lots=collect_set(expr(bucket_expr))
    )
    candidates = df.filter(
        f"{bucket_expr} IN ({', '.join(map(str, metrics['lots']))})"
        if metrics["lots"]
        else "false"
    )
    return semi_join(candidates, broadcast(materialized), [join_key]), materialized


def pair_files(staged: DataFrame, outdated: DataFrame) -> DataFrame:
    """Pair staged and outdated ``file`` paths one-to-one within each ``home``, as ``source`` and ``target``.

    If one side has more files than the other, the extra files are paired with null.
    """
    all_files = staged.select("home", col("file").alias("source")).unionByName(
        outdated.select("home", col("file").alias("target")), allowMissingColumns=True
    )
    row_number = F.row_number().over(
        Window.partitionBy("home", col("source").isNull()).orderBy("source", "target")
    )
    return (
        all_files.withColumn("place", row_number)
        .groupBy("home", "place")
        .agg(F.max("source").alias("source"), F.max("target").alias("target"))
    )
