"""Distributed file listing, reading, writing and moving in Spark tasks.

Spark's built-in file index skips empty files and names starting with ``_`` or ``.``, which must
also be archived, and it holds the entire listing in a single process. This module represents the
listing as a DataFrame instead. Every ``file_path`` is relative to the ``root`` directory.
"""

import hashlib
import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_by_name
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import (
    checkpoint_dataframe,
    create_scratch_folder,
    write_and_measure,
)
from tillhouse.runtime.session import default_settings
from tillhouse.runtime.tasks import register_module_by_value, ensure_parallelism

register_module_by_value(__name__)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BATCH_ROWS = 4096
_BATCH_BYTES = 2**20
_INPUT_BATCH_BYTES = 2**20
_LOOKAHEAD_BYTES = 2**16
# On local file systems, Hadoop stores one CRC-32 per chunk of this size in a sidecar file.
_CHECKED_BYTES = 512

_FileOperation = Callable[[FileSystem, dict], Iterable[dict]]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows individually, so only one file's content is copied into Python at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _for_each(
    rows: DataFrame, root: str, action: _FileOperation, ddl: str
) -> DataFrame:
    """Apply ``action`` to every row, using a file system rooted at ``root``."""
    scheme, authority, path = folders.qualify_path(rows.sparkSession, root)
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path or '/')}"
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_fs, base_path = FileSystem.from_uri(uri)
        store = SubTreeFileSystem(base_path, base_fs)
        results, buffered_bytes = [], 0
        for row in iter_rows(batches):
            for result in action(store, row):
                results.append(result)
                buffered_bytes += len(result.get("file_bytes", b""))
                if len(results) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _validate_path_in_root(path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path} points outside the landing folder")
    return path


def _create_parent_dir(store: FileSystem, path: str) -> None:
    if parent := posixpath.dirname(_validate_path_in_root(path)):
        store.create_dir(parent)


def _list_directory(store: FileSystem, row: dict) -> Iterator[dict]:
    for file_info in store.get_file_info(
        FileSelector(row["file_path"], allow_not_found=True)
    ):
        yield {
            "file_path": file_info.path,
            "modified_at": file_info.mtime,
            "size_bytes": file_info.size,
            "is_folder": file_info.type == FileType.Directory,
        }


def _read_file(store: FileSystem, row: dict) -> Iterator[dict]:
    with store.open_input_file(_validate_path_in_root(row["file_path"])) as source:
        yield {**row, "file_bytes": source.read()}


def _find_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < source.size():
        lookahead = source.read_at(_LOOKAHEAD_BYTES, offset - 1)
        if b"\n" in lookahead:
            return offset + lookahead.index(b"\n")
        offset += len(lookahead)
    return min(offset, source.size())


def _read_lines(store: FileSystem, row: dict, block_bytes: int) -> Iterator[dict]:
    with store.open_input_file(_validate_path_in_root(row["file_path"])) as source:
        start, stop = (
            _find_line_start(source, block * block_bytes)
            for block in (row["block"], row["block"] + 1)
        )
        yield {**row, "file_bytes": source.read_at(stop - start, start)}


def _write(store: FileSystem, row: dict) -> list[dict]:
    _create_parent_dir(store, row["file_path"])
    if not row["file_path"].endswith("/"):
        with store.open_output_stream(row["file_path"], compression=None) as target:
            target.write(row["file_bytes"])
    return []


def _stat_file(store: FileSystem, row: dict, path_column: str) -> Iterator[dict]:
    file_info = store.get_file_info(_validate_path_in_root(row[path_column]))
    yield {
        **row,
        "size_bytes": 0 if file_info.type == FileType.Directory else file_info.size,
    }


def _hash_file(store: FileSystem, path: str) -> bytes:
    with store.open_input_file(path) as stream:
        return hashlib.file_digest(stream, "sha256").digest()


def _move_file(store: FileSystem, row: dict) -> Iterator[dict]:
    error = None
    try:
        source, target = store.get_file_info(
            [_validate_path_in_root(row["file_path"]), row["target_path"]]
        )
        # On a task retry, a file may already be moved, or copied but not yet deleted from the source.
        if source.is_file or not target.is_file:
            if target.is_file and _hash_file(store, target.path) != _hash_file(
                store, source.path
            ):
                raise FileExistsError(f"{target.path} already holds another file")
            _create_parent_dir(store, row["target_path"])
            store.move(row["file_path"], row["target_path"])
    except (OSError, ValueError) as exc:
        error = str(exc)
    yield {**row, "error": error}


def _get_checksum_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".{posixpath.basename(path)}.crc")


def _replace_file(store: FileSystem, row: dict, blank: bytes) -> list[dict]:
    source, target = row["source"], row["target"]
    if source is None:
        if store.get_file_info(_get_checksum_path(target)).is_file:
            chunk_crcs = (
                zlib.crc32(bytes(chunk)).to_bytes(4)
                for chunk in batched(blank, _CHECKED_BYTES)
            )
            checksum = b"crc\0" + _CHECKED_BYTES.to_bytes(4) + b"".join(chunk_crcs)
            _write(
                store, {"file_path": _get_checksum_path(target), "file_bytes": checksum}
            )
        return _write(store, {"file_path": target, "file_bytes": blank})
    _create_parent_dir(store, target)
    # On a retry, some files may already have been moved.
    for old_path, new_path in (
        (_get_checksum_path(source), _get_checksum_path(target)),
        (source, target),
    ):
        if store.get_file_info(old_path).is_file:
            store.move(old_path, new_path)
    return []


def _repartition_by_path(rows: DataFrame, path_column: str = "file_path") -> DataFrame:
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, path_column
    )


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return a snapshot of ``file_path``, ``modified_at`` and ``size_bytes`` for all files under a prefix.

    The tree is traversed breadth-first, with each level's directories distributed across tasks.
    """
    snapshot_dir = create_scratch_folder(spark, "listing")
    ddl = (
        "file_path string, modified_at timestamp, size_bytes bigint, is_folder boolean"
    )
    pending_dirs_df = spark.range(1, numPartitions=1).select(
        lit(prefix.strip("/")).alias("file_path")
    )
    level_dfs = []
    while True:
        entries_df, metrics = write_and_measure(
            _for_each(pending_dirs_df, root, _list_directory, ddl),
            folders.join(snapshot_dir, str(len(level_dfs))),
            folders=count_if("is_folder"),
        )
        level_dfs.append(entries_df.where(~col("is_folder")).drop("is_folder"))
        if not metrics["folders"]:
            return union_by_name(level_dfs)
        tasks = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        pending_dirs_df = (
            entries_df.where("is_folder")
            .select("file_path")
            .repartition(tasks, "file_path")
        )


def read_files(listing: DataFrame, root: str, tasks: int) -> DataFrame:
    """Read the listed files as ``file_path``, ``modified_at`` and ``file_bytes``, shuffling only metadata."""
    paths_df = listing.select("file_path", "modified_at").repartition(
        tasks, "file_path"
    )
    return _for_each(
        paths_df,
        root,
        _read_file,
        "file_path string, modified_at timestamp, file_bytes binary",
    )


def read_line_blocks(
    blocks: DataFrame, root: str, block_bytes: int, tasks: int
) -> DataFrame:
    """Add ``file_bytes`` with the complete lines that start in each numbered ``block`` of a ``file_path``."""
    read_block = partial(_read_lines, block_bytes=block_bytes)
    repartitioned_df = blocks.repartition(tasks, "file_path", "block")
    return _for_each(
        repartitioned_df,
        root,
        read_block,
        f"{blocks.schema.toDDL()}, file_bytes binary",
    )


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``file_path`` and return the file listing.

    The listing preserves each row's ``modified_at``, which most storage systems cannot set on a file.
    """
    contents_df = ensure_parallelism(files_df.select("file_path", "file_bytes"))
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_INPUT_BATCH_BYTES)}
    with default_settings(files_df.sparkSession, arrow_conf):
        _for_each(contents_df, root, _write, "file_path string").write.format(
            "noop"
        ).mode("append").save()
    size = length("file_bytes").cast("bigint")
    return files_df.select("file_path", "modified_at", size.alias("size_bytes"))


def with_file_sizes(
    paths_df: DataFrame, root: str, path_column: str = "file_path"
) -> DataFrame:
    """Add the current ``size_bytes`` of each path, or null if the path does not exist."""
    stat_file = partial(_stat_file, path_column=path_column)
    ddl = f"{paths_df.schema.toDDL()}, size_bytes bigint"
    return _for_each(_repartition_by_path(paths_df, path_column), root, stat_file, ddl)


def move_files(moves_df: DataFrame, root: str) -> DataFrame:
    """Eagerly move each ``file_path`` to its ``target_path`` and return both with any ``error``.

    Moves are idempotent, and a failed move does not block the others.
    """
    paths_df = _repartition_by_path(moves_df.select("file_path", "target_path"))
    ddl = "file_path string, target_path string, error string"
    return checkpoint_dataframe(_for_each(paths_df, root, _move_file, ddl))


def replace_files(
    moves_df: DataFrame, staging_dir: str, target_dir: str, blank: bytes
) -> None:
    """Replace each ``target`` under ``target_dir`` with its ``source`` under ``staging_dir``.

    Both directories must be on the same file system. A target with a null source is overwritten
    with ``blank``. This operation is idempotent.
    """
    (scheme, authority, staging_path), (_, _, target_path) = (
        folders.qualify_path(moves_df.sparkSession, path)
        for path in (staging_dir, target_dir)
    )
    root = posixpath.commonpath([staging_path, target_path])
    relative_paths_df = moves_df.select(
        concat(lit(f"{posixpath.relpath(staging_path, root)}/"), "source").alias(
            "source"
        ),
        concat(lit(f"{posixpath.relpath(target_path, root)}/"), "target").alias(
            "target"
        ),
    )
    result_df = _for_each(
        relative_paths_df,
        f"{scheme}://{authority}{root}",
        partial(_replace_file, blank=blank),
        "target string",
    )
    result_df.write.format("noop").mode("append").save()
