"""File and folder helpers that use the Hadoop FileSystem API to support any path Spark can read."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode
from pyspark.sql.types import StructType


def join(folder: str, *parts: str) -> str:
    """Join path segments to a folder with single slashes, skipping empty segments."""
    return "/".join(
        [folder.rstrip("/"), *(part.strip("/") for part in parts if part.strip("/"))]
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet data with an explicit schema and without glob expansion."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small metadata file, skipping the write if the content is unchanged."""
    if read_text(spark, path) != text:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(bytearray(text.encode()))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to a path that does not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a metadata folder's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve a path against the default file system into scheme, authority and absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/")


def to_relative_path(spark: SparkSession, folder: str, address: str) -> Column:
    """Convert a column of URIs in ``_metadata.file_path`` format to paths relative to ``folder``."""
    encoded_path = regexp_replace(address, r"\A[^:/]+:(//[^/]*)?", "")
    full_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(full_path, lit(len(qualify_path(spark, folder)[2]) + 2))


class ManagedFolder:
    """A new, uniquely named folder. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid4().hex}")
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self, first: str | None = None) -> None:
        """Delete the folder, starting with the optional marker ``first`` so it cannot outlive the data."""
        if first:
            self._system.delete(self._location.suffix(f"/{first}"), False)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit, since lazy DataFrames may read it until then."""
        self._system.deleteOnExit(self._location)
