"""Register table folders in the Spark catalog so they can be queried with SQL."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import folders
from tillhouse.sinks.tables import ParquetTable


def sql_name(*parts: str) -> str:
    """Return a qualified SQL identifier with each part quoted in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location(spark: SparkSession, folder: str) -> str:
    """Build a fully qualified LOCATION clause, as the catalog resolves relative paths against its own directory."""
    scheme, authority, path = folders.qualify_path(spark, folder)
    return "LOCATION " + _quote_sql_string(f"{scheme}://{authority}{path}")


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} {_location(spark, folder)}"
    )


def is_registered(spark: SparkSession, database: str, name: str) -> bool:
    """Return whether the table exists in the catalog."""
    return spark.catalog.tableExists(sql_name(database, name))


def is_lasting(spark: SparkSession) -> bool:
    """Return whether the session's catalog is persistent. Spark's default in-memory catalog is not."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def unregister(spark: SparkSession, database: str, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data in place."""
    if is_registered(spark, database, name):
        _get_external_entry(spark, sql_name(database, name))
        spark.sql(f"DROP TABLE {sql_name(database, name)}")


def _get_external_entry(spark: SparkSession, full_name: str) -> dict:
    entry = json.loads(spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").first()[0])
    if entry["type"] != "EXTERNAL":
        raise ValueError(
            f"{full_name} is not an external table; dropping it would drop data"
        )
    return entry


def registered(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(sql_name(database, name))


def register(table: ParquetTable, database: str, name: str) -> None:
    """Register the table's folder as ``database.name``, replacing any existing entry but not its data.

    An entry that already matches the table is only refreshed, so in the common case the table stays
    available to concurrent readers.
    """
    spark = table.spark
    full_name = sql_name(database, name)
    if is_registered(spark, database, name):
        if _entry_matches_table(
            _get_external_entry(spark, full_name), spark.table(full_name), table
        ):
            refresh(table, database, name)
            return
        spark.sql(f"DROP TABLE {full_name}")
    partition_columns = ", ".join(map(sql_name, table.folder_columns))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    location = _location(spark, table.path)
    spark.sql(
        f"CREATE TABLE {full_name} ({table.stored_schema.toDDL()}) USING parquet {partition_clause} {location}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(full_name)


def _entry_matches_table(entry: dict, rows: DataFrame, table: ParquetTable) -> bool:
    return (
        entry.get("provider") == "parquet"
        and folders.qualify_path(table.spark, entry["location"])
        == folders.qualify_path(table.spark, table.path)
        and tuple(entry.get("partition_columns", ())) == table.folder_columns
        and dict(rows.dtypes)
        == {field.name: field.dataType.simpleString() for field in table.stored_schema}
    )


def refresh(table: ParquetTable, database: str, name: str) -> None:
    """Sync the catalog entry with the partitions and files in the table's folder."""
    if table.partition_by:
        table.spark.sql(f"REPAIR TABLE {sql_name(database, name)} SYNC PARTITIONS")
    else:
        table.spark.catalog.refreshTable(sql_name(database, name))
