"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Combine tables with ``union_by_name``, tagging each row with a leading ``table_name`` column."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter(lit(False))
