"""Type coercion for worksheet rows that arrive as two string arrays, ``header`` and ``cells``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators import conform


def _get_cell(column_name: Column | str) -> Column:
    return try_element_at(
        "cells", conform.find_header_position(col("header"), column_name)
    )


def _with_clean_header(df: DataFrame) -> DataFrame:
    return df.withColumn("header", conform.strip_header_names(col("header")))


def cast_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each schema column, cast from the first cell with a matching header, or null if there is none."""
    extracted_df = _with_clean_header(df).withColumns(
        {name: _get_cell(name) for name in schema.names}
    )
    return conform.coerce_string_columns(extracted_df, schema)


def extract_time_cells(df: DataFrame) -> DataFrame:
    """Explode to one row per time-like ``column_name``, with its normalized cell value as ``time_text``."""
    column_name = col("column_name")
    time_cells = (
        _with_clean_header(df)
        .withColumn(
            "column_name",
            explode(array_distinct(F.filter("header", conform.is_time_name))),
        )
        .withColumn("time_text", _get_cell(column_name))
        .drop("header", "cells")
    )
    return conform.normalize_times(
        time_cells, "time_text", conform.is_date_column_name(column_name)
    )


def measure_coercion_loss(df: DataFrame, schema: StructType) -> DataFrame:
    """Count blank cells, failed casts and successful casts per sheet and schema column.

    Cells are first counted per distinct value that failed to cast, which needs no sort. The earliest
    such value is then picked from that small aggregate.
    """
    cast_results = [
        struct(lit(name).alias("column_name"), col(name).isNotNull().alias("kept"))
        for name in schema.names
    ]
    cast_ok = col("kept")
    text = col("text")
    cast_failed = col("lost_text").isNotNull()

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        cast_cells(df, schema)
        .select("sheet_id", "row_id", "header", "cells", inline(array(*cast_results)))
        .filter(cast_ok | array_contains("header", col("column_name")))
        .withColumn("text", when(~cast_ok, _get_cell(col("column_name"))))
        .groupBy(
            "sheet_id",
            "column_name",
            "kept",
            when(trim(text) != "", text).alias("lost_text"),
        )
        .agg(count("*").alias("count"), F.min("row_id").alias("first_row"))
        .groupBy("sheet_id", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_cells_where(~cast_ok & ~cast_failed).alias("blank_cells"),
            count_cells_where(cast_failed).alias("lost_cells"),
            count_cells_where(cast_ok).alias("kept_cells"),
            min_by("lost_text", when(cast_failed, col("first_row"))).alias(
                "first_lost_text"
            ),
        )
    )
