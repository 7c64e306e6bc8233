"""Incremental daily revenue aggregation over a stream of order lines, including corrections."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    shiftright,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tillhouse.functions import exact_sums
from tillhouse.retail import ORDERS
from tillhouse.runtime.tasks import register_module_by_value
from tillhouse.sinks.tables import ParquetTable
from tillhouse.sources.dataset import FEED_ORDER_COLUMNS
from tillhouse.streaming.runner import BatchLog, build_foreach_batch_writer

register_module_by_value(__name__)

# Orders whose ids differ only in these low bits share a state row, so they are processed together.
_BLOCK_BITS = 10
# Represents a null day, since pandas integer columns cannot hold nulls.
_NULL_DAY_SENTINEL = -(2**31)
_LINE_COLUMN_TYPES = {
    "order_id": "bigint",
    "batch_no": "int",
    "line_id": "bigint",
    "day": "int",
    "total_amount": "double",
}
_BALANCE_SCHEMA = "order_date date, scale int, orders bigint, units decimal(38, 0)"
_REVENUE_SCHEMA = "order_date date, order_count bigint, revenue double"


def get_revenue_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of daily ``order_count`` and ``revenue`` written by ``maintain_daily_revenue``."""
    return ParquetTable(
        spark, f"{folder}/revenue", StructType.fromDDL(_REVENUE_SCHEMA), ("order_date",)
    )


def maintain_daily_revenue(lines_df: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the daily revenue table (see ``get_revenue_table``) from a stream of order lines.

    The state holds each order's latest line. A newer line is emitted with sign 1, and the line it
    replaces is retracted with sign -1. Each micro-batch applies only its own changes to the previous
    batch's balance. The balance uses exact arithmetic, so retractions leave no floating-point error.
    """
    spark = lines_df.sparkSession
    balance_log = BatchLog(
        spark, f"{folder}/balances", StructType.fromDDL(_BALANCE_SCHEMA)
    )

    def update_revenue(batch_df: DataFrame, batch_id: int) -> None:
        balance_df = balance_log.append(
            _apply_balance_changes(balance_log.of(batch_id - 1), batch_df), batch_id
        )
        get_revenue_table(spark, folder).create(_aggregate_daily_revenue(balance_df))

    orders_df = ORDERS.valid(lines_df).withColumn(
        "day", coalesce(unix_date("order_date"), lit(_NULL_DAY_SENTINEL))
    )
    orders_by_block = orders_df.select(
        shiftright("order_id", _BLOCK_BITS).alias("block"), *_LINE_COLUMN_TYPES
    ).groupBy("block")
    changes_df = orders_by_block.applyInPandasWithState(
        _emit_order_changes,
        outputStructType=", ".join(
            f"{name} {data_type}" for name, data_type in _LINE_COLUMN_TYPES.items()
        )
        + ", sign int",
        stateStructType=", ".join(
            f"{name} array<{data_type}>"
            for name, data_type in _LINE_COLUMN_TYPES.items()
        ),
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    order_date = date_from_unix_date(nullif("day", lit(_NULL_DAY_SENTINEL)))
    return build_foreach_batch_writer(
        changes_df.withColumn("order_date", order_date), update_revenue, folder
    )


def _emit_order_changes(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the latest line for each new or updated order in a block, and retract any line it replaces."""
    stored_pdfs = (
        [pd.DataFrame(dict(zip(_LINE_COLUMN_TYPES, state.get))).assign(sign=-1)]
        if state.exists
        else []
    )
    latest_pdfs = stored_pdfs
    for lines_pdf in arrivals:
        # The stable sort leaves a stored line after its resent duplicate, so keep="last" retains the stored one.
        combined_pdf = pd.concat(
            [lines_pdf[list(_LINE_COLUMN_TYPES)].assign(sign=1), *latest_pdfs]
        ).sort_values(list(FEED_ORDER_COLUMNS), kind="stable")
        latest_pdfs = [combined_pdf.drop_duplicates("order_id", keep="last")]
    state.update(tuple(latest_pdfs[0][name].tolist() for name in _LINE_COLUMN_TYPES))
    updates_pdf = latest_pdfs[0][latest_pdfs[0]["sign"] > 0]
    yield pd.concat(
        [
            updates_pdf,
            *(
                stored_pdf[stored_pdf["order_id"].isin(updates_pdf["order_id"])]
                for stored_pdf in stored_pdfs
            ),
        ]
    )


def _apply_balance_changes(balance_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    scale, units = exact_sums.split(col("total_amount"))
    deltas_df = changes_df.select(
        "order_date",
        scale.alias("scale"),
        col("sign").alias("orders"),
        (col("sign") * units).alias("units"),
    )
    return (
        deltas_df.unionByName(balance_df)
        .groupBy("order_date", "scale")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
        .where(col("orders") > 0)
    )


def _aggregate_daily_revenue(balance_df: DataFrame) -> DataFrame:
    amount = exact_sums.units_to_double(col("scale"), col("units"))
    return balance_df.groupBy("order_date").agg(
        F.sum("orders").alias("order_count"), F.sum(amount).alias("revenue")
    )
