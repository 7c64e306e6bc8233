"""Bounded, deterministic sampling for training small models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from tillhouse.llm.steps import materialize_step


def bottom_k_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest ``_lot`` (a 64-bit hash), in ascending order.

    A threshold prefilters to about twice that many rows, so the sort does not grow with the number of tasks.
    """
    hash_count = max(df.agg(approx_count_distinct("_lot")).first()[0], 1)
    threshold = (2**64 - 1) * min(2 * max_rows + 64, hash_count) // hash_count - 2**63
    return (
        df.filter(col("_lot") <= threshold).distinct().orderBy("_lot").limit(max_rows)
    )


def sample_texts(df: DataFrame, max_rows: int, max_bytes: int, seed: int) -> pa.Table:
    """Sample distinct rows with their full ``text``, in an order determined only by the seed and row values.

    Rows are sampled until either limit is reached; a text that exceeds the remaining budget is skipped.
    Only hashes and sizes are sorted, so at most ``max_bytes`` of text is collected to the driver.
    """
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), *df.columns))
    candidates = bottom_k_by_hash(
        materialize_step(hashed_df.select("_lot", octet_length("text").alias("size"))),
        max_rows,
    ).collect()
    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in candidates:
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    selected_df = df.sparkSession.createDataFrame(
        pa.table({"_lot": np.array(selected_hashes, np.int64)})
    )
    sample = (
        hashed_df.join(broadcast(selected_df), "_lot", "left_semi").distinct().toArrow()
    )
    return sample.sort_by("_lot").drop_columns("_lot")
