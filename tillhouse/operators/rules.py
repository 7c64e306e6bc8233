"""Named reject rules. A rule rejects a row only when it is true; false and null both pass."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, find_in_set, isnan, lit, when

from tillhouse.functions.text import concat_matching_names

Rules = Mapping[str, Column | str]
"""Rule names in reporting order, each mapped to a boolean column or SQL expression."""


def not_null(*columns: str) -> dict[str, Column]:
    """Build one not-null rule per column, named ``null_<column>``."""
    return {f"null_{name}": col(name).isNull() for name in columns}


def is_negative(column: str) -> Column:
    """Build a rule that rejects negative values; null and zero pass."""
    return col(column) < 0


def is_missing_or_negative(column: str) -> Column:
    """Build a rule that rejects null, NaN and negative values; zero passes."""
    return col(column).isNull() | isnan(column) | is_negative(column)


def _compile_rules(rules: Rules) -> dict[str, Column]:
    return {
        name: expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }


def passes_rules(rules: Rules) -> Column:
    """Return a non-null predicate that is true when all rules pass. Its null checks push down to the scan."""
    pass_conditions = [
        ~rule.eqNullSafe(True) for rule in _compile_rules(rules).values()
    ]
    return reduce(and_, pass_conditions, lit(True))


def tag_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the failed rules, or null for a valid row."""
    return df.withColumn("failed_rules", concat_matching_names(_compile_rules(rules)))


def split(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with their ``failed_rules``. Uses two filters and no shuffle."""
    is_valid = passes_rules(rules)
    return df.filter(is_valid), tag_failures(df.filter(~is_valid), rules)


def count_failures(df: DataFrame, rules: Rules, group_cols: Sequence[str]) -> DataFrame:
    """Count ``rows_seen``, ``rows_failed`` and ``failed_only`` per group and ``rule_name``.

    ``failed_only`` counts the rows that fail only this rule and would pass if it were removed.
    """
    combination_counts = (
        tag_failures(df, rules).groupBy(*group_cols, "failed_rules").count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        combination_counts.withColumn("rule_name", explode(lit(list(rules))))
        .groupBy(*group_cols, "rule_name")
        .agg(
            F.sum("count").alias("rows_seen"),
            count_rows_where(find_in_set("rule_name", "failed_rules") > 0).alias(
                "rows_failed"
            ),
            count_rows_where(col("rule_name") == col("failed_rules")).alias(
                "failed_only"
            ),
        )
    )
