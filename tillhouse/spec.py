"""Curated table specifications that drive readers, validation rules, merges and reports."""

import dataclasses
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.text import empty_to_null
from tillhouse.operators import conform
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.rules import Rules, passes_rules

INGESTED_AT = "ingestion_timestamp"

_SOURCE_TYPES = (IntegralType, DoubleType, StringType)


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from one source column before validation rules are applied."""

    name: str
    data_type: DataType
    source: str
    compute: Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's source schema, validation rules and storage layout.

    Source columns are integers, doubles or strings; any other type is ``derived`` from one of them.
    ``rules`` is a callable because Column expressions require an active SparkSession. Foreign keys
    are checked in declaration order. ``time_formats`` lists additional formats for sources that do
    not use the default date and time format; see ``times.parse_with_formats``.
    """

    name: str
    source_schema: StructType
    required: tuple[str, ...]
    keys: tuple[str, ...]
    partition_by: tuple[str, ...]
    rules: Callable[[], Rules]
    reject_reason: str
    file_suffix: str
    derived: tuple[DerivedColumn, ...] = ()
    foreign_keys: Mapping[ForeignKey, "TableSpec"] = dataclasses.field(
        default_factory=dict
    )
    time_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unsupported_columns := [
            field.name
            for field in self.source_schema
            if not isinstance(field.dataType, _SOURCE_TYPES)
        ]:
            raise ValueError(
                f"Source columns of {self.name} have no reader: {', '.join(unsupported_columns)}"
            )
        input_columns = {d.source for d in self.derived} | {
            key.column for key in self.foreign_keys
        }
        partition_columns = set(self.partition_by) - {d.name for d in self.derived}
        if undeclared_columns := {
            *self.required,
            *self.keys,
            *input_columns,
            *partition_columns,
        } - set(self.source_columns):
            raise ValueError(
                f"{self.name} names columns that it does not declare: {', '.join(sorted(undeclared_columns))}"
            )

    @property
    def source_columns(self) -> list[str]:
        """The source column names, in schema order."""
        return self.source_schema.fieldNames()

    @property
    def row_schema(self) -> StructType:
        """The row schema: key columns, remaining source columns, then derived columns."""
        key_fields = [self.source_schema[name] for name in self.keys]
        non_key_fields = [
            field for field in self.source_schema if field.name not in self.keys
        ]
        source_fields = [
            StructField(field.name, field.dataType)
            for field in key_fields + non_key_fields
        ]
        return StructType(
            source_fields + [StructField(d.name, d.data_type) for d in self.derived]
        )

    @property
    def table_schema(self) -> StructType:
        """The stored schema: ``row_schema`` plus the timestamp of each row's last write."""
        return self.row_schema.add(INGESTED_AT, TimestampType())

    def prepare(self, df: DataFrame) -> DataFrame:
        """Normalize typed rows for validation, raising if required columns are missing.

        Missing optional columns and NaN values become null. So do empty partition values, which
        partition directories cannot distinguish from null. Other columns pass through.
        """
        df = conform.strip_column_names(df)
        conform.require_columns(df, self.name, self.required)
        normalized_columns = {}
        for field in self.source_schema:
            if field.name not in df.columns:
                normalized_columns[field.name] = lit(None).cast(field.dataType)
            elif field.name in self.partition_by and isinstance(
                field.dataType, StringType
            ):
                normalized_columns[field.name] = empty_to_null(col(field.name))
        df = conform.nans_to_nulls(df.withColumns(normalized_columns))
        df = conform.parse_time_formats(df, self.source_schema, self.time_formats)
        return df.withColumns({d.name: d.compute(col(d.source)) for d in self.derived})

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the prepared rows that pass all validation rules. Foreign keys are not checked."""
        return self.prepare(df).filter(passes_rules(self.rules()))


def group_by_dependency_level(specs: Iterable[TableSpec]) -> Iterator[list[TableSpec]]:
    """Yield groups of tables that can be written in parallel, in topological order (parents first)."""
    pending = list(specs)
    while pending:
        ready = [
            spec
            for spec in pending
            if not any(parent in pending for parent in spec.foreign_keys.values())
        ]
        pending = [spec for spec in pending if spec not in ready]
        yield ready


def with_time_formats(
    specs: Sequence[TableSpec], formats_by_table: Mapping[str, Sequence[str]]
) -> tuple[TableSpec, ...]:
    """Return copies of ``specs`` with ``time_formats`` overridden by table name.

    Parent tables must come first so that foreign keys can be remapped to the updated specs.
    """
    if unknown_tables := set(formats_by_table) - {spec.name for spec in specs}:
        raise ValueError(
            f"Time formats for unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    updated_specs = {}
    for spec in specs:
        foreign_keys = {
            key: updated_specs.get(parent, parent)
            for key, parent in spec.foreign_keys.items()
        }
        time_formats = tuple(formats_by_table.get(spec.name, spec.time_formats))
        updated_specs[spec] = dataclasses.replace(
            spec, foreign_keys=foreign_keys, time_formats=time_formats
        )
    return tuple(updated_specs.values())
