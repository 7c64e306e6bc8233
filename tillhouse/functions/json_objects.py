"""Strict parsing of strings that hold a single JSON object.

By default, ``from_json`` partially parses truncated lines, ignores trailing content and coerces
numbers to strings to fit the schema. Quarantined records must be parsed without that leniency.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line"


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of variants, or return null unless the text is exactly one JSON object.

    The text is parsed as the first element of an array whose second element is a sentinel. The
    parser only reaches the sentinel if the object is complete and has no trailing content.
    """
    fields_ddl = "".join(f"`{name}`: variant, " for name in fields)
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped,
        f"array<struct<{fields_ddl}{_END_SENTINEL}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    sentinel_flags = transform(
        parsed, lambda element: element[_END_SENTINEL].isNotNull()
    )
    return when(sentinel_flags == array(lit(False), lit(True)), get(parsed, 0))


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a ``parse_object`` field to a string or numeric type, returning null on a JSON type mismatch."""
    variant_type = schema_of_variant(field)
    if isinstance(data_type, StringType):
        is_compatible = variant_type == "STRING"
    elif isinstance(data_type, IntegralType):
        is_compatible = variant_type == "BIGINT"
    else:
        is_compatible = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
            "DECIMAL"
        )
    return when(is_compatible, field.try_cast(data_type))
