"""Serialize source values to strict JSON without losing precision.

Expressions are built as SQL strings because models have hundreds of features.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat, concat_ws, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from coppice.functions.columns import quote_identifier, sql_text


def _json_safe_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case FloatType() | DoubleType():
            return f"IF(abs({expr}) < double('inf'), double({expr}), NULL)"
        case DecimalType() | DateType():
            return f"try_cast({expr} AS string)"
        case TimestampNTZType() | TimestampType():
            # Unlike formatting, casting involves no time zone rules, but it drops trailing zeros from fractional seconds.
            iso_expr = f"replace(string({expr}), ' ', 'T')"
            return f"IF(contains({iso_expr}, '.'), rpad({iso_expr}, instr({iso_expr}, '.') + 6, '0'), {iso_expr})"
        case ArrayType():
            return f"transform({expr}, item -> {_json_safe_sql('item', data_type.elementType)})"
        case MapType():
            return f"transform_values({expr}, (name, item) -> {_json_safe_sql('item', data_type.valueType)})"
        case StructType():
            field_exprs = (
                f"{_json_safe_sql(f'{expr}.{quote_identifier(field.name)}', field.dataType)} AS {quote_identifier(field.name)}"
                for field in data_type
            )
            return f"IF({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    return expr


def to_json_safe(field: StructField) -> Column:
    """Recursively convert decimals, dates and timestamps to strings, and NaN and infinities to null."""
    return F.expr(_json_safe_sql(quote_identifier(field.name), field.dataType))


def _entries_json(fields: Iterable[StructField]) -> Column:
    entries = (
        f"struct({sql_text(field.name)} AS feature_name, {_json_safe_sql(quote_identifier(field.name), field.dataType)} AS value)"
        for field in fields
    )
    return to_json(
        F.expr(f"array({', '.join(entries)})"), {"ignoreNullFields": "false"}
    )


def echo_json(fields: Iterable[StructField]) -> Column:
    """Serialize columns to a JSON array of ``{feature_name, value}`` objects, including null values."""
    # Spark arrays have a single element type, so serialize adjacent columns of the same type together, then concatenate.
    json_arrays = [
        _entries_json(group)
        for _, group in groupby(fields, key=lambda field: field.dataType)
    ]
    if len(json_arrays) == 1:
        return json_arrays[0]
    return concat(
        lit("["),
        concat_ws(",", *(btrim(array, lit("[]")) for array in json_arrays)),
        lit("]"),
    )
