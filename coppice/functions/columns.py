"""Common column expressions shared across operators."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    max_by,
    try_element_at,
    when,
)

from coppice.errors import require


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    require(
        "${" not in name,
        "a column name contains '${', which Spark would replace by a setting's value",
    )
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return col(quote_identifier(name))


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build an equi-join condition that treats null keys as equal."""
    return all_of(
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in join_keys
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def sql_text(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call instead of several per element."""
    return expr(f"CAST(array({', '.join(map(sql_text, strings))}) AS array<string>)")


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small literal map, returning null if the key is missing."""
    keys, values = (
        (
            string_array_literal(items)
            if all(isinstance(item, str) for item in items)
            else lit(list(items))
        )
        for items in (mapping.keys(), mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), value)


def has_unique_elements(array_col: Column) -> Column:
    """Check that an array contains no duplicates."""
    return array_size(array_distinct(array_col)) == array_size(array_col)


def true_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return a sorted array of the flag names whose condition is true."""
    return array_compact(array(*(when(flags[name], name) for name in sorted(flags))))


def last_non_null(value: Column, order_by: Column) -> Column:
    """Aggregate to the last non-null ``value``, ordered by ``order_by``."""
    return max_by(value, when(value.isNotNull(), order_by))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def entity_key_string(entity_key: Column) -> Column:
    """Cast an entity key to the string form stored in result tables, with null as an empty string."""
    return coalesce(entity_key.cast("string"), lit(""))


def feature_vector(column_names: Sequence[str], element_type: str = "float") -> Column:
    """Assemble the given columns into a single array, preserving their order."""
    return expr(
        "array("
        + ", ".join(
            f"CAST({quote_identifier(name)} AS {element_type})" for name in column_names
        )
        + ")"
    )
