"""Column expression helpers for DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``, whatever that column's case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it for each array element."""
    return transform(array(value), func)[0]


def array_prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Uses a Hillis-Steele scan, which doubles the stride on each pass and so needs only about ``log2(size)`` passes.
    Appending one element at a time would copy the array on every step.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda total, index: total + coalesce(get(acc, index - stride), lit(0))
        )

    def scan(array_col: Column) -> Column:
        last_level = log2(greatest(array_size(array_col), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), array_col, scan_step)

    return bind_once(values.cast("array<int>"), scan)
