"""Typed filters, limits and projections, validated against the schema before any row is read."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnan,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

from coppice.errors import require
from coppice.functions.columns import all_of, named, quote_identifier
from coppice.operators.ordered import (
    CumulativeAggregate,
    assign_range_slices,
    with_cumulative_aggregates,
)
from coppice.operators.skew import estimate_size_bytes, repeat_rows

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Spark merges the top rows of all partitions in one task, which suits only small limits on inputs of moderate size.
TOP_ROWS_LIMIT = 10_000
TOP_ROWS_INPUT_BYTES = 16 << 30

FilterValue = str | int | float


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise if any of ``columns`` is missing from ``df``. Names must match exactly."""
    require(
        set(columns) <= set(df.columns),
        "a declared column is missing from the source",
        "INPUT_COLUMN_MISSING",
    )


def to_literal(value: FilterValue) -> Column:
    """Convert a filter value to a literal column. Integers outside the 64-bit range become decimals."""
    return lit(
        Decimal(value)
        if isinstance(value, int) and not -(2**63) <= value < 2**63
        else value
    )


@dataclass(frozen=True)
class Filter:
    """A single-column predicate: a comparison with one value, ``IN`` with several, or ``IS NOT NULL`` with none."""

    column: str
    operator: str
    values: tuple[FilterValue, ...] = ()

    def check(self, data_type: DataType) -> None:
        """Reject string values for a numeric column and vice versa, which Spark would silently cast."""
        is_numeric = isinstance(data_type, NumericType | BooleanType)
        require(
            all(isinstance(value, str) != is_numeric for value in self.values),
            "query.params: a value's type doesn't match its column",
        )

    def condition(
        self, data_type: DataType, values: Sequence[Column] | None = None
    ) -> Column:
        """Build the predicate from the filter's values, or from ``values`` if given. Null and NaN never match."""
        column = named(self.column)
        if isinstance(data_type, BooleanType):
            column = column.cast("int")
        values = (
            [to_literal(value) for value in self.values] if values is None else values
        )
        if self.operator == "IS NOT NULL":
            predicate = column.isNotNull()
        elif self.operator == "IN":
            predicate = column.isin(*values)
        else:
            require(self.operator in COMPARISONS, "query.sql: unsupported comparison")
            predicate = COMPARISONS[self.operator](column, *values)
        return (
            predicate & ~isnan(column)
            if isinstance(data_type, FloatType | DoubleType)
            else predicate
        )


def validate_filters(df: DataFrame, filters: Sequence[Filter]) -> None:
    """Raise if a filter references a missing column or has a value that doesn't match the column's type."""
    require_columns(df, (spec.column for spec in filters))
    for spec in filters:
        spec.check(df.schema[spec.column].dataType)


def apply_filters(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Keep the rows that pass all filters."""
    validate_filters(df, filters)
    return df.filter(
        all_of(spec.condition(df.schema[spec.column].dataType) for spec in filters)
    )


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns. ``column_mapping`` maps each output name to its source column."""
    require_columns(df, column_mapping.values())
    return df.selectExpr(
        *(
            f"{quote_identifier(source)} AS {quote_identifier(alias)}"
            for alias, source in column_mapping.items()
        )
    )


def _count_duplicates(df: DataFrame, dedup_key: str) -> DataFrame:
    counts_df = df.groupBy(dedup_key).agg(
        first(struct("*")).alias("_row"), count("*").alias("_copies")
    )
    return counts_df.select("_row.*", "_copies")


def with_row_keys(df: DataFrame, dedup_key: str, key: str) -> DataFrame:
    """Add a deterministic surrogate ``key``, distinct even for duplicates. Only duplicates may share a ``dedup_key``."""
    numbered_df = repeat_rows(
        _count_duplicates(df, dedup_key), "_copies", "_copy", key=dedup_key
    )
    return numbered_df.withColumn(key, xxhash64(dedup_key, "_copy")).drop("_copy")


def take_ordered(df: DataFrame, limit: int, order_by: str) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``. Only duplicate rows may tie, and each counts towards the limit."""
    require(limit >= 1, "limit: must be at least 1")
    if limit <= TOP_ROWS_LIMIT and estimate_size_bytes(df) <= TOP_ROWS_INPUT_BYTES:
        return df.orderBy(order_by).limit(limit)
    preceding_count = CumulativeAggregate("sum", col("_copies"), include_current=False)
    counts_df = with_cumulative_aggregates(
        assign_range_slices(_count_duplicates(df, order_by), [order_by]),
        [],
        [order_by],
        {"_before": preceding_count},
    )
    capped_df = counts_df.withColumn(
        "_copies", least("_copies", limit - coalesce("_before", lit(0)))
    )
    return repeat_rows(capped_df, "_copies", "_copy", key=order_by).select(
        *map(named, df.columns)
    )
