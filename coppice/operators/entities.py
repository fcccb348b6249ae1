"""Deduplicate a table to one row per entity and encode its labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, when
from pyspark.sql.types import BooleanType, NumericType, StructField

from coppice.errors import require
from coppice.functions.columns import named, quote_identifier, translate

SOURCE_ROWS_COLUMN = "source_rows"
DUPLICATE_ENTITIES_WARNING = (
    "some entities have several rows; the first row of each was kept"
)


def deduplicate_entities(df: DataFrame, entity_col: str, order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per non-null entity, adding the entity's row count as ``source_rows``.

    Uses an aggregation rather than a window, so each partition shuffles only one row per entity.
    """
    value_cols_sql = ", ".join(
        quote_identifier(name) for name in df.columns if name != entity_col
    )
    first_row = expr(
        f"min_by(struct({value_cols_sql}), {quote_identifier(order_col)})"
    ).alias("_first")
    grouped = df.filter(named(entity_col).isNotNull()).groupBy(named(entity_col))
    return grouped.agg(first_row, count("*").alias(SOURCE_ROWS_COLUMN)).select(
        named(entity_col), "_first.*", SOURCE_ROWS_COLUMN
    )


def labels_in_code_order(mapping: Mapping[str, int]) -> tuple[str, ...]:
    """Return the labels sorted by class code. The mapping must use each code from 0 to k-1 exactly once."""
    codes = list(mapping.values())
    is_valid = all(type(code) is int for code in codes) and sorted(codes) == list(
        range(len(codes))
    )
    require(is_valid, "label_mapping: the codes must be the integers 0 to k-1")
    return tuple(sorted(mapping, key=mapping.get))


def label_code(field: StructField, labels: Sequence[str]) -> Column:
    """Map a label column to class codes, returning null for null or unknown labels.

    Strings must match one of ``labels`` exactly. Numbers are matched by value if all labels parse as numbers, and
    are otherwise treated as already encoded.
    """
    label = named(field.name)
    if not isinstance(field.dataType, NumericType | BooleanType):
        return translate(
            label.cast("string"), {text: code for code, text in enumerate(labels)}
        )
    try:
        values = [float(text) for text in labels]
    except ValueError:
        values = [float(code) for code in range(len(labels))]
    return translate(
        label.cast("double"), {value: code for code, value in enumerate(values)}
    )


def encode_labels(
    df: DataFrame, label_col: str, mapping: Mapping[str, int]
) -> DataFrame:
    """Replace ``label_col`` with class codes and add ``problem``: NULL_LABEL, UNKNOWN_LABEL, or null for valid rows."""
    code = label_code(df.schema[label_col], labels_in_code_order(mapping))
    error_reason = when(named(label_col).isNull(), "NULL_LABEL").when(
        code.isNull(), "UNKNOWN_LABEL"
    )
    return df.withColumns({label_col: code, "problem": error_reason})
