"""Cumulative aggregates and exact-size splits over groups that are too large for one task.

A window that is unpartitioned, or partitioned by a hot key, sorts the whole group in one task. Here each group is split
into ordered ranges called slices. Windows run within a slice, and only one summary row per slice is combined across them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    col,
    collect_list,
    explode,
    get,
    last,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from coppice.functions.columns import holds, last_non_null
from coppice.operators.skew import salted_join, min_shuffle_partitions
from coppice.session import checkpoint

SLICE_COLUMN = "slice_no"
# Up to this many cut points are inlined as literals in the plan; beyond that they are joined to the rows.
MAX_LITERAL_CUTS = 64

BoundsFunction = Callable[[Column, Column], Sequence[Column]]


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add slice numbers that increase with ``order_by``. Range bounds are sampled, so the result is checkpointed."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def assign_hash_slices(df: DataFrame, hash_col: str) -> DataFrame:
    """Add slice numbers that increase with a uniform 64-bit hash. Its leading bits balance the slices without a scan."""
    num_bits = (8 * min_shuffle_partitions(df.sparkSession)).bit_length()
    return df.withColumn(SLICE_COLUMN, shiftright(hash_col, 64 - num_bits))


@dataclass(frozen=True)
class CumulativeAggregate:
    """A running sum, minimum or last non-null value within a group."""

    kind: Literal["sum", "min", "last"]
    value: Column
    include_current: bool = True

    def of_slice(self, value_col: str, sort_key: Column) -> Column:
        return (
            last_non_null(col(value_col), sort_key)
            if self.kind == "last"
            else call_function(self.kind, value_col)
        )

    def so_far(
        self, value_col: str, window: WindowSpec, include_current: bool
    ) -> Column:
        aggregate = (
            last(value_col, ignorenulls=True)
            if self.kind == "last"
            else call_function(self.kind, value_col)
        )
        return aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        )


def with_cumulative_aggregates(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, CumulativeAggregate],
) -> DataFrame:
    """Add or replace one column per entry of ``aggregates``, accumulated per ``group_by`` in ascending ``order_by``."""
    df = sliced_df.withColumns({name: spec.value for name, spec in aggregates.items()})
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    totals_df = df.groupBy(*group_by, SLICE_COLUMN).agg(
        *(
            spec.of_slice(name, sort_key).alias(name)
            for name, spec in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    prefix_df = totals_df.withColumns(
        {
            name: spec.so_far(name, group_window, False)
            for name, spec in aggregates.items()
        }
    )
    prefix_df = prefix_df.dropna(how="all", subset=list(aggregates)).withColumn(
        "_is_row", lit(False)
    )

    # Prepend one row to each slice holding the aggregate of all preceding slices.
    combined_df = df.withColumn("_is_row", lit(True)).unionByName(
        prefix_df, allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*group_by, SLICE_COLUMN).orderBy(
        "_is_row", *order_by
    )
    cumulative_cols = {
        name: spec.so_far(name, slice_window, spec.include_current)
        for name, spec in aggregates.items()
    }
    return combined_df.withColumns(cumulative_cols).filter("_is_row").drop("_is_row")


def _find_cuts(sliced_df: DataFrame, bounds_fn: BoundsFunction) -> DataFrame:
    """Return the sort key of the first row after each bound, per group. Only slices containing such a row are sorted."""
    group_window = Window.partitionBy("_group")
    slice_size = col("count")
    offset = F.sum(slice_size).over(group_window.orderBy(SLICE_COLUMN)) - slice_size
    group_size = F.sum(slice_size).over(group_window)
    slice_stats_df = (
        sliced_df.groupBy("_group", SLICE_COLUMN)
        .count()
        .withColumns({"before": offset, "group_size": group_size})
    )
    ranks = array(
        *(
            bound - col("before") + 1
            for bound in bounds_fn(col("group_size"), col("_group.value"))
        )
    )
    cut_ranks_df = slice_stats_df.select(
        "_group",
        SLICE_COLUMN,
        F.filter(ranks, lambda rank: rank.between(1, slice_size)).alias("ranks"),
    )
    candidates_df = sliced_df.join(
        cut_ranks_df.filter(array_size("ranks") > 0), ["_group", SLICE_COLUMN]
    )
    slice_window = Window.partitionBy("_group", SLICE_COLUMN).orderBy("_position")
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(slice_window)
    ).withColumn("wanted", explode("ranks"))
    return ranked_df.filter("rank = wanted").select("_group", "_position")


def _literal_cut_conditions(
    cuts_df: DataFrame, serialized_cuts: Sequence[Sequence[str | None]]
) -> list[Column]:
    """Build one condition per cut point that is true for rows in its group at or after it."""
    fields = cuts_df.select("_group.*", "_position.*").schema
    conditions = []
    for cut in serialized_cuts:
        group, *sort_key = (
            lit(text).cast(field.dataType).alias(field.name)
            for text, field in zip(cut, fields)
        )
        conditions.append(
            col("_group.value").eqNullSafe(group)
            & (col("_position") >= struct(*sort_key))
        )
    return conditions


def assign_parts(
    df: DataFrame,
    order_by: Sequence[Column],
    bounds_fn: BoundsFunction,
    part_col: str,
    group: Column | None = None,
    starts_with_draw: bool = False,
) -> DataFrame:
    """Add ``part_col``, which numbers consecutive exact-size ranges from 0, without sorting ``df``.

    ``order_by`` must be unique within a group. ``bounds_fn(size, group)`` returns the number of rows before each
    cut point. The rows at the cut points are looked up, and every row is then compared with them. ``df`` is scanned
    more than once, though only for the ordering columns.
    """
    sort_key = struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(order_by))
    )
    # Wrap the group in a struct to make joins on it null-safe.
    group_key = struct((lit(0) if group is None else group).alias("value"))
    keyed_df = df.withColumns({"_position": sort_key, "_group": group_key})
    keys_df = keyed_df.select("_group", "_position")
    sliced_df = (
        assign_hash_slices(keys_df, "_position.by_0")
        if starts_with_draw
        else assign_range_slices(keys_df, keys_df.columns)
    )
    cuts_df = _find_cuts(sliced_df, bounds_fn)

    # Collect cut points as strings to avoid time zone conversion.
    serialized_cuts = cuts_df.select("_group.*", "_position.*")
    serialized_cuts = serialized_cuts.select(
        *(col(name).cast("string") for name in serialized_cuts.columns)
    ).head(MAX_LITERAL_CUTS + 1)
    if len(serialized_cuts) <= MAX_LITERAL_CUTS:
        conditions = _literal_cut_conditions(cuts_df, serialized_cuts)
    else:
        group_cuts_df = checkpoint(
            cuts_df.groupBy("_group").agg(collect_list("_position").alias("_cuts"))
        )
        keyed_df = salted_join(
            keyed_df, group_cuts_df, ["_group"], "left", spread_by="_position"
        )
        cut_indices = range(len(bounds_fn(lit(0), col("_group.value"))))
        conditions = [
            holds(col("_position") >= get("_cuts", cut_index))
            for cut_index in cut_indices
        ]
    part_index = sum((condition.cast("int") for condition in conditions), lit(0))
    return keyed_df.withColumn(part_col, part_index).drop(
        "_position", "_group", "_cuts"
    )
