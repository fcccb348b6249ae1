"""Tests that range-sliced cumulative aggregates, exact limits and salted joins match their single-task equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    last,
    spark_partition_id,
)

from coppice.operators import selection
from coppice.operators.ordered import (
    SLICE_COLUMN,
    CumulativeAggregate,
    assign_range_slices,
    with_cumulative_aggregates,
)
from coppice.operators.skew import repeat_rows, salted_join
from coppice.operators.vector_sum import sum_over_partitions
from coppice.session import ship_package
from tests.helpers import assert_same_rows, records


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which half of the rows share one hot key and some keys are null."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 != 0 THEN id % 97 END")
    value = expr("IF(id % 13 = 0, hash(id) % 1000, NULL)")
    return spark.range(20_000, numPartitions=4).select(
        "id", key.alias("key"), value.alias("value")
    )


def test_cumulative_aggregates_match_window_functions(skewed, as_on_a_cluster):
    value = col("value")
    specs = {
        "sum": CumulativeAggregate("sum", value),
        "last": CumulativeAggregate("last", value),
        "min": CumulativeAggregate("min", value, False),
    }
    sliced_df = assign_range_slices(skewed, ["key", "id"])
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "sum": F.sum(value).over(window),
            "last": last(value, ignorenulls=True).over(window),
            "min": F.min(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    assert sliced_df.filter("key = 0").select(SLICE_COLUMN).distinct().count() >= 4
    assert_same_rows(
        records(
            with_cumulative_aggregates(sliced_df, ["key"], ["id"], specs).drop(
                SLICE_COLUMN
            )
        ),
        records(expected_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_on_a_cluster, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (500, "e")], "key int, name string"
    )
    assert_same_rows(
        records(salted_join(skewed, right_df, ["key"], how, "id")),
        records(skewed.join(right_df, ["key"], how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_on_a_cluster):
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "inner", "id"
    )
    max_partition_size = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("count").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )
    assert max_partition_size < 0.35 * 20_000


def test_repeat_rows_numbers_copies_across_chunks(spark):
    df = spark.createDataFrame([(1, 250_001), (2, 0), (3, 1)], "id int, copies bigint")
    agg_exprs = [count("*"), count_distinct("no"), F.min("no"), F.max("no")]
    summary_df = repeat_rows(df, "copies", "no", "id").groupBy("id").agg(*agg_exprs)
    assert sorted(map(tuple, summary_df.collect())) == [
        (1, 250_001, 250_001, 1, 250_001),
        (3, 1, 1, 1, 1),
    ]


def test_large_limit_is_exact_with_duplicates_at_cutoff(spark):
    values = [i // 3 for i in range(3 * selection.TOP_ROWS_LIMIT)]
    df = spark.createDataFrame(
        [(value, str(value)) for value in random.Random(1).sample(values, len(values))],
        "a int, b string",
    )
    limit = selection.TOP_ROWS_LIMIT + 1
    assert sorted(map(tuple, selection.take_ordered(df, limit, "a").collect())) == [
        (v, str(v)) for v in values[:limit]
    ]


@pytest.mark.parametrize("max_collected_bytes", [1, 1 << 30])
def test_sums_vectors_with_and_without_executor_side_merge(spark, max_collected_bytes):
    def compute_partial_sums(batches):
        sums = np.arange(70_000.0) * sum(len(batch) for batch in batches)
        return [(0, sums[:1_000]), (1_000, sums[1_000:])]

    ship_package(spark)
    totals = sum_over_partitions(
        spark.range(100, numPartitions=6),
        6,
        compute_partial_sums,
        70_000,
        6,
        max_collected_bytes,
    )
    assert np.array_equal(totals, np.arange(70_000.0) * 100)
