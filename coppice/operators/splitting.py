"""Assign entities to exact-size splits and folds. Inputs have one row per key and are never shuffled."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    count,
    count_if,
    lit,
)

from coppice.errors import require
from coppice.functions.columns import named, string_array_literal
from coppice.functions.draws import DEFAULT_SEED, draw
from coppice.operators.ordered import assign_parts

SPLIT_COLUMN = "split_name"
SPLIT_NAMES = TRAIN, VALIDATION, TEST = ("train", "validation", "test")


def _split_size(size: Column, ratio: float) -> Column:
    """Compute ``floor(size * ratio)`` with integer arithmetic; in floating point, 0.7 * 90 is just below 63."""
    fraction = Fraction(ratio).limit_denominator(10**7)
    return call_function(
        "div",
        size.cast("decimal(20,0)") * fraction.numerator,
        lit(fraction.denominator),
    )


@dataclass(frozen=True)
class SplitRatios:
    """Ratios of the three splits. Train and validation sizes round down; the last split in use gets the remainder."""

    train: float = 0.7
    validation: float = 0.15
    test: float = 0.15

    def __post_init__(self):
        ratios = (self.train, self.validation, self.test)
        require(
            all(0 <= ratio <= 1 for ratio in ratios),
            "data_split: ratios must lie between 0 and 1",
        )
        require(abs(math.fsum(ratios) - 1) <= 1e-6, "data_split: ratios must sum to 1")
        require(self.train > 0, "data_split: the train ratio must be positive")

    def bounds(self, size: Column, group: Column) -> list[Column]:
        train_size = (
            _split_size(size, self.train) if self.validation or self.test else size
        )
        return [
            train_size,
            train_size + _split_size(size, self.validation) if self.test else size,
        ]


def _with_split_names(parts_df: DataFrame) -> DataFrame:
    return parts_df.withColumn(
        SPLIT_COLUMN, string_array_literal(SPLIT_NAMES)[col(SPLIT_COLUMN)]
    )


def random_split(
    df: DataFrame,
    key: str,
    ratios: SplitRatios = SplitRatios(),
    seed: int = DEFAULT_SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add a random ``split_name`` that depends only on the keys and seed. With ``stratify_by``, sizes are exact per class."""
    order_by = [draw("split", seed, named(key)), named(key)]
    group = named(stratify_by) if stratify_by else None
    return _with_split_names(
        assign_parts(
            df, order_by, ratios.bounds, SPLIT_COLUMN, group, starts_with_draw=True
        )
    )


def split_by_time(
    df: DataFrame, key: str, time_col: str, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Add ``split_name`` with the earliest rows in train. Null times sort first, and the key breaks ties."""
    return _with_split_names(
        assign_parts(df, [named(time_col), named(key)], ratios.bounds, SPLIT_COLUMN)
    )


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random, zero-based ``fold_no``. Fold sizes differ by at most one."""
    require(
        2 <= num_folds <= 100,
        "cross_validation: the number of folds must lie between 2 and 100",
    )

    def fold_bounds(size: Column, group: Column) -> list[Column]:
        return [_split_size(size, fold / num_folds) for fold in range(1, num_folds)]

    return assign_parts(
        df,
        [draw("fold", seed, named(key)), named(key)],
        fold_bounds,
        "fold_no",
        starts_with_draw=True,
    )


def split_number() -> Column:
    """Return the split index: 0 for train, 1 for validation and 2 for test."""
    return array_position(string_array_literal(SPLIT_NAMES), col(SPLIT_COLUMN)) - 1


def split_counts() -> list[Column]:
    """Return aggregate expressions for the ``total`` row count and the row count of each split."""
    return [
        count("*").alias("total"),
        *(count_if(col(SPLIT_COLUMN) == name).alias(name) for name in SPLIT_NAMES),
    ]
