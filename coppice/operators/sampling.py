"""Reproducible sampling and per-class quotas for DataFrames with a unique key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField

from coppice.errors import require
from coppice.functions.columns import named, translate
from coppice.functions.draws import DEFAULT_SEED, draw, uniform
from coppice.operators.ordered import BoundsFunction, assign_parts

QUOTA_TOLERANCE_PERCENT = 5


def _sample_within_bounds(
    df: DataFrame,
    key: str,
    sort_hash: Column,
    bounds_fn: BoundsFunction,
    group: Column | None,
) -> DataFrame:
    parts_df = assign_parts(
        df, [sort_hash, named(key)], bounds_fn, "_part", group, starts_with_draw=True
    )
    return parts_df.filter(col("_part") == 0).drop("_part")


def is_in_sample(key: str, percent: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a condition that selects each key with probability ``percent / 100``."""
    require(1 <= percent <= 99, "data_sampling.sample_ratio: must lie between 1 and 99")
    return uniform("sample", seed, named(key)) < percent / 100


def sample_percent(
    df: DataFrame, key: str, percent: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    return df.filter(is_in_sample(key, percent, seed))


def sample_at_most(
    df: DataFrame, key: str, limit: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample exactly ``limit`` rows, or return all rows if there are fewer."""
    require(limit >= 1, "data_sampling.sample_limit: must be at least 1")
    return _sample_within_bounds(
        df, key, draw("limit", seed, named(key)), lambda size, group: [lit(limit)], None
    )


def matches_class(label_field: StructField, class_name: str) -> Column:
    """Check whether the label column equals ``class_name`` cast to the column's type."""
    return named(label_field.name) == lit(class_name).try_cast(label_field.dataType)


def apply_class_quotas(
    df: DataFrame,
    key: str,
    label_col: str,
    quotas: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample each class up to its quota. Classes without a quota are dropped."""
    require(quotas, "class_amounts: must name a class")
    class_name = coalesce(
        *(when(matches_class(df.schema[label_col], name), name) for name in quotas)
    )

    def quota_bounds(size: Column, name: Column) -> list[Column]:
        return [translate(name, quotas)]

    return _sample_within_bounds(
        df.filter(class_name.isNotNull()),
        key,
        draw("quota", seed, named(key)),
        quota_bounds,
        class_name,
    )


def is_below_quota(expected: Column | int, actual: Column | int) -> Column | bool:
    """Check whether a class falls short of its quota by more than the tolerance."""
    return (expected - actual) * 100 > expected * QUOTA_TOLERANCE_PERCENT
