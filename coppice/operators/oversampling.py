"""Oversample minority classes by duplication or with synthetic samples (SMOTE, borderline SMOTE and ADASYN)."""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    zip_with,
)

from coppice.errors import require
from coppice.functions.columns import finite, named, total, translate
from coppice.functions.draws import DEFAULT_SEED, draw, uniform
from coppice.operators.neighbours import nearest_neighbours
from coppice.operators.ordered import (
    SLICE_COLUMN,
    CumulativeAggregate,
    assign_hash_slices,
    with_cumulative_aggregates,
)
from coppice.operators.skew import repeat_rows
from coppice.session import checkpoint

SYNTHETIC_METHODS = ("SMOTE", "BORDERLINE_SMOTE", "ADASYN")
MAX_CLASSES = 1_000
NEIGHBOURS = 5
BORDER_NEIGHBOURS = 10


def count_by_class(
    df: DataFrame, label_col: str, max_classes: int = MAX_CLASSES
) -> dict[Hashable, int]:
    """Return the row count for each non-null label."""
    class_counts = (
        df.filter(named(label_col).isNotNull())
        .groupBy(named(label_col))
        .count()
        .head(max_classes + 1)
    )
    require(
        len(class_counts) <= max_classes, f"target: has more than {max_classes} classes"
    )
    return dict(sorted(map(tuple, class_counts)))


def _allocate_copies(
    df: DataFrame,
    key: str,
    group_by: Sequence[str],
    weight: Column,
    total_weight: Column,
    num_copies: Column,
    seed: int,
) -> DataFrame:
    """Return exactly ``num_copies`` rows per group, allocated by ``weight`` and numbered per source row in ``copy_no``.

    Rounding the cumulative weight, in random order, keeps every row within one copy of its proportional share.
    """
    sliced_df = assign_hash_slices(
        df.withColumn("_draw", draw("oversample", seed, named(key))), "_draw"
    )
    cumulative_df = with_cumulative_aggregates(
        sliced_df,
        group_by,
        ["_draw", key],
        {"_through": CumulativeAggregate("sum", weight)},
    )

    def copies_for_weight(cumulative_weight: Column) -> Column:
        return call_function(
            "div", cumulative_weight.cast("decimal(19,0)") * num_copies, total_weight
        )

    allocated_df = cumulative_df.withColumn(
        "_copies",
        copies_for_weight(col("_through"))
        - copies_for_weight(col("_through") - weight),
    )
    repeated_df = repeat_rows(
        allocated_df.drop("_draw", "_through", SLICE_COLUMN), "_copies", "copy_no", key
    )
    return repeated_df.withColumn("copy_no", col("copy_no").cast("int"))


def compute_class_deficits(
    class_counts: Mapping[Hashable, int], targets: Mapping[Hashable, int] | None = None
) -> dict[Hashable, int]:
    """Return how many more rows each class needs to reach its target. Targets default to the majority class size."""
    targets = targets or dict.fromkeys(
        class_counts, max(class_counts.values(), default=0)
    )
    return {
        label: targets[label] - count
        for label, count in class_counts.items()
        if targets.get(label, 0) > count
    }


def random_oversample(
    df: DataFrame,
    key: str,
    label_col: str,
    targets: Mapping[Hashable, int] | None = None,
    seed: int = DEFAULT_SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Duplicate rows within each class until it reaches its target size. ``copy_no`` is 0 for the original rows."""
    class_counts = count_by_class(df, label_col, max_classes)
    deficits = compute_class_deficits(class_counts, targets)
    original_df = df.withColumn("copy_no", lit(0))
    if not deficits:
        return original_df
    minority_df = df.filter(named(label_col).isin(*deficits))
    class_count = translate(named(label_col), class_counts)
    deficit = translate(named(label_col), deficits)
    return original_df.unionByName(
        _allocate_copies(
            minority_df, key, [label_col], lit(1), class_count, deficit, seed
        )
    )


def _weight_base_points(
    points: DataFrame, minority_df: DataFrame, method: str, dim: int
) -> DataFrame:
    """Return the minority points used as bases for synthetic samples, each with a positive ``weight``."""
    if method == "SMOTE":
        return minority_df.withColumn("weight", lit(1))
    k = NEIGHBOURS if method == "ADASYN" else BORDER_NEIGHBOURS
    other_class_count = array_size(
        F.filter("neighbours", lambda neighbour: neighbour["label"] != col("label"))
    )
    # A point whose neighbours all belong to other classes counts as noise rather than borderline.
    weight = (
        other_class_count
        if method == "ADASYN"
        else other_class_count.between(k // 2, k - 1).cast("int")
    )
    weighted_df = (
        nearest_neighbours(minority_df, points, k, dim)
        .withColumn("weight", weight)
        .drop("neighbours")
    )
    return checkpoint(weighted_df.filter(col("weight") > 0))


def generate_synthetic_samples(
    points: DataFrame,
    label: Hashable,
    num_samples: int,
    method: str,
    dim: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate exactly ``num_samples`` synthetic points of class ``label``.

    Each is interpolated between a base point and one of its nearest neighbours in the same class.
    ``points`` has ``id``, ``label`` and a ``vector`` of ``dim`` finite doubles. SMOTE weights all base points equally,
    BORDERLINE_SMOTE uses only those mostly surrounded by other classes, and ADASYN weights each by its number of
    neighbours from other classes. The result has ``base_id``, ``copy_no``, ``neighbour_id``, ``gap`` and ``features``;
    it is empty if there are no base points.

    If ``points`` also has ``values``, these are interpolated instead of the vectors. They needn't be finite: where
    either the base or the neighbour value is non-finite, the base value is kept.
    """
    require(method in SYNTHETIC_METHODS, "oversample_config.method: unknown method")
    minority_df = points.filter(col("label") == label)
    base_df = _weight_base_points(points, minority_df, method, dim)
    total_weight = max(base_df.agg(total("weight")).first()[0], 1)
    base_df = nearest_neighbours(
        base_df.drop("label"), minority_df.drop("label"), NEIGHBOURS, dim
    )
    base_df = checkpoint(base_df.filter(array_size("neighbours") > 0))
    copies_df = _allocate_copies(
        base_df, "id", [], col("weight"), lit(total_weight), lit(num_samples), seed
    )
    neighbour_index = pmod(
        draw("neighbour", seed, "id", "copy_no"), array_size("neighbours")
    )
    pairs_df = copies_df.withColumns(
        {
            "other": col("neighbours")[neighbour_index],
            "gap": uniform("gap", seed, "id", "copy_no"),
        }
    )
    source_col = "values" if "values" in points.columns else "vector"

    def interpolate(base: Column, neighbour: Column) -> Column:
        return coalesce(finite(base + col("gap") * (neighbour - base)), base)

    return pairs_df.withColumn(
        "features", zip_with(source_col, f"other.{source_col}", interpolate)
    ).selectExpr(
        "id AS base_id", "copy_no", "other.id AS neighbour_id", "gap", "features"
    )
