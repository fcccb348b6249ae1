"""Fit per-feature transforms once and apply them to new data without refitting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    isnan,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from coppice.errors import require
from coppice.functions.columns import finite, named
from coppice.operators.ordered import (
    SLICE_COLUMN,
    CumulativeAggregate,
    assign_range_slices,
    with_cumulative_aggregates,
)
from coppice.operators.selection import require_columns
from coppice.operators.skew import salted_join
from coppice.session import checkpoint
from coppice.sources.location import Location

# The four preprocessing steps and the only method each supports besides NONE. AUTO is treated as NONE.
METHODS = {
    "outlier_strategy": "CLIP",
    "missing_value_strategy": "MEAN",
    "scaling_method": "STANDARD",
    "encoding_method": "ONE_HOT",
}
CLIP_PERCENTILES = [0.01, 0.99]
_PERCENTILE_ACCURACY = 10_000
_CATEGORIES_SCHEMA = "feature string, category string, category_index int"


@dataclass(frozen=True)
class FeatureTransform:
    """Preprocessing steps for one feature: either clip, impute and scale (in that order), or one-hot encode."""

    clip: bool = False
    fill: bool = False
    scale: bool = False
    one_hot: bool = False

    @property
    def methods(self) -> list[str]:
        return [
            method
            for method, is_enabled in zip(METHODS.values(), astuple(self))
            if is_enabled
        ]

    @classmethod
    def resolve(
        cls, defaults: Mapping[str, object], overrides: Mapping[str, object]
    ) -> FeatureTransform:
        """Merge ``default_<step>`` settings with per-feature overrides. Unknown methods raise an error."""
        enabled = []
        for step, method in METHODS.items():
            requested = (
                defaults.get(f"default_{step}")
                if overrides.get(step) is None
                else overrides[step]
            )
            require(
                requested in (None, "AUTO", "NONE", method),
                f"features.treatment.{step}: unknown method",
            )
            enabled.append(requested == method)
        feature_type = overrides.get("treatment_type")
        require(
            feature_type in (None, "AUTO", "NUMERIC", "CATEGORICAL"),
            "features.treatment.treatment_type: unknown type",
        )
        clip, fill, scale, one_hot = enabled
        is_categorical = feature_type == "CATEGORICAL" or (
            one_hot and feature_type != "NUMERIC"
        )
        return cls(one_hot=True) if is_categorical else cls(clip, fill, scale)


@dataclass(frozen=True)
class FittedFeature:
    """A feature's transform and fitted statistics. Statistics are None if the feature had no finite values."""

    name: str
    treatment: FeatureTransform
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    deviation: float | None = None
    category_count: int = 0

    @property
    def index_column(self) -> str:
        return f"{self.name}_index"

    @property
    def output_names(self) -> list[str]:
        if self.treatment.one_hot:
            return [f"{self.name}__{index}" for index in range(self.category_count)]
        return [self.name]

    def clipped(self) -> Column:
        value = named(self.name).cast("double")
        if not self.treatment.clip:
            return value
        if self.low is None:
            return lit(None).cast("double")
        return when(
            value.isNotNull() & ~isnan(value),
            greatest(least(value, lit(self.high)), lit(self.low)),
        )

    def numeric(self) -> Column:
        value, transform = self.clipped(), self.treatment
        if transform.scale:
            finite_value = finite(value)
            value = (
                (finite_value - self.mean) / self.deviation
                if self.deviation
                else when(finite_value.isNotNull(), 0.0)
            )
            return coalesce(value, lit(0.0)) if transform.fill else value
        return coalesce(finite(value), lit(self.mean)) if transform.fill else value

    def one_hot(self) -> Column:
        zeros = array_repeat(lit(0), self.category_count)
        return F.transform(
            zeros,
            lambda _, index: index.eqNullSafe(named(self.index_column)).cast("int"),
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature transforms. Categories are stored in a DataFrame because their cardinality is unbounded."""

    features: tuple[FittedFeature, ...]
    categories: DataFrame | None = None

    @property
    def output_names(self) -> tuple[str, ...]:
        """The names of the feature vector's elements. A one-hot feature has one per category index."""
        return tuple(name for feature in self.features for name in feature.output_names)

    def _with_category_indexes(self, df: DataFrame) -> DataFrame:
        require_columns(df, (feature.name for feature in self.features))
        for feature in (
            feature for feature in self.features if feature.treatment.one_hot
        ):
            lookup_df = self.categories.filter(col("feature") == feature.name)
            lookup_df = lookup_df.select(
                col("category").alias("_category"),
                col("category_index").alias(feature.index_column),
            )
            keyed_df = df.withColumn("_category", named(feature.name).cast("string"))
            salt_key = F.hash(*(named(other.name) for other in self.features))
            df = salted_join(keyed_df, lookup_df, ["_category"], "left", salt_key).drop(
                "_category"
            )
        return df

    def apply(self, df: DataFrame) -> DataFrame:
        """Transform numeric features to doubles, and add ``<name>_index`` and ``<name>_one_hot`` for categorical ones.

        Null and unseen categories get a null index and an all-zero vector.
        """
        transformed_columns = {}
        for feature in self.features:
            if feature.treatment.one_hot:
                transformed_columns[f"{feature.name}_one_hot"] = feature.one_hot()
            else:
                transformed_columns[feature.name] = feature.numeric()
        return self._with_category_indexes(df).withColumns(transformed_columns)

    def with_vector(self, df: DataFrame, name: str) -> DataFrame:
        """Add the transformed features as a single float array column, leaving the input columns unchanged."""
        feature_arrays = (
            (
                feature.one_hot()
                if feature.treatment.one_hot
                else F.array(feature.numeric())
            )
            for feature in self.features
        )
        vector = concat(*(array.cast("array<float>") for array in feature_arrays))
        return self._with_category_indexes(df).select(
            *map(named, df.columns), vector.alias(name)
        )

    def save(self, folder: Location) -> None:
        if self.categories is not None:
            (folder / "categories").save(self.categories)
        (folder / "features.json").create_json(
            [asdict(feature) for feature in self.features]
        )

    @classmethod
    def load(cls, folder: Location) -> Preprocessor:
        entries = (folder / "features.json").read_json()
        features = tuple(
            FittedFeature(
                **{**entry, "treatment": FeatureTransform(**entry["treatment"])}
            )
            for entry in entries
        )
        if not any(feature.treatment.one_hot for feature in features):
            return cls(features)
        return cls(
            features,
            folder.spark.read.schema(_CATEGORIES_SCHEMA).parquet(
                (folder / "categories").path
            ),
        )


def _fit_bounds(df: DataFrame, features: list[FittedFeature]) -> list[FittedFeature]:
    values = (finite(named(feature.name).cast("double")) for feature in features)
    percentiles = df.agg(
        *(
            percentile_approx(value, CLIP_PERCENTILES, _PERCENTILE_ACCURACY)
            for value in values
        )
    ).first()
    return [
        replace(feature, low=bounds[0], high=bounds[1])
        for feature, bounds in zip(features, percentiles)
        if bounds
    ]


def _fit_moments(df: DataFrame, features: list[FittedFeature]) -> list[FittedFeature]:
    values_df = df.select(
        *(
            finite(feature.clipped()).alias(f"x{index}")
            for index, feature in enumerate(features)
        )
    )
    # Detect constant features with min = max, since their computed standard deviation may not be exactly 0.
    moment_exprs = (
        f"array(avg({x}), IF(min({x}) = max({x}), 0, stddev_pop({x})))"
        for x in values_df.columns
    )
    moments = values_df.selectExpr(*moment_exprs).first()
    return [
        replace(feature, mean=mean, deviation=stddev)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_categories(df: DataFrame, features: list[FittedFeature]) -> DataFrame:
    category_structs = (
        struct(
            lit(feature.name).alias("feature"),
            named(feature.name).cast("string").alias("category"),
        )
        for feature in features
    )
    categories_df = df.select(inline(F.array(*category_structs))).dropna().distinct()
    ranked_df = with_cumulative_aggregates(
        assign_range_slices(categories_df, categories_df.columns),
        ["feature"],
        ["category"],
        {"rank": CumulativeAggregate("sum", lit(1))},
    )
    return ranked_df.withColumn("category_index", (col("rank") - 1).cast("int")).drop(
        "rank", SLICE_COLUMN
    )


def fit_preprocessor(
    df: DataFrame,
    transforms: Mapping[str, FeatureTransform],
    scratch_dir: Location | None = None,
) -> Preprocessor:
    """Fit clip bounds, moments (mean and standard deviation) and categories, each in one pass for all features.

    Categories are written to ``scratch_dir``, which must be a new directory. If it is omitted, they are checkpointed,
    and Spark's cleaner may remove the checkpoint.
    """
    require_columns(df, transforms)
    fitted = {
        name: FittedFeature(name, transform) for name, transform in transforms.items()
    }
    if clip_features := [
        feature for feature in fitted.values() if feature.treatment.clip
    ]:
        fitted |= {feature.name: feature for feature in _fit_bounds(df, clip_features)}
    if moment_features := [
        feature
        for feature in fitted.values()
        if feature.treatment.fill or feature.treatment.scale
    ]:
        fitted |= {
            feature.name: feature for feature in _fit_moments(df, moment_features)
        }
    categories_df = None
    if one_hot_features := [
        feature for feature in fitted.values() if feature.treatment.one_hot
    ]:
        categories_df = (scratch_dir.save if scratch_dir else checkpoint)(
            _fit_categories(df, one_hot_features)
        )
        category_counts = categories_df.groupBy("feature").count().collect()
        fitted |= {
            name: replace(fitted[name], category_count=count)
            for name, count in category_counts
        }
    return Preprocessor(tuple(fitted.values()), categories_df)
