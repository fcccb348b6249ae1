"""Registry of published boosted-tree models, stored in a versions table and a tree nodes table."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    try_divide,
)

from coppice.errors import require
from coppice.models.model import Model
from coppice.models.tasks import BINARY, MULTICLASS, OBJECTIVES, Task
from coppice.models.trees import Ensemble
from coppice.sources.catalog import read_table

# Broadcast limits for one pass over the data (about 70 MB). Exceeding them requires additional passes.
MODELS_PER_PASS = 32
NODES_PER_PASS = 2_000_000

# Default bucket and prefix that requests use to reference the registry. A service can override them.
REGISTRY_STORAGE = ("/vault", "registry/")


@dataclass(frozen=True)
class Registry:
    """Loads models in batches of at most ``nodes_per_pass`` nodes. A larger model is fetched on its own, in chunks."""

    versions: DataFrame
    nodes: DataFrame
    nodes_per_pass: int = NODES_PER_PASS

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Registry":
        return cls(
            read_table(spark, folder, "model_versions"),
            read_table(spark, folder, "model_nodes"),
        )

    def load(self, model_id: str, version_id: str) -> Model:
        version_filter = (col("model_id") == model_id) & (
            col("version_id") == version_id
        )
        headers = build_model_headers(self.versions.filter(version_filter)).head(1)
        require(
            headers, "model: no such version is published", "MODEL_ARTIFACT_NOT_FOUND"
        )
        (model,) = next(self._load(headers))
        return model

    def in_passes(
        self,
        model_filter: Column | DataFrame,
        process_batch: Callable[[Sequence[Model]], DataFrame],
    ) -> DataFrame:
        """Apply ``process_batch`` to the selected models in batches small enough to broadcast, and union the results.

        ``model_filter`` is a predicate on the versions table, or a DataFrame with a ``model_ref`` column. If no models
        match, ``process_batch`` is called once with an empty list.
        """
        if isinstance(model_filter, DataFrame):
            versions_df = self.versions.join(
                model_filter.select("model_ref").distinct(), "model_ref", "left_semi"
            )
        else:
            versions_df = self.versions.filter(model_filter)
        return reduce(
            DataFrame.unionByName,
            list(map(process_batch, self._groups(versions_df))) or [process_batch([])],
        )

    def __iter__(self) -> Iterator[Model]:
        """Iterate over all models, loading one batch at a time."""
        return chain.from_iterable(self._groups(self.versions))

    def _groups(self, versions_df: DataFrame) -> Iterator[list[Model]]:
        for headers in batched(
            build_model_headers(versions_df).toLocalIterator(), MODELS_PER_PASS
        ):
            yield from self._load(headers)

    def _load(self, headers: Sequence[Row]) -> Iterator[list[Model]]:
        nodes_df = self.nodes.filter(
            col("model_ref").isin([header.model_ref for header in headers])
        )
        nodes = nodes_df.limit(self.nodes_per_pass + 1).toArrow()
        if len(nodes) <= self.nodes_per_pass:
            yield [
                _build_model(
                    header, nodes.filter(pc.field("model_ref") == header.model_ref)
                )
                for header in headers
            ]
        elif len(headers) > 1:
            yield from self._load(headers[: len(headers) // 2])
            yield from self._load(headers[len(headers) // 2 :])
        else:
            num_chunks = math.ceil(nodes_df.count() / self.nodes_per_pass)
            chunks = (
                nodes_df.filter(pmod("tree_no", num_chunks) == index).toArrow()
                for index in range(num_chunks)
            )
            yield [_build_model(headers[0], pa.concat_tables(chunks))]


def build_model_headers(versions_df: DataFrame) -> DataFrame:
    """Add ``labels`` and ``positive_code``. Labels default to the class codes as strings if none were published."""
    num_classes_sql = f"CASE task_type WHEN '{BINARY}' THEN 2 WHEN '{MULTICLASS}' THEN size(base_margins) ELSE 0 END"
    default_labels_sql = (
        f"transform(array_repeat(0, {num_classes_sql}), (zero, code) -> string(code))"
    )
    labelled_df = versions_df.withColumn(
        "labels",
        expr(f"IF(size(class_labels) > 0, class_labels, {default_labels_sql})"),
    )
    positive_code = expr(
        "IF(positive_label <=> get(labels, 0) AND size(labels) = 2, 0, 1)"
    )
    return labelled_df.withColumn("positive_code", positive_code)


def _build_model(header: Row, nodes: pa.Table) -> Model:
    is_valid_objective = header.objective in OBJECTIVES.get(header.task_type, ())
    require(
        is_valid_objective,
        "model: objective doesn't fit its task",
        "MODEL_SCHEMA_MISMATCH",
    )
    model = Model(
        Task(header.task_type, len(header.labels)).with_objective(header.objective, {}),
        tuple(header.feature_names),
        Ensemble.from_table(nodes, header.base_margins),
        tuple(header.labels),
        header.positive_code,
        model_id=header.model_id,
        version_id=header.version_id,
        tenant_id=header.tenant_id,
        algorithm_key="boosted_trees" if header.labels else "boosted_trees_reg",
    )
    validate_trees(model)
    return model


def validate_trees(model: Model) -> None:
    """Raise an error if the boosted trees are inconsistent with the model's published classes and features."""
    ensemble = model.learner
    feature_names = model.feature_names
    error_code = "MODEL_SCHEMA_MISMATCH"
    output_count_matches = len(ensemble.base_margins) == model.task.outputs
    require(
        output_count_matches and (model.task.kind != BINARY or model.task.classes == 2),
        "model: wrong class count",
        error_code,
    )
    require(
        all(tree.output < model.task.outputs for tree in ensemble.trees),
        "model: a tree has no class",
        error_code,
    )
    require(
        feature_names and len(set(feature_names)) == len(feature_names),
        "model: feature names must be present and unique",
        error_code,
    )
    max_feature_index = max(
        (tree.nodes["feature_index"].max() for tree in ensemble.trees), default=-1
    )
    require(
        max_feature_index < len(feature_names),
        "model: a tree tests a feature without a name",
        error_code,
    )


def gain_importance(versions_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return the split count, fraction of total gain and importance rank of each feature in each model."""
    features_df = versions_df.select(
        "model_ref", posexplode("feature_names").alias("feature_index", "feature_name")
    )
    grouped_splits = nodes_df.filter(col("feature_index") >= 0).groupBy(
        "model_ref", "feature_index"
    )
    split_stats_df = grouped_splits.agg(
        count("*").alias("split_count"), F.sum("gain").alias("gain")
    )
    model_window = Window.partitionBy("model_ref")
    importance_df = features_df.join(
        split_stats_df, ["model_ref", "feature_index"], "left"
    ).select(
        "model_ref",
        "feature_name",
        "feature_index",
        coalesce("split_count", lit(0)).alias("split_count"),
        coalesce(try_divide("gain", F.sum("gain").over(model_window)), lit(0.0)).alias(
            "importance"
        ),
    )
    rank = row_number().over(model_window.orderBy(desc("importance"), "feature_index"))
    return importance_df.withColumn("importance_rank", rank)
