"""Source table constants, readers and local service setup shared by the built-in jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.functions.columns import all_of, is_finite
from coppice.models.registry import Registry
from coppice.operators.entities import (
    SOURCE_ROWS_COLUMN,
    deduplicate_entities,
    label_code,
)
from coppice.plans.service import Service
from coppice.session import checkpoint, resolve_output_folder
from coppice.sources.catalog import FolderCatalog, TableOrder, read_table
from coppice.sources.location import Location
from coppice.sources.schemas import FEATURES

SOURCE_TABLE = "feature_rows"
RESULT_TABLE = "predictions"
TABLE_ORDERS = {
    SOURCE_TABLE: TableOrder("row_id", event_time="observed_at"),
    "meter_readings": TableOrder("reading_id"),
}

MEASURE_COLUMNS = FEATURES[:16]
COORDINATE_COLUMNS = FEATURES[:8]
CHURN_LABELS = ("stay", "leave")
TIER_LABELS = ("basic", "plus", "élite", "星级")


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_TABLE)


def read_first_source_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Filter the source by ``condition`` and deduplicate by entity, keeping the first loaded row."""
    source_df = source_rows(spark, data_dir)
    source_df = (
        source_df if condition is None else source_df.filter(condition)
    ).select("entity_id", "row_id", *columns)
    return deduplicate_entities(source_df, "entity_id", "row_id").drop(
        SOURCE_ROWS_COLUMN
    )


def entities(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return each entity's first matching source row, checkpointed for jobs that read the result repeatedly."""
    return checkpoint(read_first_source_rows(spark, data_dir, columns, condition))


def read_churn_entities(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return entities with a known churn label, encoded in the ``label`` column."""
    labelled_df = entities(
        spark, data_dir, [*features, "churn"], col("churn").isin(*CHURN_LABELS)
    )
    return labelled_df.withColumn(
        "label", label_code(labelled_df.schema["churn"], CHURN_LABELS)
    )


def has_finite_coordinates() -> Column:
    return all_of(is_finite(col(name)) for name in COORDINATE_COLUMNS)


def build_local_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Service:
    """Build a service backed by the tables and optional model registry in ``data_dir``, allowing any model path."""
    has_models = (Location(spark, data_dir) / "model_nodes.parquet").exists()
    registry = Registry.in_folder(spark, data_dir) if has_models else None
    catalog = FolderCatalog(spark, data_dir, TABLE_ORDERS)
    return Service(
        catalog, resolve_output_folder(spark, output_dir), registry, model_roots=["/"]
    )
