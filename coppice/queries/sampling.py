"""Sampling, splitting and class balancing jobs for the source entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice.functions.columns import feature_vector
from coppice.operators.oversampling import (
    count_by_class,
    random_oversample,
    generate_synthetic_samples,
)
from coppice.operators.sampling import (
    apply_class_quotas,
    sample_at_most,
    sample_percent,
)
from coppice.operators.splitting import (
    SPLIT_COLUMN,
    random_split,
    split_by_time,
    split_counts,
)
from coppice.queries.tables import (
    COORDINATE_COLUMNS,
    TIER_LABELS,
    entities,
    has_finite_coordinates,
    source_rows,
)
from coppice.session import resolve_output_folder

HONEST, FRAUDULENT = 0, 1


def class_quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample three tiers to at most 1/10, 1/8 and 1/5 of the total entity count, dropping all other tiers."""
    entities_df = entities(spark, data_dir, ["tier"])
    entity_count = entities_df.count()
    return apply_class_quotas(
        entities_df,
        "entity_id",
        "tier",
        {
            "basic": entity_count // 10,
            "plus": entity_count // 8,
            "élite": entity_count // 5,
        },
    )


def sample_ratio(
    spark: SparkSession, data_dir: str, percent: int = 25, limit: int = 1_000_000
) -> DataFrame:
    """Return a reproducible ``percent``% sample of distinct source rows, randomly capped at ``limit`` rows."""
    source_df = source_rows(spark, data_dir).select(
        "row_id", "entity_id", "account_id", "stat_month"
    )
    return sample_at_most(
        sample_percent(source_df, "row_id", percent).distinct(), "row_id", limit
    )


def _write_splits(split_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the rows to ``sets``, partitioned by split, and the row counts to ``counts.json``."""
    output_folder = resolve_output_folder(split_df.sparkSession, output_dir)
    written_df = (output_folder / "sets").save(split_df, partition_by=SPLIT_COLUMN)
    (output_folder / "counts.json").create_json(
        written_df.agg(*split_counts()).first().asDict()
    )
    return written_df


def split_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the entities into exactly 70% train, 15% validation and the remainder test."""
    return _write_splits(
        random_split(entities(spark, data_dir, []), "entity_id"), output_dir
    )


def split_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the entities by ``observed_at``: the earliest 70% train, the next 15% validation and the remainder test."""
    entities_df = entities(spark, data_dir, ["observed_at"]).drop("row_id")
    return _write_splits(
        split_by_time(entities_df, "entity_id", "observed_at"), output_dir
    )


def split_stratified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the entities exactly 70/15/15, stratified by tier, with null as its own stratum."""
    entities_df = entities(spark, data_dir, ["tier"]).drop("row_id")
    return _write_splits(
        random_split(entities_df, "entity_id", stratify_by="tier"), output_dir
    )


def oversample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly oversample each of the four known tiers to the size of the largest."""
    entities_df = entities(spark, data_dir, ["tier"]).filter(
        col("tier").isin(*TIER_LABELS)
    )
    return random_oversample(entities_df, "entity_id", "tier").select(
        "entity_id", "copy_no", "row_id", "tier"
    )


def _read_fraud_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    entities_df = entities(spark, data_dir, [*COORDINATE_COLUMNS, "fraud"])
    valid_df = entities_df.filter(
        col("fraud").isin(HONEST, FRAUDULENT) & has_finite_coordinates()
    )
    vector = feature_vector(COORDINATE_COLUMNS, "double").alias("vector")
    return valid_df.select(
        col("entity_id").alias("id"), col("fraud").alias("label"), vector
    )


def _synthesize_fraud_samples(vectors_df: DataFrame, method: str) -> DataFrame:
    class_counts = count_by_class(vectors_df, "label")
    num_samples = max(class_counts.get(HONEST, 0) - class_counts.get(FRAUDULENT, 0), 0)
    return generate_synthetic_samples(
        vectors_df, FRAUDULENT, num_samples, method, len(COORDINATE_COLUMNS)
    )


def oversample_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return SMOTE-generated fraud samples, writing both synthetic and original samples to ``balanced``."""
    vectors_df = _read_fraud_vectors(spark, data_dir)
    synthetic_df = _synthesize_fraud_samples(vectors_df, "SMOTE")
    original_df = vectors_df.selectExpr(
        "id AS base_id", "0 AS copy_no", "vector AS features", "label"
    )
    balanced_df = original_df.unionByName(
        synthetic_df.withColumn("label", lit(FRAUDULENT)), allowMissingColumns=True
    )
    return (
        (resolve_output_folder(spark, output_dir) / "balanced")
        .save(balanced_df)
        .filter("copy_no > 0")
        .select(*synthetic_df.columns)
    )


def oversample_borderline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate fraud samples with Borderline-SMOTE, using only base samples near the class boundary."""
    return _synthesize_fraud_samples(
        _read_fraud_vectors(spark, data_dir), "BORDERLINE_SMOTE"
    )


def oversample_adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate fraud samples with ADASYN, favouring base samples with more non-fraud neighbours."""
    return _synthesize_fraud_samples(_read_fraud_vectors(spark, data_dir), "ADASYN")
