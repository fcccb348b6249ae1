"""A wide table of deterministic synthetic data for load testing training and scoring."""

from pyspark.sql import DataFrame, SparkSession


def generate_synthetic_rows(
    spark: SparkSession, num_rows: int, num_features: int
) -> DataFrame:
    """Generate entities with features ``f1`` to ``f<num_features>`` in [0, 1), one label per task, and a month."""
    feature_exprs = (
        f"float(id * {2 * i + 1} % {31 + i} / {31 + i}) AS f{i}"
        for i in range(1, num_features + 1)
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, num_rows // 2_000_000)
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id AS entity_id",
        *feature_exprs,
        "int(id % 2) AS binary_label",
        "int(id % 3) AS class_label",
        "id % 97 / 11 - 3 AS value_label",
        "'202601' AS stat_month",
    )
