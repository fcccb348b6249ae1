"""Feature preprocessing and analysis jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.operators.correlation import pairwise_correlation
from coppice.operators.treatments import (
    Preprocessor,
    FeatureTransform,
    fit_preprocessor,
)
from coppice.queries.tables import MEASURE_COLUMNS, source_rows
from coppice.session import resolve_output_folder
from coppice.sources.schemas import FEATURES


def _fit_and_reload_preprocessor(
    df: DataFrame, transforms: Mapping[str, FeatureTransform], output_dir: str | None
) -> Preprocessor:
    """Fit a preprocessor, save it to the ``preprocessor`` folder and return the reloaded copy."""
    folder = resolve_output_folder(df.sparkSession, output_dir) / "preprocessor"
    fit_preprocessor(df, transforms).save(folder)
    return Preprocessor.load(folder)


def _preprocess_measures(
    spark: SparkSession,
    data_dir: str,
    transform: FeatureTransform,
    output_dir: str | None,
) -> DataFrame:
    df = source_rows(spark, data_dir).select("row_id", *MEASURE_COLUMNS)
    return _fit_and_reload_preprocessor(
        df, dict.fromkeys(MEASURE_COLUMNS, transform), output_dir
    ).apply(df)


def impute_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute null and non-finite values in each measure column with the mean of its finite values."""
    return _preprocess_measures(
        spark, data_dir, FeatureTransform(fill=True), output_dir
    )


def clip_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip each measure column to its approximate 1st and 99th percentiles."""
    return _preprocess_measures(
        spark, data_dir, FeatureTransform(clip=True), output_dir
    )


def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise each measure column to zero mean and unit variance; constant columns become 0."""
    return _preprocess_measures(
        spark, data_dir, FeatureTransform(scale=True), output_dir
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each row's tariff as an index into the sorted categories and as a one-hot array."""
    df = source_rows(spark, data_dir).select("row_id", "tariff")
    encoded_df = _fit_and_reload_preprocessor(
        df, {"tariff": FeatureTransform(one_hot=True)}, output_dir
    ).apply(df)
    return encoded_df.selectExpr(
        "row_id", "tariff_index AS category_index", "tariff_one_hot AS one_hot"
    )


def fit_apply_treatments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = "202506",
) -> DataFrame:
    """Fit and save a preprocessor using only rows before ``month``, then apply it to that month's rows."""
    defaults = {
        "default_missing_value_strategy": "MEAN",
        "default_scaling_method": "STANDARD",
    }
    overrides = {
        "f9": {},
        "f10": {},
        "f12": {"scaling_method": "NONE"},
        "f13": {},
        "tariff": {"encoding_method": "ONE_HOT"},
    }
    transforms = {
        name: FeatureTransform.resolve(defaults, override)
        for name, override in overrides.items()
    }
    df = source_rows(spark, data_dir).select("row_id", "stat_month", *transforms)
    preprocessor = _fit_and_reload_preprocessor(
        df.filter(col("stat_month") < month), transforms, output_dir
    )
    transformed_df = preprocessor.apply(df.filter(col("stat_month") == month))
    return transformed_df.select("row_id", "f9", "f10", "f12", "f13", "tariff_one_hot")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every feature pair, using rows where both values are finite."""
    return pairwise_correlation(source_rows(spark, data_dir), FEATURES)
