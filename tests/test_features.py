"""Tests for feature preprocessing, correlations and the usage forecast."""

import math

import numpy as np
import pandas as pd
import pytest

from coppice.errors import JobError
from coppice.operators.correlation import pairwise_correlation
from coppice.operators.treatments import (
    Preprocessor,
    FeatureTransform,
    fit_preprocessor,
)
from coppice.queries.features import clip_outliers, correlation_matrix
from coppice.queries.preparation import forecast_usage
from coppice.queries.tables import MEASURE_COLUMNS
from coppice.sources.schemas import FEATURES


@pytest.fixture(scope="module")
def source(data_dir):
    return pd.read_parquet(f"{data_dir}/feature_rows.parquet").sort_values("row_id")


def test_clipping_bounds_approximate_1st_and_99th_percentiles(spark, data_dir, source):
    clipped_pdf = (
        clip_outliers(spark, data_dir).toArrow().to_pandas().sort_values("row_id")
    )
    for column in MEASURE_COLUMNS:
        values = source[column].to_numpy(float)
        low = clipped_pdf[column].min()
        high = clipped_pdf[column].max()
        finite = np.sort(values[np.isfinite(values)])
        np.testing.assert_array_equal(clipped_pdf[column], np.clip(values, low, high))
        for bound, quantile in ((low, 0.01), (high, 0.99)) if len(finite) else ():
            assert (
                finite[int((quantile - 0.001) * len(finite)) - 1]
                <= bound
                <= finite[int((quantile + 0.001) * len(finite))]
            )


def test_saved_preprocessor_handles_unseen_and_non_finite_values(spark, folder):
    schema = "x double, same float, empty double, kind string"
    train_df = spark.createDataFrame(
        [(1.0, 0.1, None, "b"), (3.0, 0.1, math.nan, ""), (math.inf, 0.1, None, None)],
        schema,
    )
    impute_and_scale = FeatureTransform(fill=True, scale=True)
    transforms = {
        "x": impute_and_scale,
        "same": impute_and_scale,
        "empty": FeatureTransform(fill=True),
        "kind": FeatureTransform(one_hot=True),
    }
    fit_preprocessor(train_df, transforms).save(folder)
    loaded = Preprocessor.load(folder)
    unseen_df = spark.createDataFrame(
        [(5.0, 9.0, 4.0, "b"), (-math.inf, None, math.nan, "B")], schema
    )
    assert loaded.output_names == ("x", "same", "empty", "kind__0", "kind__1")
    assert [row.v for row in loaded.with_vector(unseen_df, "v").collect()] == [
        [3, 0, 4, 0, 1],
        [0, 0, None, 0, 0],
    ]


def test_feature_config_overrides_defaults_and_rejects_unknown_methods():
    defaults = {
        "default_scaling_method": "STANDARD",
        "default_outlier_strategy": "CLIP",
    }
    assert FeatureTransform.resolve(
        defaults, {"outlier_strategy": "AUTO"}
    ) == FeatureTransform(scale=True)
    with pytest.raises(JobError, match="scaling_method"):
        FeatureTransform.resolve(defaults, {"scaling_method": "QUANTILE"})


def test_correlations_match_pandas(spark, data_dir, source):
    features_pdf = (
        source[list(FEATURES)].astype(float).replace([np.inf, -np.inf], np.nan)
    )
    expected_matrix = (features_pdf - features_pdf.mean()).corr()
    non_null = features_pdf.notna().astype(int)
    pairs = correlation_matrix(spark, data_dir).collect()
    expected_counts = non_null.T @ non_null
    assert len(pairs) == 116 * 117 // 2
    for feature_a, feature_b, row_count, correlation in pairs:
        expected = expected_matrix.at[feature_a, feature_b]
        assert row_count == expected_counts.at[feature_a, feature_b]
        assert (
            correlation is None
            if math.isnan(expected)
            else correlation == pytest.approx(expected, abs=1e-9)
        )


def test_correlation_is_stable_at_large_offsets_and_null_for_zero_variance(spark):
    rows = [
        (1e12 + n, -2.0 * n, 0.1 if n % 2 else 7.7 * n, float(n) if n % 2 else None)
        for n in range(60)
    ]
    df = spark.createDataFrame(
        rows, "far double, near double, half double, odd double"
    ).repartition(5)
    correlations = {
        (a, b): value
        for a, b, _, value in pairwise_correlation(df, df.columns).collect()
    }
    assert correlations["far", "near"] == pytest.approx(-1, abs=1e-6)
    assert correlations["half", "odd"] is None and correlations["half", "half"] == 1


def test_forecast_outperforms_last_month_baseline(spark, data_dir):
    accounts_pdf = forecast_usage(spark, data_dir).toArrow().to_pandas()

    def rmsle(column):
        return np.sqrt(
            np.square(
                np.log1p(accounts_pdf[column]) - np.log1p(accounts_pdf.actual_total)
            ).mean()
        )

    assert (
        accounts_pdf.account_id.is_unique
        and accounts_pdf.forecast.between(0, 1e300).all()
    )
    assert rmsle("forecast") <= 0.95 * rmsle("last_total")
