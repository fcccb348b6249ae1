"""Tests for audits of published models and stored feature contributions. All corruption here is synthetic."""

import pytest
from pyspark.sql.functions import expr

from coppice.audits.models import compute_contribution_errors, validate_models
from coppice.errors import JobError
from coppice.models.registry import Registry
from coppice.queries import audits
from coppice.sources.catalog import read_table


def changed(df, model_ref, column, value_sql, condition="true"):
    return df.withColumn(
        column,
        expr(f"IF(model_ref = '{model_ref}' AND {condition}, {value_sql}, {column})"),
    )


def test_corrupt_models_are_reported_by_audit_and_rejected_on_load(spark, data_dir):
    assert not any(
        row.problems for row in audits.audit_published_models(spark, data_dir).collect()
    )
    registry = Registry.in_folder(spark, data_dir)
    versions_df = changed(
        registry.versions, "churn-v1", "objective", "'reg:squarederror'"
    )
    versions_df = changed(
        versions_df, "churn-v2", "feature_names", "slice(feature_names, 1, 2)"
    )
    nodes_df = changed(registry.nodes, "tier-v1", "class_no", "4", "tree_no = 0")
    nodes_df = changed(
        nodes_df, "spend-v1", "left_node", "right_node", "tree_no = 1 AND node_no = 0"
    )
    problems_by_model = {
        row.model_ref: row.problems
        for row in validate_models(versions_df, nodes_df).collect()
        if row.problems
    }
    assert problems_by_model == {
        "churn-v1": ["objective"],
        "churn-v2": ["features"],
        "tier-v1": ["classes"],
        "spend-v1": ["trees"],
    }
    for model_ref in problems_by_model:
        with pytest.raises(JobError):
            Registry(versions_df, nodes_df).load(*model_ref.split("-"))
