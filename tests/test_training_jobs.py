"""Test that the built-in training jobs meet held-out quality thresholds and write the expected artifacts."""

import hashlib
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from coppice.models.bundle import load_model, published_files
from coppice.queries import modelling, training_jobs
from coppice.queries.shared_sql import first_row_per_entity_sql
from coppice.queries.tables import (
    COORDINATE_COLUMNS,
    MEASURE_COLUMNS,
    build_local_service,
    source_rows,
)
from tests.helpers import (
    assert_same_rows,
    assert_split_sizes,
    auc,
    log_loss,
    r_squared,
    records,
    run_sql,
)

CHURN_LABEL_FILTER = "churn IN ('stay', 'leave')"


def to_sorted_pandas(df, sort_key="entity_id"):
    return df.toArrow().to_pandas().sort_values(sort_key, ignore_index=True)


def entities(data_dir, condition):
    return pd.DataFrame(
        run_sql(
            f"SELECT * FROM {first_row_per_entity_sql(condition)} ORDER BY entity_id",
            data_dir,
        )
    )


def held_out(pdf):
    return pdf[pdf.split_name == "test"]


def read_report(workspace):
    (report_path,) = workspace.glob("runs/*/report.json")
    return json.loads(report_path.read_text())


def assert_churn_entities(actual, expected):
    assert actual.entity_id.tolist() == expected.entity_id.tolist()
    assert actual.label_code.tolist() == (expected.churn == "leave").tolist()


@pytest.mark.parametrize(
    ("job", "unseen"),
    [
        (training_jobs.train_binary_job, "split_name == 'test'"),
        (modelling.train_random_forest, "split_name == 'test'"),
        (modelling.cross_validate, "fold_no == 2"),
    ],
)
def test_holdout_predictions_ignore_row_order_and_holdout_labels(
    spark, small_data_dir, tmp_path, job, unseen
):
    before = to_sorted_pandas(job(spark, small_data_dir)).query(unseen)
    flipped_label = expr(
        "CASE churn WHEN 'stay' THEN 'leave' WHEN 'leave' THEN 'stay' END"
    )
    churn = when(
        col("entity_id").isin(before.entity_id.tolist()), flipped_label
    ).otherwise(col("churn"))
    changed_df = (
        source_rows(spark, small_data_dir)
        .withColumn("churn", churn)
        .repartition(3)
        .sortWithinPartitions("f2")
    )
    changed_df.write.parquet(str(tmp_path / "feature_rows.parquet"))
    after = to_sorted_pandas(job(spark, str(tmp_path))).query(unseen)
    assert after.entity_id.tolist() == before.entity_id.tolist()
    assert after.label_code.tolist() == (1 - before.label_code).tolist()
    assert after.probability.tolist() == before.probability.tolist()


def test_model_quality_on_large_dataset(spark, large_data_dir):
    churn = held_out(
        to_sorted_pandas(training_jobs.train_binary_job(spark, large_data_dir))
    )
    spend = held_out(
        to_sorted_pandas(training_jobs.train_regression_job(spark, large_data_dir))
    )
    assert auc(churn.label_code, churn.probability) >= 0.83
    assert r_squared(spend.next_spend, spend.prediction) >= 0.6


def test_pivot_job_trains_on_one_window_and_scores_the_next(
    spark, large_data_dir, tmp_path
):
    def totals_sql(first_month):
        pivot_keys = (
            (metric, first_month + offset)
            for metric in ("data", "calls", "texts")
            for offset in range(5)
        )
        return ", ".join(
            f"coalesce(sum(amount) FILTER (metric = '{m}' AND month = {n}), 0)"
            for m, n in pivot_keys
        )

    sql = f"""SELECT account_id, (count() FILTER (metric = 'data' AND month = 202506 AND amount >= 20) > 0)::INT
            AS label_code, [{totals_sql(202501)}] AS features, [{totals_sql(202502)}] AS next_features
        FROM (SELECT DISTINCT account_id FROM accounts) LEFT JOIN (
            SELECT DISTINCT *, strftime(read_at, '%Y%m')::INT AS month FROM meter_readings
            WHERE isfinite(amount) AND amount >= 0) USING (account_id)
        GROUP BY ALL"""
    result_df = training_jobs.train_pivot_job(spark, large_data_dir, str(tmp_path))
    pivoted = records(
        result_df.select("account_id", "label_code", "features", "next_features")
    )
    assert_same_rows(pivoted, run_sql(sql, large_data_dir))
    pdf = to_sorted_pandas(result_df, "account_id")
    assert_split_sizes(pdf.split_name)
    holdout = pdf[pdf.split_name != "train"]
    assert auc(holdout.label_code, holdout.probability) >= 0.83
    model = load_model(
        build_local_service(spark, large_data_dir, str(tmp_path)).model_folder(
            "models", "usage/v1/"
        )
    )
    margins = model.learner.margins(np.stack(pdf.next_features).T.astype(np.float32))
    assert model.pivot.periods == 5 and np.allclose(
        pdf.next_probability, model.task.probabilities(margins)[1]
    )


def test_constrained_trees_have_expected_covers_and_leaf_values(spark, large_data_dir):
    nodes = training_jobs.boosting_parameters(spark, large_data_dir).collect()
    pdf = entities(large_data_dir, CHURN_LABEL_FILTER)
    features = pdf[list(MEASURE_COLUMNS)].to_numpy(np.float32)
    labels = (pdf.churn == "leave").to_numpy()
    margins = np.full(len(pdf), np.log(0.2 / 0.8))
    leaf_counts = []
    for tree_no in range(10):
        tree = {node.node_no: node for node in nodes if node.tree_no == tree_no}
        probs = 1 / (1 + np.exp(-margins))
        level = [(tree[0], np.ones(len(pdf), bool))]
        for _ in range(7):
            assert len({node.feature_index for node, _ in level} - {-1}) <= 4
            level, parents = [], level
            for node, row_mask in parents:
                assert node.cover == pytest.approx(
                    (probs * (1 - probs))[row_mask].sum(), rel=1e-3
                )
                if node.feature_index < 0:
                    step = np.clip(
                        (labels - probs)[row_mask].sum() / (node.cover + 1), -0.7, 0.7
                    )
                    assert node.leaf_value == pytest.approx(0.3 * step, abs=1e-4)
                    margins[row_mask] += node.leaf_value
                else:
                    column = features[:, node.feature_index]
                    left = np.where(
                        np.isnan(column), node.default_left, column < node.split_value
                    )
                    level += [
                        (tree[node.left_node], row_mask & left),
                        (tree[node.right_node], row_mask & ~left),
                    ]
        assert not level
        leaf_counts.append((len(tree) + 1) // 2)
    ranks = pd.Series(margins).rank()[labels]
    assert (
        max(leaf_counts) == 24
        and (ranks.mean() - (len(ranks) + 1) / 2) / (~labels).sum() >= 0.79
    )


def test_objectives_meet_metric_thresholds_and_median_is_robust_to_outliers(
    spark, large_data_dir, tmp_path
):
    def pinball_loss(errors, quantile):
        return np.maximum(quantile * errors, (quantile - 1) * errors).mean()

    pdf = to_sorted_pandas(training_jobs.boosting_objectives(spark, large_data_dir))
    median, p90, tweedie = (held_out(group) for _, group in pdf.groupby("objective"))
    train = pdf.query("split_name == 'train' and objective == 'reg:tweedie'")
    baseline_mae = (median.next_spend - train.next_spend.median()).abs().mean()
    assert (median.next_spend - median.prediction).abs().mean() <= 0.72 * baseline_mae
    assert 0.8 <= (p90.prediction >= p90.next_spend).mean() <= 0.96
    baseline_pinball_loss = pinball_loss(
        p90.next_spend - train.next_spend.quantile(0.9), 0.9
    )
    assert (
        pinball_loss(p90.next_spend - p90.prediction, 0.9)
        <= 0.8 * baseline_pinball_loss
    )
    assert (
        tweedie.prediction.min() > 0
        and r_squared(tweedie.next_spend, tweedie.prediction) >= 0.45
    )

    is_outlier = col("entity_id").isin(
        train.entity_id.sample(frac=0.01, random_state=0).tolist()
    )
    spend_with_outliers = col("next_spend") * when(is_outlier, 1000).otherwise(1)
    changed_df = source_rows(spark, large_data_dir).withColumn(
        "next_spend", spend_with_outliers
    )
    changed_df.write.parquet(str(tmp_path / "feature_rows.parquet"))
    median = held_out(
        to_sorted_pandas(
            training_jobs.boosting_objectives(spark, str(tmp_path)).where(
                "objective LIKE '%abs%'"
            )
        )
    )
    assert (median.next_spend - median.prediction).abs().mean() <= 0.72 * baseline_mae


def test_regression_job_splits_chronologically(spark, data_dir):
    pdf = to_sorted_pandas(training_jobs.train_regression_job(spark, data_dir))
    expected = entities(data_dir, "isfinite(next_spend) AND observed_at IS NOT NULL")
    chronological_splits = pdf.split_name[
        expected.sort_values(["observed_at", "entity_id"]).index
    ]
    assert pdf.next_spend.tolist() == expected.next_spend.tolist()
    assert chronological_splits.map(
        {"train": 0, "validation": 1, "test": 2}
    ).is_monotonic_increasing
    assert_split_sizes(pdf.split_name)
    assert r_squared(held_out(pdf).next_spend, held_out(pdf).prediction) >= 0.5


def test_oversampling_balances_classes_with_missing_values_and_meets_recall_threshold(
    spark, data_dir, tmp_path
):
    pdf = to_sorted_pandas(
        training_jobs.train_oversampled_job(spark, data_dir, str(tmp_path))
    )
    model = load_model(
        build_local_service(spark, data_dir, str(tmp_path)).model_folder(
            "models", "fraud/v3/"
        )
    )
    assert (model.input_names, model.learner.base_margins) == (MEASURE_COLUMNS, (0,))
    assert (
        pdf.label_code.tolist() == entities(data_dir, "fraud IN (0, 1)").fraud.tolist()
    )
    holdout = pdf[pdf.split_name != "train"]
    assert auc(holdout.label_code, holdout.probability) >= 0.75
    assert (holdout[holdout.label_code == 1].probability >= 0.5).mean() > 0.5


def test_joined_job_stratifies_splits_and_publishes_preprocessor(
    spark, data_dir, tmp_path
):
    pdf = to_sorted_pandas(
        training_jobs.train_joined_tables(spark, data_dir, str(tmp_path))
    )
    assert_churn_entities(
        pdf,
        entities(
            data_dir,
            f"{CHURN_LABEL_FILTER} AND account_id IN (SELECT account_id FROM accounts)",
        ),
    )
    for _, group in pdf.groupby("label_code"):
        assert_split_sizes(group.split_name)
    assert auc(held_out(pdf).label_code, held_out(pdf).probability) >= 0.74
    paths = {
        file.path
        for file in published_files(read_report(tmp_path)["artifact_manifest"])
    }
    assert {"trees.parquet", "preprocessor/features.json"} < paths


def test_published_model_scores_latest_month(spark, data_dir):
    pdf = to_sorted_pandas(training_jobs.train_publish_score_job(spark, data_dir))
    sql = "SELECT coalesce(entity_id::VARCHAR, '') AS entity_id, churn FROM feature_rows WHERE stat_month = '202506'"
    june_pdf = pd.DataFrame(run_sql(sql, data_dir))
    assert pdf.entity_id.tolist() == sorted(june_pdf.entity_id)
    assert (pdf.pred_label == "leave").tolist() == (
        pdf.pred_probability >= 0.5
    ).tolist()
    labelled = (
        june_pdf.drop_duplicates("entity_id", keep=False)
        .query("churn in ('stay', 'leave')")
        .merge(pdf)
    )
    assert auc(labelled.churn == "leave", labelled.pred_probability) >= 0.75


def test_early_stopping_saves_best_round(spark, data_dir, folder):
    rounds = to_sorted_pandas(
        modelling.boosting_early_stop(spark, data_dir, folder.path), "round_no"
    )
    (best,) = rounds[rounds.is_best].itertuples()
    assert rounds.round_no.tolist() == list(range(1, min(best.round_no + 3, 30) + 1))
    assert (
        best.validation_loss == rounds.validation_loss.min() < 0.56
        and best.validation_auc >= 0.75
    )
    assert rounds.train_loss.is_monotonic_decreasing
    assert len(load_model(folder / "model").learner.trees) == best.round_no


def test_resumed_boosting_improves_on_its_checkpoint(spark, data_dir):
    pdf = to_sorted_pandas(modelling.boosting_resume(spark, data_dir))
    assert_churn_entities(pdf, entities(data_dir, CHURN_LABEL_FILTER))
    assert log_loss(pdf.label_code, pdf.probability) < log_loss(
        pdf.label_code, pdf.checkpoint_probability
    )
    assert auc(pdf.label_code, pdf.probability) >= 0.78


def test_grid_search(spark, data_dir):
    trials = to_sorted_pandas(modelling.tune_grid(spark, data_dir), "trial_no")
    assert list(zip(trials.max_depth, trials.learning_rate)) == [
        (depth, rate) for depth in (1, 2, 3) for rate in (0.1, 0.5)
    ]
    assert (
        trials[trials.is_best].validation_loss.item()
        == trials.validation_loss.min()
        < min(0.56, trials.validation_loss[0])
    )


def test_random_search(spark, data_dir):
    trials = to_sorted_pandas(modelling.tune_random(spark, data_dir), "trial_no")
    (best,) = trials[trials.is_best].itertuples()
    assert len(trials) == min(best.trial_no + 3, 8) and trials.learning_rate.is_unique
    assert (
        trials.max_depth.between(2, 4).all()
        and trials.learning_rate.between(0.2, 0.8).all()
    )
    assert best.validation_loss == trials.validation_loss.min() < 0.56


def test_cross_validation(spark, data_dir, tmp_path):
    pdf = to_sorted_pandas(modelling.cross_validate(spark, data_dir, str(tmp_path)))
    assert_churn_entities(pdf, entities(data_dir, CHURN_LABEL_FILTER))
    assert (
        np.ptp(pdf.fold_no.value_counts()) <= 1
        and auc(pdf.label_code, pdf.probability) >= 0.75
    )
    fold_aucs = [
        auc(fold.label_code, fold.probability) for _, fold in pdf.groupby("fold_no")
    ]
    assert json.loads((tmp_path / "folds.json").read_text())[
        "mean_auc"
    ] == pytest.approx(np.mean(fold_aucs))


def test_random_forest(spark, data_dir, folder):
    pdf = to_sorted_pandas(modelling.train_random_forest(spark, data_dir, folder.path))
    assert_split_sizes(pdf.split_name)
    test_auc = auc(held_out(pdf).label_code, held_out(pdf).probability)
    assert (folder / "test_metrics.json").read_json()["auc"] == pytest.approx(
        test_auc
    ) and test_auc >= 0.74
    assert load_model(folder / "model").input_names == MEASURE_COLUMNS


def test_random_forest_regression(spark, data_dir):
    holdout = held_out(
        to_sorted_pandas(modelling.train_random_forest_regression(spark, data_dir))
    )
    assert r_squared(holdout.next_spend, holdout.prediction) >= 0.45


def test_logistic_regression_matches_newtons_method(spark, data_dir):
    train = entities(data_dir, CHURN_LABEL_FILTER)
    features = (
        train[list(MEASURE_COLUMNS[:11])]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    design_matrix = np.c_[
        np.ones(len(features)),
        ((features - features.mean()) / features.std(ddof=0)).fillna(0),
    ]
    weights = np.zeros(12)
    penalty = np.diag([0] + [0.01] * 11) * len(design_matrix)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - (train.churn == "leave")) + penalty @ weights
        )
        weights -= np.linalg.solve(
            design_matrix.T * probs * (1 - probs) @ design_matrix + penalty, gradient
        )
    actual = dict(modelling.train_logistic(spark, data_dir).collect())
    assert actual == pytest.approx(
        dict(zip(["intercept", *features.columns], weights)), abs=1e-3
    )


def test_kmeans_finds_five_clusters(spark, data_dir):
    pdf = to_sorted_pandas(modelling.train_kmeans(spark, data_dir)).merge(
        entities(data_dir, "true")
    )
    points = pdf[list(COORDINATE_COLUMNS)]
    squared_centroid_distances = np.square(
        points - points.groupby(pdf.cluster_no).transform("mean")
    ).sum(axis=1)
    assert set(pdf.cluster_no) == set(range(5))
    assert (
        np.abs(
            np.sqrt(squared_centroid_distances) - np.sqrt(pdf.squared_distance)
        ).max()
        < 0.05
    )
    assert (
        pdf.squared_distance.sum()
        < 0.3 * np.square(points - points.mean()).to_numpy().sum()
    )
