"""Tests for distributed boosting: split finding, independence from data layout, early stopping and resuming."""

import gc
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from coppice.errors import JobError
from coppice.models import binning, boosting, growth
from coppice.models.binning import build_training_set
from coppice.models.booster import BoostingState, FitSpec, RoundMetrics
from coppice.models.boosting import BoostingJob, boost, run_boosting_jobs
from coppice.models.checkpoints import load_checkpoint, save_checkpoint
from coppice.models.edges import fit_cuts
from coppice.models.losses import Gamma, Loss, QuantileError, Tweedie
from coppice.models.params import BoostingParams
from coppice.models.tasks import BINARY, MULTICLASS, REGRESSION, Task
from coppice.models.trees import NODE_DTYPE, Ensemble, Tree
from coppice.models.tuning import (
    SearchBudget,
    ParamRange,
    grid_points,
    random_points,
    search,
)
from coppice.session import ship_package
from tests.helpers import auc, log_loss

THREE_CLASS_TASK = Task(MULTICLASS, 3)
PARAMS = BoostingParams(
    3, max_depth=3, subsample=0.8, colsample_bytree=0.8, reg_alpha=0.1
)


def training_set(spark, values, labels, task, order=None, max_bins=256):
    """Build a binned training set, holding out every fifth row for validation."""
    rows = [
        (i, values[i].tolist(), float(labels[i]), int(i % 5 == 0))
        for i in order or range(len(values))
    ]
    df = spark.createDataFrame(
        rows, "id bigint, feature_vector array<float>, label double, part int"
    )
    return build_training_set(df, "id", task, values.shape[1], max_bins)


def have_same_trees(first, second):
    left, right = first.ensemble, second.ensemble
    return (
        left.base_margins == right.base_margins and left.to_table() == right.to_table()
    )


@pytest.fixture(scope="module")
def values():
    """Feature matrix with missing values, infinities, and negated, constant and all-NaN columns."""
    rng = np.random.default_rng(5)
    features = rng.integers(0, 40, (600, 6)).astype(np.float32)
    features[rng.random(600) < 0.2, 0] = np.nan
    features[:9, 1] = [np.inf, -np.inf, np.inf] * 3
    features[:, 3], features[:, 4], features[:, 5] = -features[:, 2], 7, np.nan
    return features


@pytest.fixture(scope="module")
def classes(values):
    noise = np.random.default_rng(6).normal(0, 5, len(values))
    return np.isnan(values[:, 0]).astype(int) + (values[:, 2] + noise > 20)


@pytest.fixture(scope="module")
def data(spark, values, classes):
    return training_set(spark, values, classes, THREE_CLASS_TASK)


@pytest.fixture(scope="module")
def fitted(data):
    return boost(data, [FitSpec(PARAMS)])[0]


def exact_greedy_leaf_values(values, gradients, depth):
    """Return each row's leaf value under exact greedy split finding, with squared error and reg_lambda=1."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (mask.sum() + 1)

    candidate_masks = [
        np.where(np.isnan(column), missing_left, column < threshold)
        for column in values.T
        for threshold in np.unique(column[np.isfinite(column)])
        for missing_left in (False, True)
    ]
    left_mask = max(
        candidate_masks, key=lambda mask: node_score(mask) + node_score(~mask)
    )
    leaf_values = np.full(len(values), -gradients.sum() / (len(values) + 1))
    for mask in (left_mask, ~left_mask) if depth else ():
        leaf_values[mask] = exact_greedy_leaf_values(
            values[mask], gradients[mask], depth - 1
        )
    return leaf_values


def test_tree_matches_exact_greedy_reference(spark, values, classes):
    labels = classes * 10 + np.nan_to_num(values[:, 0])
    params = BoostingParams(1, max_depth=3, learning_rate=1)
    (result,) = boost(
        training_set(spark, values, labels, Task(REGRESSION)), [FitSpec(params)]
    )
    is_train = np.arange(len(values)) % 5 != 0
    expected = labels[is_train].mean() + exact_greedy_leaf_values(
        values[is_train], labels[is_train].mean() - labels[is_train], 3
    )
    assert result.ensemble.margins(values[is_train].T)[0] == pytest.approx(
        expected, abs=1e-4
    )


def test_trees_do_not_depend_on_row_order_or_partitions(spark, values, classes, fitted):
    reordered = training_set(
        spark, values, classes, THREE_CLASS_TASK, order=range(len(values) - 1, -1, -1)
    )
    assert have_same_trees(
        boost(
            replace(reordered, blocks=reordered.blocks.coalesce(1)), [FitSpec(PARAMS)]
        )[0],
        fitted,
    )


def test_validation_labels_do_not_affect_trees(spark, values, classes, fitted):
    modified_labels = np.where(np.arange(len(classes)) % 5 == 0, 2 - classes, classes)
    assert have_same_trees(
        boost(
            training_set(spark, values, modified_labels, THREE_CLASS_TASK),
            [FitSpec(PARAMS)],
        )[0],
        fitted,
    )


def test_histogram_budget_margin_caching_and_batched_fits_do_not_affect_trees(
    data, fitted, monkeypatch
):
    monkeypatch.setattr(
        boosting, "HISTOGRAM_BYTES_PER_PASS", 6 * 16 * data.bins.slot_count
    )
    monkeypatch.setattr(boosting, "ROUNDS_PER_STORE", 1)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    _, batched_result = boost(
        data, [FitSpec(BoostingParams(2, max_depth=1)), FitSpec(PARAMS)]
    )
    assert have_same_trees(batched_result, fitted)


def test_cache_eviction_does_not_affect_trees(spark, data, fitted, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_STORE", 1)
    assert have_same_trees(
        boost(data, [FitSpec(PARAMS)], lambda *_: spark.catalog.clearCache())[0], fitted
    )


def test_binning_large_dataset_in_place_does_not_affect_trees(
    spark, values, classes, fitted, monkeypatch
):
    monkeypatch.setattr(binning, "_MOST_VALUES", 10)
    assert have_same_trees(
        boost(
            training_set(spark, values, classes, THREE_CLASS_TASK), [FitSpec(PARAMS)]
        )[0],
        fitted,
    )


def test_batched_jobs_have_isolated_results_and_errors(
    spark, values, classes, data, fitted
):
    def failing_callback(model_no, state):
        raise KeyError(len(state.history))

    other_data = training_set(spark, values[:, :3], classes, Task(REGRESSION))
    fit_specs = [FitSpec(BoostingParams(7, max_depth=1))]
    outcomes = dict(
        run_boosting_jobs(
            [
                BoostingJob(other_data, fit_specs),
                BoostingJob(data, fit_specs, failing_callback),
                BoostingJob(data, [FitSpec(PARAMS)]),
            ]
        )
    )
    assert have_same_trees(
        *outcomes[0], *boost(other_data, fit_specs)
    ) and have_same_trees(*outcomes[2], fitted)
    assert isinstance(outcomes[1], KeyError) and outcomes[1].args == (1,)


def test_number_of_trees_evaluated_per_pass_is_bounded(data, monkeypatch):
    tree_counts = []
    original_sums = boosting._CachedBlocks.sums

    def spy_sums(blocks, passes):
        tree_counts.extend(
            len(step.recent)
            for pass_spec in passes.values()
            for step in pass_spec.steps
        )
        return original_sums(blocks, passes)

    monkeypatch.setattr(boosting._CachedBlocks, "sums", spy_sums)
    boost(data, [FitSpec(BoostingParams(16, max_depth=1))])
    assert (
        len(tree_counts) == 17
        and max(tree_counts) < boosting.ROUNDS_PER_STORE * THREE_CLASS_TASK.outputs
    )


def test_batched_training_set_is_partitioned_evenly_across_cores(spark, data):
    num_cores = spark.sparkContext.defaultParallelism
    replicated_df = data.blocks.withColumn(
        "copy", explode(sequence(lit(1), lit(4 * num_cores)))
    ).drop("copy")
    blocks = boosting._CachedBlocks(
        [replace(data, blocks=replicated_df), *[data] * num_cores]
    )
    partition_sizes = [
        count
        for _, count in blocks._of({0: None})
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    blocks.release()
    assert (
        sum(partition_sizes) == replicated_df.count()
        and max(partition_sizes) <= sum(partition_sizes) / num_cores + 2
    )


def test_decoding_blocks_excludes_worker_modules_from_gc(data):
    def check_gc_tracking(batches):
        for _ in boosting._decode_blocks(batches):
            yield pa.record_batch(
                {"is_scanned": [any(obj is np for obj in gc.get_objects())]}
            )

    result_df = data.blocks.withColumn("course", lit(0)).mapInArrow(
        check_gc_tracking, "is_scanned boolean"
    )
    assert {row.is_scanned for row in result_df.collect()} == {False}


def test_batched_split_search_matches_per_node_search(data, monkeypatch):
    fit_specs = [
        FitSpec(
            BoostingParams(
                1, max_depth=5, colsample_bynode=0.5, min_child_weight=0, reg_lambda=0
            )
        )
    ]
    (batched_result,) = boost(data, fit_specs)
    monkeypatch.setattr(growth, "_SLOTS_PER_SEARCH", 1)
    assert have_same_trees(*boost(data, fit_specs), batched_result)


@pytest.mark.parametrize("splits", [0, 15, 16, 200])
def test_vectorised_traversal_matches_row_by_row_traversal(values, splits):
    rng = np.random.default_rng(splits)
    nodes = np.array([(-1, 0, False, -1, 0, 0, 0)] * (2 * splits + 1), NODE_DTYPE)
    for left in range(1, len(nodes), 2):
        leaf = rng.choice(np.flatnonzero(nodes["feature_index"][:left] < 0))
        nodes[leaf] = (
            rng.integers(6),
            rng.choice([-np.inf, *range(40)]),
            rng.integers(2),
            left,
            0,
            0,
            0,
        )

    def find_leaf(row, node=0):
        feature, threshold, default_left, left, *_ = nodes[node]
        if feature < 0:
            return node
        return find_leaf(
            row,
            left
            + (
                not default_left
                if np.isnan(row[feature])
                else row[feature] >= threshold
            ),
        )

    assert Tree(0, nodes).leaves(values.T).tolist() == [
        find_leaf(row) for row in values
    ]
    assert Tree(0, nodes).leaves(values[:0].T).tolist() == []


def test_bin_edges_use_all_rows_and_give_frequent_value_its_own_bin(spark):
    feature_exprs = [
        "IF(id % 150000 = 7, 1, 0)",
        "IF(id % 333 = 0, id / 333 - 4000.5, 0)",
        "4000000 + id % 40 / 4",
        "pow(id / 3000000, 4)",
        "element_at(array(double('NaN'), double('inf'), NULL), int(id % 3) + 1)",
        "IF(id % 2 = 0, 0D, -0D)",
    ]
    vector_expr = (
        f"CAST(array({', '.join(feature_exprs)}) AS array<float>) AS feature_vector"
    )
    ship_package(spark)
    rare, sparse, narrow, skewed, *empty = fit_cuts(
        spark.range(3_000_000).selectExpr(vector_expr), len(feature_exprs), 255
    )
    assert rare.tolist() == [1] and narrow.tolist() == [
        4_000_000 + step / 4 for step in range(1, 40)
    ]
    assert len(sparse) > 240 and {0, 0.5} < set(sparse.tolist())
    assert (
        240 < len(skewed) < 255
        and np.diff(skewed.astype(float) ** 0.25, prepend=0, append=1).max() < 3 / 255
    )
    assert [cuts.tolist() for cuts in empty] == [[], []]


@pytest.fixture(scope="module")
def steps(spark):
    """Step-function dataset: feature values 0 to 3 map to labels 0, 2, 20 and 30, with four training rows each."""
    values = np.arange(20, dtype=np.float32)[:, None] % 4
    return training_set(
        spark,
        values,
        np.array([0, 2, 20, 30])[values[:, 0].astype(int)],
        Task(REGRESSION),
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [0, 2, 20, 30]),
        ({"max_leaves": 3}, [1, 1, 20, 30]),
        ({"max_leaves": 1}, [13, 13, 13, 13]),
        ({"max_delta_step": 12}, [1, 2, 20, 25]),
        ({"base_score": -10, "learning_rate": 0.5}, [-5, -4, 5, 10]),
        ({"max_depth": 1, "reg_lambda": 8}, [7, 7, 19, 19]),
        ({"max_depth": 1, "reg_alpha": 16}, [3, 3, 23, 23]),
        ({"gamma": 9}, [1, 1, 20, 30]),
    ],
)
def test_hyperparameters_produce_hand_computed_margins(steps, settings, expected):
    params = BoostingParams(1, max_depth=2, learning_rate=1, reg_lambda=0).updated(
        settings
    )
    margins = boost(steps, [FitSpec(params)])[0].ensemble.margins(
        np.float32([[0, 1, 2, 3]])
    )
    assert margins[0] == pytest.approx(expected)


def test_lossguide_policy_picks_highest_gain_splits_at_any_depth(spark):
    values = np.arange(30, dtype=np.float32)[:, None] % 6
    data = training_set(
        spark,
        values,
        np.array([0, 2, 100, 110, 130, 130])[values[:, 0].astype(int)],
        Task(REGRESSION),
    )
    params = BoostingParams(1, max_depth=3, learning_rate=1, reg_lambda=0, max_leaves=4)
    depthwise, lossguide = boost(
        data, [FitSpec(params), FitSpec(replace(params, grow_policy="lossguide"))]
    )
    assert depthwise.ensemble.margins(values[:6].T)[0] == pytest.approx(
        [0, 2, 105, 105, 130, 130], abs=1e-4
    )
    assert lossguide.ensemble.margins(values[:6].T)[0] == pytest.approx(
        [1, 1, 100, 110, 130, 130], abs=1e-4
    )


def test_features_are_sampled_per_tree_level_and_node(spark):
    values = np.random.default_rng(8).normal(size=(400, 4)).astype(np.float32)
    params = BoostingParams(1, max_depth=3)
    fit_specs = [
        FitSpec(params.updated({name: 0.25}))
        for name in ("colsample_bytree", "colsample_bylevel", "colsample_bynode")
    ]
    models = boost(
        training_set(spark, values, values.sum(axis=1), Task(REGRESSION)), fit_specs
    )
    by_tree, by_level, by_node = (
        model.ensemble.trees[0].nodes["feature_index"][:7].tolist() for model in models
    )
    assert len(set(by_tree)) == 1 < len(set(by_level))
    assert (
        len(set(by_level[1:3])) == len(set(by_level[3:])) == 1 < len(set(by_node[3:]))
    )


def test_quantile_loss_fits_global_base_margin_and_per_leaf_quantiles(spark):
    values = np.arange(1000, dtype=np.float32)[:, None] % 2
    labels = 4_000_000 + 100 * values[:, 0] + np.arange(1000) // 10
    data = training_set(
        spark, values, labels, Task(REGRESSION, loss=QuantileError(0.905))
    )
    (result,) = boost(data, [FitSpec(BoostingParams(3, max_depth=1, learning_rate=1))])
    assert result.ensemble.base_margins[0] == pytest.approx(4_000_180.5, abs=0.5)
    assert result.ensemble.margins(values[:2].T)[0] == pytest.approx(
        [4_000_090, 4_000_190], abs=0.5
    )


@pytest.mark.parametrize(
    "loss", [QuantileError(0.9), Gamma(), Tweedie(1), Tweedie(1.5)]
)
def test_gradients_and_hessians_match_finite_differences(loss):
    margins = np.array([-1.0, 0.5, 2.0])
    labels = np.array([3.0, 0.2, 9.0])
    eps = 1e-4
    loss_minus, loss_centre, loss_plus = (
        loss.of_rows(margins + shift, labels) for shift in (-eps, 0, eps)
    )
    gradients, hessians = loss.gradients(margins, labels)
    assert gradients == pytest.approx((loss_plus - loss_minus) / (2 * eps), rel=1e-5)
    assert loss.quantile or hessians == pytest.approx(
        (loss_plus - 2 * loss_centre + loss_minus) / eps**2, rel=1e-4
    )


def test_rejects_incompatible_objectives_and_settings():
    assert Task(REGRESSION).with_objective(None, {}).loss == Loss()
    for task_type, objective, settings in [
        (BINARY, "reg:tweedie", {}),
        (REGRESSION, "binary:logistic", {}),
        (REGRESSION, "reg:tweedie", {"quantile_alpha": 0.5}),
        (REGRESSION, "reg:quantileerror", {"quantile_alpha": 1}),
    ]:
        with pytest.raises(JobError):
            Task(task_type).with_objective(objective, settings)


def test_resuming_from_checkpoint_produces_same_trees(data, fitted, folder):
    feature_names = list("abcdef")
    save_checkpoint(
        folder,
        feature_names,
        data.bins,
        boost(data, [FitSpec(PARAMS.limited_to(1))])[0],
    )
    bins, restored_state = load_checkpoint(folder, feature_names)
    assert bins.cuts == data.bins.cuts
    assert have_same_trees(
        boost(data, [FitSpec(PARAMS, start=restored_state)])[0], fitted
    )
    with pytest.raises(JobError, match="other features"):
        load_checkpoint(folder, feature_names[::-1])


def test_early_stopping_and_per_round_metrics(spark, values, classes):
    labels = (classes > 0).astype(int)
    is_validation = np.arange(len(values)) % 5 == 0
    data = training_set(spark, values, labels, Task(BINARY, 2))
    params = BoostingParams(50, max_depth=4, learning_rate=1, early_stopping_rounds=2)
    (result,) = boost(data, [FitSpec(params)], with_auc=True)
    assert (
        len(result.history)
        == len(result.ensemble.trees)
        == result.best.round_no + 2
        < 50
    )
    probabilities = 1 / (
        1
        + np.exp(
            -result.as_of_best_round().ensemble.margins(values[is_validation].T)[0]
        )
    )
    assert result.best.validation["loss"] == pytest.approx(
        log_loss(labels[is_validation], probabilities)
    )
    assert result.best.validation["auc"] == pytest.approx(
        auc(labels[is_validation], probabilities), abs=1e-12
    )
    with pytest.raises(JobError, match="validation rows"):
        boost(data, [FitSpec(params, validation_parts=())])


def test_constant_features_predict_class_prior(spark):
    data = training_set(
        spark, np.zeros((125, 2), np.float32), np.arange(125) < 25, Task(BINARY, 2)
    )
    margin = (
        boost(data, [FitSpec(BoostingParams(2))])[0]
        .ensemble.margins(np.zeros((2, 1), np.float32))
        .item()
    )
    assert 1 / (1 + np.exp(-margin)) == pytest.approx(0.2)


def test_large_tree_predicts_correctly_after_table_round_trip(spark):
    values = np.random.default_rng(7).permutation(np.arange(250, dtype=np.float32))[
        :, None
    ]
    params = BoostingParams(1, max_depth=30, learning_rate=1, reg_lambda=0)
    (result,) = boost(
        training_set(spark, values, values[:, 0], Task(REGRESSION)), [FitSpec(params)]
    )
    restored = Ensemble.from_table(
        result.ensemble.to_table(), result.ensemble.base_margins
    )
    train_values = values[np.arange(250) % 5 != 0]
    assert len(restored.trees[0].nodes) > 256
    assert restored.margins(train_values.T)[0] == pytest.approx(
        train_values[:, 0], abs=1e-4
    )


@pytest.mark.parametrize(
    "given",
    [
        {"max_depth": 0},
        {"max_depth": 2.5},
        {"subsample": 1.5},
        {"eta": True},
        {"leaves": 4},
    ],
)
def test_rejects_invalid_or_unknown_parameters(given):
    with pytest.raises(JobError):
        BoostingParams().updated(given)


@pytest.mark.parametrize(
    "domain",
    [("leaves", 1, 2), ("max_depth", 2, 40), ("max_depth", 1.5, 3), ("gamma", 3, 2)],
)
def test_rejects_invalid_parameter_ranges(domain):
    with pytest.raises(JobError):
        ParamRange(*domain)


def test_grid_points_cover_range_and_random_points_are_unique():
    rates = [
        point["learning_rate"]
        for point in grid_points([ParamRange("learning_rate", 0.1, 0.7, step=0.2)])
    ]
    assert rates == [0.1, 0.3, 0.5, 0.7]
    assert sorted(
        point["max_depth"]
        for point in islice(random_points([ParamRange("max_depth", 2, 4)], 1), 9)
    ) == [2, 3, 4]


@pytest.mark.parametrize("parallelism", [1, 3, 8])
def test_search_stops_early_regardless_of_parallelism(parallelism):
    loss_by_depth = {1: 0.5, 2: 0.4, 3: 0.4, 4: 0.6, 5: 0.1}

    def fake_fit_all(fit_specs):
        return [
            BoostingState(
                Ensemble((0.0,)),
                (RoundMetrics(1, {}, {"loss": loss_by_depth[spec.params.max_depth]}),),
            )
            for spec in fit_specs
        ]

    result = search(
        fake_fit_all,
        BoostingParams(),
        grid_points([ParamRange("max_depth", 1, 5, 1)]),
        SearchBudget(9, 2, parallelism),
    )
    assert (len(result.trials), result.best.trial_no) == (4, 2)
