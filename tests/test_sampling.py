"""Tests that splits, samples and class quotas have the expected sizes and are deterministic by key."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, expr

from coppice.errors import JobError
from coppice.operators.splitting import (
    SplitRatios,
    assign_folds,
    random_split,
    split_by_time,
)
from coppice.queries import sampling
from coppice.queries.shared_sql import first_row_per_entity_sql
from coppice.queries.tables import TIER_LABELS
from tests.helpers import assert_split_sizes, records, run_sql


@pytest.fixture(scope="module")
def entities(data_dir):
    return {
        row["entity_id"]: row
        for row in run_sql(
            f"SELECT entity_id, row_id, tier FROM {first_row_per_entity_sql()}",
            data_dir,
        )
    }


@pytest.mark.parametrize("size", [0, 1, 7, 90])
def test_split_sizes_are_exact_for_any_row_count(spark, size):
    assert_split_sizes(
        [row.split_name for row in random_split(spark.range(size), "id").collect()]
    )


def test_random_split_depends_on_seed_but_not_row_order(spark):
    def collect_split(df, seed):
        return sorted(random_split(df, "id", seed=seed).collect())

    df = spark.range(500).select(col("id").cast("string"))
    assert (
        collect_split(df, 1)
        == collect_split(df.repartition(7).sortWithinPartitions(desc("id")), 1 + 2**32)
        != collect_split(df, 2)
    )


@pytest.mark.parametrize(
    ("ratios", "sizes"),
    [
        ((0.75, 0, 0.25), {"train": 7, "test": 3}),
        ((0.75, 0.25, 0), {"train": 7, "validation": 3}),
        ((1, 0, 0), {"train": 10}),
    ],
)
def test_split_with_zero_ratio_is_empty(spark, ratios, sizes):
    assert (
        Counter(
            row.split_name
            for row in random_split(
                spark.range(10), "id", SplitRatios(*ratios)
            ).collect()
        )
        == sizes
    )


@pytest.mark.parametrize(
    "ratios",
    [(0.8, 0.3, -0.1), (0.5, 0.2, 0.2), (0, 0.5, 0.5), (float("nan"), 0.5, 0.5)],
)
def test_rejects_invalid_split_ratios(ratios):
    with pytest.raises(JobError):
        SplitRatios(*ratios)


def test_time_split_breaks_ties_by_key_and_sorts_nulls_first(spark, as_on_a_cluster):
    timestamp_expr = expr("IF(id < 20, timestamp_ntz'2025-03-30 02:30:00', NULL)")
    split_by_id = dict(
        split_by_time(spark.range(100).withColumn("at", timestamp_expr), "id", "at")
        .select("id", "split_name")
        .collect()
    )
    assert [split_by_id[key] for key in [*range(20, 100), *range(20)]] == [
        "train"
    ] * 70 + ["validation"] * 15 + ["test"] * 15


def test_stratified_split_is_exact_with_too_many_classes_to_inline_in_plan(
    spark, as_on_a_cluster
):
    df = spark.range(6_000).withColumn("kind", expr("IF(id % 2 = 0, NULL, id % 197)"))
    splits_by_class = defaultdict(list)
    for row in random_split(df, "id", stratify_by="kind").collect():
        splits_by_class[row.kind].append(row.split_name)
    assert len(splits_by_class) == 198 and len(splits_by_class[None]) == 3_000
    for split_names in splits_by_class.values():
        assert_split_sizes(split_names)


@pytest.mark.parametrize("size", [3, 103])
def test_fold_sizes_differ_by_at_most_one(spark, size):
    counts = Counter(
        row.fold_no for row in assign_folds(spark.range(size), "id", 5).collect()
    )
    fold_sizes = [counts[fold] for fold in range(5)]
    assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) == 1


def test_random_split_covers_all_source_entities_and_writes_counts(
    spark, data_dir, entities, tmp_path
):
    rows = sorted(
        records(sampling.split_random(spark, data_dir, str(tmp_path))),
        key=lambda row: row["entity_id"],
    )
    assert {row["entity_id"]: row["row_id"] for row in rows} == {
        key: row["row_id"] for key, row in entities.items()
    }
    split_names = [row["split_name"] for row in rows]
    assert_split_sizes(split_names)
    assert split_names[: len(split_names) // 2].count("train") / (
        len(split_names) // 2
    ) == pytest.approx(0.7, abs=0.05)
    assert json.loads((tmp_path / "counts.json").read_text()) == {
        "total": len(entities),
        **Counter(split_names),
    }


def test_stratified_split_is_exact_in_every_class(
    spark, data_dir, entities, as_on_a_cluster
):
    splits_by_tier = defaultdict(list)
    for row in records(sampling.split_stratified(spark, data_dir)):
        splits_by_tier[row["tier"]].append(row["split_name"])
    assert {
        tier: len(split_names) for tier, split_names in splits_by_tier.items()
    } == Counter(row["tier"] for row in entities.values())
    assert None in splits_by_tier
    for split_names in splits_by_tier.values():
        assert_split_sizes(split_names)


def test_quota_sampling_caps_each_class_at_its_quota(spark, data_dir, entities):
    rows = records(sampling.class_quota_sample(spark, data_dir))
    class_counts = Counter(r["tier"] for r in entities.values())
    entity_count = len(entities)
    quotas = {
        "basic": entity_count // 10,
        "plus": entity_count // 8,
        "élite": entity_count // 5,
    }
    assert Counter(row["tier"] for row in rows) == {
        tier: min(quota, class_counts[tier]) for tier, quota in quotas.items()
    }
    assert all(entities[row["entity_id"]] == row for row in rows)


def test_sample_size_approximates_ratio_and_respects_limit(spark, data_dir):
    row_count = run_sql(
        "SELECT count(DISTINCT row_id) AS n FROM feature_rows", data_dir
    )[0]["n"]
    sampled_ids = [
        row["row_id"] for row in records(sampling.sample_ratio(spark, data_dir))
    ]
    limited_ids = [
        row["row_id"]
        for row in records(sampling.sample_ratio(spark, data_dir, limit=100))
    ]
    assert (
        len(set(sampled_ids))
        == len(sampled_ids)
        == pytest.approx(row_count / 4, abs=2.2 * row_count**0.5)
    )
    assert len(limited_ids) == 100 and set(limited_ids) < set(sampled_ids)
    for invalid_kwargs in ({"percent": 0}, {"percent": 100}, {"limit": 0}):
        with pytest.raises(JobError):
            sampling.sample_ratio(spark, data_dir, **invalid_kwargs)


def test_random_oversampling_balances_classes(spark, data_dir, entities):
    rows = records(sampling.oversample_random(spark, data_dir))
    class_counts = Counter(
        row["tier"] for row in entities.values() if row["tier"] in TIER_LABELS
    )
    assert Counter(row["tier"] for row in rows) == dict.fromkeys(
        TIER_LABELS, max(class_counts.values())
    )
    copies_by_entity = defaultdict(list)
    for row in rows:
        copies_by_entity[row["entity_id"]].append(row.pop("copy_no"))
        assert entities[row["entity_id"]] == row
    assert len(copies_by_entity) == sum(class_counts.values())
    assert all(
        sorted(copy_numbers) == list(range(len(copy_numbers)))
        for copy_numbers in copies_by_entity.values()
    )
