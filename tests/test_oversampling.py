"""Tests for the k-nearest-neighbour join and synthetic oversamplers against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_if, expr, isnull

from coppice.functions.arrow import from_columns
from coppice.operators import curves, neighbours
from coppice.operators.neighbours import (
    POINTS_PER_BUCKET,
    NUM_CURVES,
    in_buckets,
    nearest_neighbours,
)
from coppice.operators.oversampling import SYNTHETIC_METHODS, generate_synthetic_samples
from coppice.queries import sampling
from coppice.queries.shared_sql import first_row_per_entity_sql
from coppice.session import ship_package
from tests.helpers import records, run_sql

POINTS_SCHEMA = "id bigint, label int, vector array<double>"


def find_nearest_neighbours(vectors, query_idx, k):
    """Return the indices of the query vector's k nearest neighbours, excluding itself. Break ties by lowest index."""
    sorted_indices = np.argsort(
        np.square(vectors - vectors[query_idx]).sum(axis=1), kind="stable"
    )
    return sorted_indices[sorted_indices != query_idx][:k]


def test_knn_is_exact_across_cells_with_ties_and_duplicate_points(spark):
    vectors = np.random.default_rng(3).integers(-20, 20, (9_000, 3)).astype(float)
    vectors[::3] = [1, 2, 3]
    vectors[1] = [1e9, 0, 0]
    points_df = spark.createDataFrame(
        [(i, i % 2, vector) for i, vector in enumerate(vectors.tolist())], POINTS_SCHEMA
    )
    result = (
        nearest_neighbours(points_df.filter("id % 7 = 1"), points_df, 4, 3)
        .select("id", "neighbours.id")
        .collect()
    )
    assert dict(result) == {
        query_id: find_nearest_neighbours(vectors, query_id, 4).tolist()
        for query_id in range(1, 9_000, 7)
    }


def generate_gaussian_points(spark, num_points, num_dims):
    vectors = np.random.default_rng(num_dims).normal(size=(num_points, num_dims))
    return vectors, spark.createDataFrame(
        pa.table({"id": np.arange(num_points), "vector": from_columns(vectors.T)})
    )


@pytest.mark.parametrize("width", [8, 32])
def test_candidates_per_point_do_not_grow_with_dataset_size(spark, width):
    ship_package(spark)
    for num_points in (2_000, 20_000):
        _, points_df = generate_gaussian_points(spark, num_points, width)
        bucketed_df = in_buckets(
            points_df.select("vector"), points_df, width, bucket_points=200, orders=4
        )
        bucket_sizes = np.array(
            bucketed_df.groupBy("order", "bucket")
            .agg(count("id"), count_if(isnull("id")))
            .collect()
        )
        assert (
            bucket_sizes[:, 2].max() == 200
            and bucket_sizes[:, 2] @ bucket_sizes[:, 3] / num_points == 4 * 200
        )


def test_knn_has_high_recall_above_exact_search_threshold(spark):
    vectors, points_df = generate_gaussian_points(
        spark, 4 * NUM_CURVES * POINTS_PER_BUCKET, 8
    )
    result = (
        nearest_neighbours(points_df.filter("id % 400 = 0"), points_df, 5, 8)
        .select("id", "neighbours.id")
        .collect()
    )
    assert (
        np.mean(
            [
                np.isin(find_nearest_neighbours(vectors, query_id, 5), ids)
                for query_id, ids in result
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize("width, needs_more", [(3, False), (32, True)])
def test_curves_are_added_only_when_recall_is_too_low(
    spark, monkeypatch, width, needs_more
):
    curve_counts = []
    monkeypatch.setattr(
        neighbours,
        "in_buckets",
        lambda *args: curve_counts.append(args[-1]) or in_buckets(*args),
    )
    vectors, points_df = generate_gaussian_points(spark, 6_000, width)
    result = nearest_neighbours(
        points_df, points_df, 5, width, bucket_points=200, orders=4
    )
    result = result.filter("id % 10 = 0").select("id", "neighbours.id").collect()
    assert (
        np.mean(
            [
                np.isin(find_nearest_neighbours(vectors, query_id, 5), ids)
                for query_id, ids in result
            ]
        )
        >= 0.93
    )
    assert (curve_counts[-1] > 4) == needs_more


def test_recall_check_does_not_collect_candidates_from_every_bucket(spark, monkeypatch):
    curve_counts = []
    monkeypatch.setattr(
        neighbours,
        "in_buckets",
        lambda *args: curve_counts.append(args[-1]) or in_buckets(*args),
    )
    _, points_df = generate_gaussian_points(spark, 3_000, 2)
    assert (
        nearest_neighbours(
            points_df, points_df, 5, 2, bucket_points=100, orders=4
        ).count()
        == 3_000
    )
    assert curve_counts == [4]


def test_knn_radius_is_exact_across_partitions(spark):
    ship_package(spark)
    vectors, points_df = generate_gaussian_points(spark, 25_000, 4)
    sample_df = points_df.filter("id % 500 = 0").select("vector")
    result = neighbours._exact_knn_radius(
        sample_df, points_df.repartition(5, expr("id < 3")), 6, 4
    ).collect()
    assert {
        tuple(vector): (squared_radius, num_neighbours)
        for vector, squared_radius, num_neighbours in result
    } == {
        tuple(query): (np.sort(np.square(vectors - query).sum(axis=1))[5], 5)
        for query in vectors[::500]
    }


@pytest.mark.parametrize("id_type", [int, str])
def test_buckets_follow_exact_ranks_across_slices_and_tied_keys(
    spark, monkeypatch, id_type
):
    ship_package(spark)
    monkeypatch.setattr(curves, "SLICE_POINTS", 64)
    vectors = np.random.default_rng(5).integers(-9, 9, (1_003, 3)).astype(float)
    vectors[::3] = [1, 2, 3]
    ids = list(map(id_type, range(len(vectors))))
    arrow_vectors = from_columns(vectors.T)
    points_df = spark.createDataFrame(
        pa.table({"id": ids, "vector": arrow_vectors})
    ).repartition(3)
    expected = Counter()
    for curve_idx, keys in enumerate(
        curves.SpaceFillingCurves(vectors.min(axis=0), vectors.max(axis=0), 2).keys(
            arrow_vectors
        )
    ):
        sorted_indices = np.lexsort((ids, keys))
        for rank, point_idx in enumerate(sorted_indices):
            last_tied_rank = (
                keys[sorted_indices].searchsorted(keys[point_idx], "right") - 1
            )
            expected[
                curve_idx, ids[point_idx], rank * 21 // len(ids), *vectors[point_idx]
            ] += 1
            expected[
                curve_idx, None, last_tied_rank * 21 // len(ids), *vectors[point_idx]
            ] += 1
    bucketed_rows = in_buckets(
        points_df.select("vector"), points_df, 3, bucket_points=50, orders=2
    ).collect()
    assert (
        Counter((row.order, row.id, row.bucket, *row.vector) for row in bucketed_rows)
        == expected
    )


@pytest.mark.parametrize("method", SYNTHETIC_METHODS)
@pytest.mark.parametrize("minority", [0, 1])
def test_generates_no_samples_from_fewer_than_two_minority_points(
    spark, method, minority
):
    points_df = spark.createDataFrame(
        [(i, int(i < minority), [float(i)]) for i in range(8)], POINTS_SCHEMA
    )
    assert generate_synthetic_samples(points_df, 1, 5, method, 1).isEmpty()


@pytest.fixture(scope="module")
def fraud(data_dir):
    rows = run_sql(
        f"""SELECT entity_id, fraud, [f1, f2, f3, f4, f5, f6, f7, f8]::DOUBLE[] AS vector FROM {first_row_per_entity_sql()}
        WHERE fraud IN (0, 1) AND isfinite(f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8) ORDER BY entity_id""",
        data_dir,
    )
    return tuple(
        np.array([row[name] for row in rows])
        for name in ("entity_id", "fraud", "vector")
    )


def validate_and_count_synthetic_rows(rows, fraud):
    """Assert the invariants shared by all oversamplers and return the synthetic row count per minority point."""
    ids, labels, vectors = fraud
    ids, vectors = ids[labels == 1], vectors[labels == 1]
    assert len(rows) == (labels == 0).sum() - len(ids)
    assert np.mean([row["gap"] for row in rows]) == pytest.approx(0.5, abs=0.05)
    for row in rows:
        base_idx, neighbour_idx = np.searchsorted(
            ids, [row["base_id"], row["neighbour_id"]]
        )
        assert neighbour_idx in find_nearest_neighbours(vectors, base_idx, 5)
        assert np.allclose(
            row["features"],
            vectors[base_idx]
            + row["gap"] * (vectors[neighbour_idx] - vectors[base_idx]),
        )
    counts = Counter(row["base_id"] for row in rows)
    assert {(row["base_id"], row["copy_no"]) for row in rows} == {
        (b, n + 1) for b in counts for n in range(counts[b])
    }
    return np.array([counts[base_id] for base_id in ids])


def count_majority_neighbours(fraud, k):
    _, labels, vectors = fraud
    return np.array(
        [
            (labels[find_nearest_neighbours(vectors, i, k)] == 0).sum()
            for i in np.flatnonzero(labels == 1)
        ]
    )


def test_smote_samples_base_points_evenly_and_writes_balanced_dataset(
    spark, data_dir, fraud, tmp_path
):
    assert (
        np.ptp(
            validate_and_count_synthetic_rows(
                records(sampling.oversample_smote(spark, data_dir, str(tmp_path))),
                fraud,
            )
        )
        <= 1
    )
    class_counts = dict(
        spark.read.parquet(str(tmp_path / "balanced"))
        .groupBy("label")
        .count()
        .collect()
    )
    assert class_counts[0] == class_counts[1]


def test_borderline_smote_oversamples_only_borderline_points(spark, data_dir, fraud):
    counts = validate_and_count_synthetic_rows(
        records(sampling.oversample_borderline(spark, data_dir)), fraud
    )
    majority_counts = count_majority_neighbours(fraud, 10)
    assert np.array_equal(counts > 0, (majority_counts >= 5) & (majority_counts <= 9))
    assert np.ptp(counts[counts > 0]) <= 1


def test_adasyn_allocates_samples_in_proportion_to_weights(spark, data_dir, fraud):
    counts = validate_and_count_synthetic_rows(
        records(sampling.oversample_adasyn(spark, data_dir)), fraud
    )
    weights = count_majority_neighbours(fraud, 5)
    assert np.abs(counts - counts.sum() * weights / weights.sum()).max() < 1
