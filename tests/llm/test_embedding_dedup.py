from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from coppice.llm import queries, queries_sql
from coppice.llm.embedding_dedup import (
    GraphSettings,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from coppice.llm.hnsw import NO_NODE, Graph
from tests.helpers import assert_same_rows, read_rows, records, run_sql
from tests.llm.helpers import components, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    is_edge = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = components(ids.tolist(), ids[np.argwhere(np.triu(is_edge))].tolist())
    return sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, is_edge.sum(1))
    )


def results(df):
    return [tuple(row[:4]) for row in df.orderBy("vec_id").collect()]


@pytest.mark.parametrize("shard_size", [25_000, 250])
def test_edges_and_components_match_brute_force(spark, as_on_a_cluster, shard_size):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1200, 32))
    angles = 0.15 * np.arange(30)[:, None]
    perturbed = base[:300] + rng.uniform(0.05, 0.3, (300, 1)) * rng.normal(
        size=(300, 32)
    )
    dense_cluster = rng.normal(size=32) + 0.13 * rng.normal(size=(600, 32))
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [
            base,
            perturbed,
            dense_cluster,
            3 * base[:20],
            np.repeat(base[:2], 40, axis=0),
            chain,
        ]
    )
    labels = np.append(
        rng.random(len(vectors) - len(chain)) < 0.2, np.zeros(len(chain))
    ).astype(int)
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )
    actual = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA),
        settings=GraphSettings(shard_size=shard_size),
    )
    assert results(actual) == brute_force_dedup(rows)


def test_job_matches_brute_force(spark, data_dir):
    rows = [tuple(row.values()) for row in read_rows(data_dir, "embeddings")]
    assert results(
        queries.near_duplicate_vectors(spark, data_dir)
    ) == brute_force_dedup(rows)


def test_job_matches_reference_sql(spark, large_data_dir):
    actual = queries.near_duplicate_vectors(spark, large_data_dir).drop(
        "beam", "recall"
    )
    assert_same_rows(
        records(actual), run_sql(queries_sql.NEAR_DUPLICATE_VECTORS, large_data_dir)
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    actual = find_near_duplicate_vectors(
        table(spark, [(None, [1.0, 0.0], 1), *rows], EMBEDDINGS_SCHEMA)
    )
    assert results(actual) == [
        (None, 0, None, True),
        *((row[0], 0, row[0], True) for row in rows),
    ]


def test_handles_ties_duplicates_extreme_magnitudes_and_conflicting_columns(spark):
    rows = [
        (1, [4.0, 0.0], 1),
        (1, [4.0, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [0.0, -1e300], 1),
        (4, [0.0, -1e-300], 1),
    ]
    rows = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "id", "vector", "node", "kept", "space"
    )
    assert Counter(results(find_near_duplicate_vectors(rows, threshold=0.6))) == {
        (1, 2, 1, True): 2,
        (2, 2, 1, False): 1,
        (3, 1, 3, True): 1,
        (4, 1, 3, False): 1,
    }


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_hnsw_graph_has_decreasing_layer_sizes_and_finds_near_duplicates():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(3000, 48))).astype(np.float32)
    graph = Graph.build(vectors, degree=16, beam=48)
    assert [layer.shape for layer in graph.layers] == [(3000, 32), (188, 16), (12, 16)]
    assert all(
        layer.max() < len(layer) and (layer[:, 0] != NO_NODE).all()
        for layer in graph.layers
    )
    _, nodes = graph.search(
        l2_normalize(vectors[-500:] + 0.02 * rng.normal(size=(500, 48))).astype(
            np.float32
        ),
        beam=32,
    )
    assert (nodes[:, 0] == np.arange(2500, 3000)).mean() >= 0.99


def test_tuning_increases_beam_width_for_low_recall_graph():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(2000, 48))).astype(
        np.float32
    )
    graph = Graph.build(vectors, degree=4, beam=8)
    settings = GraphSettings(
        first_beam=2, widest_beam=2000, recall=0.95, audit_queries=200
    )
    beam, recall = tune_beam_width(graph, vectors, 0.98, settings)
    assert 2 < beam < 2000 and recall >= 0.95
    assert tune_beam_width(graph, vectors, 0.98, replace(settings, widest_beam=4)) == (
        2000,
        1,
    )
    held_out = np.arange(500, 1000)
    initial, tuned = (
        graph.within(vectors[held_out], 0.98, width)[np.arange(500), held_out]
        for width in (2, beam)
    )
    assert initial.mean() < 0.9 <= tuned.mean()
