"""Near-duplicate detection for embeddings using HNSW graphs.

Identical vectors are collapsed into one node. The nodes of each label are hash-partitioned into shards of bounded size,
and a graph is built per shard (see ``hnsw``). Each shard is then queried with its own nodes and with those of every
later shard. Cosine similarity is symmetric, so this covers each pair once. Each pair of shards (a tile) first measures
its recall against a brute-force scan on a sample of queries, doubling the beam width until it meets the target. Matches
are verified in double precision, and tiles emit link counts and spanning forests instead of individual pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from coppice.functions.arrow import to_lists, to_matrix
from coppice.functions.columns import holds, is_finite, named
from coppice.llm.components import LINK_COUNTS_SCHEMA, LinkAccumulator, with_components
from coppice.llm.hnsw import Graph, layer_sizes
from coppice.operators.skew import salted_join, min_shuffle_partitions
from coppice.session import checkpoint, ship_package

_NODE_SCHEMA = "space long, shard int, shards int, draw long, node long, copies long, vector array<double>"
_QUERY_BATCH_SIZE = 256
_FLOAT32_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build parameters, search beam widths and the target recall.

    Recall is measured on ``audit_queries`` of a tile's queries plus as many of the shard's own vectors, which must at
    least match themselves. It is the fraction of true links that a query finds, averaged over queries that have any.
    If ``widest_beam`` still misses the target, as it may around a very large cluster, the search falls back to a full
    scan of the shard. That is exact, and cheaper than wider searches, whose cost is quadratic in the beam width.
    """

    shard_size: int = 25_000
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 32
    widest_beam: int = 128
    recall: float = 0.998
    audit_queries: int = 512


def _normalise_vectors(nodes: pa.Table) -> np.ndarray:
    vectors = to_matrix(nodes["vector"], len(nodes["vector"][0]))
    # Scaling by a power of two is exact, and avoids overflow or underflow when the components are squared.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_graph(nodes: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a shard's graph and add each node's ``position`` and ``neighbours``, listed from the base layer up."""
    nodes = nodes.sort_by("draw")
    layers = Graph.build(
        _normalise_vectors(nodes).astype(np.float32),
        settings.degree,
        settings.build_beam,
    ).layers
    source_nodes = np.concatenate(
        [np.indices(layer.shape)[0].ravel() for layer in layers]
    )
    neighbours = np.concatenate([layer.ravel() for layer in layers])[
        np.argsort(source_nodes, kind="stable")
    ]
    nodes = nodes.append_column(
        "position", pa.array(np.arange(len(nodes), dtype=np.int32))
    )
    return nodes.append_column(
        "neighbours", to_lists(neighbours, np.bincount(source_nodes))
    )


def _load_graph(nodes: pa.Table, vectors: np.ndarray, degree: int) -> Graph:
    adjacency_lists = nodes["neighbours"].combine_chunks()
    layers = []
    for level, size in enumerate(layer_sizes(len(nodes), degree)):
        start = (level + 1) * degree if level else 0
        end = (level + 2) * degree
        layers.append(
            to_matrix(pc.list_slice(adjacency_lists[:size], start, end), end - start)
        )
    return Graph(vectors.astype(np.float32), layers)


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, settings: GraphSettings
) -> tuple[int, float]:
    """Double the beam width until recall meets the target, and return both. ``queries`` must be in random order."""
    sample = np.vstack(
        [queries[: settings.audit_queries], graph.vectors[-settings.audit_queries :]]
    )
    batches = np.split(sample, range(_QUERY_BATCH_SIZE, len(sample), _QUERY_BATCH_SIZE))
    ground_truth = [
        batch @ graph.vectors.T >= threshold - _FLOAT32_TOLERANCE for batch in batches
    ]
    num_expected, beam = (
        np.concatenate([is_match.sum(axis=1) for is_match in ground_truth]),
        settings.first_beam,
    )
    while True:
        hits = (
            graph.within(batch, _min_search_similarity(threshold), beam)
            for batch in batches
        )
        num_found = np.concatenate(
            [
                (is_hit & is_match).sum(axis=1)
                for is_hit, is_match in zip(hits, ground_truth)
            ]
        )
        recall = float(
            np.mean(num_found[num_expected > 0] / num_expected[num_expected > 0])
        )
        if recall >= settings.recall or beam >= len(graph.vectors):
            return beam, recall
        beam = 2 * beam if 2 * beam <= settings.widest_beam else len(graph.vectors)


def _min_search_similarity(threshold: float) -> float:
    """Relax the threshold for graph traversal, as some matches may only be reachable through nodes just below it."""
    return threshold - min(1 - threshold, 0.05) - 2 * _FLOAT32_TOLERANCE


def _search_tile(tile: pa.Table, threshold: float, settings: GraphSettings) -> pa.Table:
    tile = tile.sort_by([("shard", "ascending"), ("position", "ascending")])
    shards = tile["shard"].to_numpy()
    vectors = _normalise_vectors(tile)
    num_indexed = np.count_nonzero(shards == tile["low"][0].as_py())
    query_indices = np.flatnonzero(shards == tile["high"][0].as_py())
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    beam = 0
    recall = 1.0
    if num_indexed and len(query_indices):
        graph = _load_graph(tile[:num_indexed], vectors[:num_indexed], settings.degree)
        queries = vectors.astype(np.float32)
        beam, recall = tune_beam_width(
            graph, queries[query_indices], threshold, settings
        )
        for batch in np.split(
            query_indices,
            range(_QUERY_BATCH_SIZE, len(query_indices), _QUERY_BATCH_SIZE),
        ):
            is_hit = graph.within(
                queries[batch], _min_search_similarity(threshold), beam
            )
            hits = np.flatnonzero(is_hit.any(axis=0))
            is_link = (
                is_hit[:, hits]
                & (hits < batch[:, None])
                & (vectors[batch] @ vectors[hits].T >= threshold)
            )
            accumulator.add(batch, hits, is_link)
    metrics = {
        "beam": np.full(len(tile), beam, np.int32),
        "recall": np.full(len(tile), recall),
    }
    return pa.table(accumulator.columns() | metrics)


def _is_valid_vector(vector: Column) -> Column:
    return holds(
        forall(vector, is_finite) & exists(vector, lambda component: component != 0)
    )


def _build_graphs(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    num_shards = ceil(count("*") / settings.shard_size).cast("int").alias("shards")
    sharded = salted_join(
        nodes, nodes.groupBy("space").agg(num_shards), ["space"], "inner", "node"
    ).select(
        "space",
        pmod(F.hash("node", "vector"), "shards").alias("shard"),
        "shards",
        xxhash64("node", "vector").alias("draw"),
        "node",
        "copies",
        "vector",
    )
    by_shard = sharded.repartition(
        min_shuffle_partitions(nodes.sparkSession), "space", "shard"
    ).groupBy("space", "shard")
    schema = f"{_NODE_SCHEMA}, position int, neighbours array<int>"
    return by_shard.applyInArrow(
        lambda shard: _build_shard_graph(shard, settings), schema
    )


def _search_all_tiles(
    graphs: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    tiles = graphs.withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
    tiles = tiles.withColumns(
        {"low": least("shard", "other"), "high": greatest("shard", "other")}
    )
    keys = ["space", "low", "high"]
    by_tile = (
        tiles.drop("shards", "draw", "other")
        .repartition(min_shuffle_partitions(graphs.sparkSession), *keys)
        .groupBy(*keys)
    )
    schema = f"{LINK_COUNTS_SCHEMA}, beam int, recall double"
    return by_tile.applyInArrow(
        lambda tile: _search_tile(tile, threshold, settings), schema
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows linked directly; ``component_id``,
    the smallest id in the connected component; ``kept``, true for that id; and the maximum ``beam`` and minimum
    measured ``recall`` of the searches involving the vector. If ``label_column`` is None, labels are ignored.

    A row has no links if its id or label is null, or its vector is null, empty, zero or contains a null or
    non-finite component. Duplicate rows are linked to each other. Different vectors with the same id share their
    component and their links to other vectors. Empty input returns an empty result.
    """
    ship_package(embeddings.sparkSession)
    label = lit(0) if label_column is None else named(label_column)
    df = embeddings.select(
        named(id_column).cast("long"), label, named(vector_column).cast("array<double>")
    )
    df = df.toDF("id", "label", "vector")
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & _is_valid_vector(col("vector"))
    )
    valid = df.filter(is_valid).select(
        "id", xxhash64("label", F.size("vector")).alias("space"), "vector"
    )
    valid = valid.withColumn(
        "key", struct(*(xxhash64(lit(seed), "space", "vector") for seed in (0, 1)))
    )

    first_aggs = [first(name).alias(name) for name in ("space", "vector")]
    nodes = checkpoint(
        valid.groupBy("key").agg(
            F.min("id").alias("node"), count("*").alias("copies"), *first_aggs
        )
    )
    link_counts = checkpoint(
        _search_all_tiles(
            checkpoint(_build_graphs(nodes, settings)), threshold, settings
        )
    )
    metrics = link_counts.groupBy("node").agg(
        F.max("beam").alias("beam"), F.min("recall").alias("recall")
    )
    node_metrics = nodes.select("key", "node", "copies").join(metrics, "node")
    members = checkpoint(
        salted_join(
            valid.select("id", "key"), node_metrics, ["key"], "inner", "id"
        ).drop("key")
    )

    linked = with_components(members, link_counts).select(
        "id", "n_links", "component", "beam", "recall"
    )
    invalid = df.filter(~is_valid).selectExpr("id", "0L", "id", "NULL", "NULL")
    return linked.union(invalid).selectExpr(
        "id AS vec_id",
        "n_links",
        "component AS component_id",
        "id <=> component AS kept",
        "beam",
        "recall",
    )
