"""An approximate k-nearest-neighbour join over bounded-size buckets, with built-in recall estimation.

Points are ordered along several space-filling curves, each over a randomly rotated and shifted grid, and each ordering
is split into equal-size buckets. A query is compared with the points in its bucket in every ordering, and these
candidates are ranked by exact distance. A true neighbour is missed only if it never shares a bucket with the query,
which gets likelier as intrinsic dimensionality grows. A sample of queries is therefore also searched by brute force,
and orderings are added until the target recall is reached.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from coppice.functions.arrow import from_columns, to_lists, to_matrix
from coppice.operators.curves import SpaceFillingCurves, assign_buckets
from coppice.operators.skew import salted_join, min_shuffle_partitions
from coppice.session import checkpoint, ship_package

POINTS_PER_BUCKET = 4_096
NUM_CURVES = 8
TARGET_RECALL = 0.95
_RECALL_SAMPLE_SIZE = 512
_DISTANCE_BATCH_SIZE = 1 << 19
_GROUPS_PER_NEIGHBOUR = 32
_ROUNDING_TOLERANCE = 1e-13


def _vector_grouping_keys() -> list[Column]:
    """Return keys for grouping by vector. Spark sorts much faster when a numeric hash precedes the array."""
    return [xxhash64("vector"), col("vector")]


def in_buckets(
    query_vectors: DataFrame,
    points: DataFrame,
    dim: int,
    bucket_points: int,
    orders: int,
) -> DataFrame:
    """Union both inputs and emit each row per ``order`` with its ``bucket``. ``query_vectors`` has only ``vector``."""
    combined_df = points.unionByName(query_vectors, allowMissingColumns=True)
    min_max_exprs = (
        f"array({', '.join(f'{agg}(vector[{axis}])' for axis in range(dim))})"
        for agg in ("min", "max")
    )
    num_points, mins, maxs = points.selectExpr("count(*)", *min_max_exprs).first()
    num_buckets = math.ceil(num_points / bucket_points)
    if num_buckets <= orders:
        # With this few buckets, probing all of them in a single ordering costs no more and is exact.
        point_bucket = array(pmod(F.hash("id"), max(num_buckets, 1)))
        target_buckets = when(
            isnull("id"), sequence(lit(0), lit(max(num_buckets, 1) - 1))
        ).otherwise(point_bucket)
        return combined_df.withColumn("order", lit(0)).withColumn(
            "bucket", explode(target_buckets)
        )
    bucket_ids = assign_buckets(
        points,
        SpaceFillingCurves(np.array(mins), np.array(maxs), orders),
        num_points,
        num_buckets,
    )
    return combined_df.select("*", posexplode(bucket_ids).alias("order", "bucket"))


def _smallest_k_indices(rows: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's k smallest distances, sorted by row, distance and index."""
    order = np.lexsort((distances, rows))
    return order[np.arange(len(rows)) - rows[order].searchsorted(rows[order]) < k]


def _brute_force_knn(
    queries: np.ndarray, points: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return query indices, point indices and squared distances for each query's k nearest points.

    Each query's results are sorted by distance, then point index. A matrix product shortlists candidates, allowing
    for rounding error, and exact distances are computed only for those. Its rows need no sorting: the k-th smallest
    minimum over disjoint groups of points is an upper bound on the distance to the k-th nearest point.
    """
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    centre = np.median(points, axis=0) if len(points) else 0
    batch_size = max(1, _DISTANCE_BATCH_SIZE // (len(points) + 1))
    centred_points = points - centre
    squared_norms = np.square(centred_points).sum(axis=1)
    num_groups = min(len(points), _GROUPS_PER_NEIGHBOUR * k)
    for start in range(0, len(queries) if len(points) else 0, batch_size):
        query_batch = queries[start : start + batch_size] - centre
        bounds = (-2 * query_batch) @ centred_points.T
        bounds += squared_norms * (1 + _ROUNDING_TOLERANCE)
        minima = (
            bounds[:, : len(points) // num_groups * num_groups]
            .reshape(len(query_batch), -1, num_groups)
            .min(axis=1)
        )
        threshold = np.sort(minima)[
            :, min(k, num_groups) - 1
        ] + 2 * _ROUNDING_TOLERANCE * np.square(query_batch).sum(axis=1)
        bounds -= 2 * _ROUNDING_TOLERANCE * squared_norms
        query_idx, point_idx = np.divmod(
            np.flatnonzero(bounds <= threshold[:, None]), len(points)
        )
        distances = np.square(queries[start + query_idx] - points[point_idx]).sum(
            axis=1
        )
        top_k = _smallest_k_indices(query_idx, distances, k)
        results.append((start + query_idx[top_k], point_idx[top_k], distances[top_k]))
    return list(map(np.concatenate, zip(*results)))


def _bucketed_knn(
    query_vectors: DataFrame,
    points: DataFrame,
    k: int,
    dim: int,
    bucket_points: int,
    orders: int,
) -> DataFrame:
    """Return each query ``vector`` with its ``neighbours``, the k nearest points that share a bucket with it."""
    point_cols = points.columns

    def search_bucket(bucket: pa.Table) -> pa.Table:
        queries = bucket.filter(bucket["id"].is_null())["vector"]
        candidates = (
            bucket.filter(bucket["id"].is_valid()).select(point_cols).sort_by("id")
        )
        query_idx, point_idx, distances = _brute_force_knn(
            to_matrix(queries, dim), to_matrix(candidates["vector"], dim), k
        )
        matches = candidates.take(point_idx).add_column(
            0, "distance", pa.array(distances)
        )
        neighbours = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in matches.columns],
            matches.column_names,
        )
        return pa.table(
            {
                "vector": queries,
                "neighbours": to_lists(
                    neighbours, np.bincount(query_idx, minlength=len(queries))
                ),
            }
        )

    neighbour_schema = points.select(
        lit(0.0).alias("distance"), *point_cols
    ).schema.simpleString()
    bucketed_df = in_buckets(query_vectors, points, dim, bucket_points, orders)
    buckets = bucketed_df.repartition(
        min_shuffle_partitions(query_vectors.sparkSession), "order", "bucket"
    ).groupBy("order", "bucket")
    matches_df = buckets.applyInArrow(
        search_bucket, f"vector array<double>, neighbours array<{neighbour_schema}>"
    )
    ranked_df = matches_df.groupBy(_vector_grouping_keys()).agg(
        sort_array(flatten(collect_list("neighbours"))).alias("ranked")
    )
    # Duplicates are adjacent after sorting; array_distinct would compare every pair of candidates.
    deduplicated = F.filter(
        "ranked",
        lambda candidate, index: ~candidate.eqNullSafe(get("ranked", index - 1)),
    )
    return ranked_df.select("vector", F.slice(deduplicated, 1, k).alias("neighbours"))


def _exact_knn_radius(
    sample: DataFrame, points: DataFrame, k: int, dim: int
) -> DataFrame:
    """Compute the exact k-NN radius and neighbour count for each ``vector`` in a small sample.

    ``reach`` is the squared radius and ``due`` the number of neighbours, excluding the query itself.
    The points aren't shuffled: each partition emits only its k smallest distances per vector.
    """
    queries = to_matrix(sample.toArrow()["vector"], dim)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_idx = np.zeros(0, int)
        distances = np.zeros(0)
        for batch in batches:
            batch_query_idx, _, batch_distances = _brute_force_knn(
                queries, to_matrix(batch["vector"], dim), k
            )
            query_idx = np.append(query_idx, batch_query_idx)
            distances = np.append(distances, batch_distances)
            top_k = _smallest_k_indices(query_idx, distances, k)
            query_idx = query_idx[top_k]
            distances = distances[top_k]
        yield pa.record_batch(
            {"vector": from_columns(queries[query_idx].T), "distance": distances}
        )

    distances_df = points.select("vector").mapInArrow(
        search_partition, "vector array<double>, distance double"
    )
    rank = row_number().over(
        Window.partitionBy(_vector_grouping_keys()).orderBy("distance")
    )
    nearest_by_vector = (
        distances_df.withColumn("rank", rank).filter(col("rank") <= k).groupBy("vector")
    )
    return nearest_by_vector.agg(
        F.max("distance").alias("reach"), (count("*") - 1).alias("due")
    )


def _estimate_recall(knn_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Estimate recall on the ground-truth sample, matching neighbours by distance and excluding each query itself."""
    hits = "size(filter(neighbours, neighbour -> neighbour.distance <= reach)) - 1"
    return (
        knn_df.join(broadcast(ground_truth_df), "vector")
        .selectExpr(f"nvl(try_divide(sum({hits}), sum(due)), 1)")
        .first()[0]
    )


def _knn_with_target_recall(
    query_vectors: DataFrame,
    points: DataFrame,
    k: int,
    dim: int,
    bucket_points: int,
    orders: int,
    recall: float,
) -> DataFrame:
    """Run ``_bucketed_knn``, adding orderings until ``recall`` is met. With as many orderings as buckets it is exact."""
    num_buckets = math.ceil(points.count() / bucket_points)
    if recall and orders < num_buckets:
        sample = query_vectors.orderBy(xxhash64("vector")).limit(_RECALL_SAMPLE_SIZE)
        ground_truth_df = checkpoint(_exact_knn_radius(sample, points, k, dim))
        while orders < num_buckets:
            knn_df = checkpoint(
                _bucketed_knn(query_vectors, points, k, dim, bucket_points, orders)
            )
            if (
                estimated_recall := _estimate_recall(knn_df, ground_truth_df)
            ) >= recall:
                return knn_df
            # Each ordering has about the same miss rate. The margin covers distant neighbours, which are missed more often.
            orders = math.ceil(
                1.3
                * orders
                * math.log1p(-recall)
                / math.log1p(-max(estimated_recall, recall / 4))
            )
    return _bucketed_knn(query_vectors, points, k, dim, bucket_points, orders)


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    dim: int,
    bucket_points: int = POINTS_PER_BUCKET,
    orders: int = NUM_CURVES,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Add ``neighbours`` to ``queries``: the k nearest candidates other than the query, sorted by distance, then id.

    Both inputs need a unique ``id`` and a ``vector`` of ``dim`` finite doubles, and the queries must be a subset of the
    points. A query has ``orders * bucket_points`` candidates, and the result is exact for up to that many points. More
    are searched only if estimated recall is below ``recall``, so a ``recall`` of 0 gives a fixed cost per point.
    Each neighbour is a struct of its squared Euclidean ``distance`` and its columns in ``points``.
    """
    if not 0 <= recall < 1:
        raise ValueError("recall must lie in [0, 1)")
    ship_package(queries.sparkSession)
    # Among points with the same vector only the lowest ids can be neighbours, and identical queries share a result.
    duplicate_rank = row_number().over(
        Window.partitionBy(_vector_grouping_keys()).orderBy("id")
    )
    point_cols = ["id", *(name for name in points.columns if name != "id")]
    points = checkpoint(
        points.withColumn("_rank", duplicate_rank)
        .filter(col("_rank") <= k + 1)
        .select(*point_cols)
    )
    knn_df = _knn_with_target_recall(
        queries.select("vector").distinct(),
        points,
        k + 1,
        dim,
        bucket_points,
        orders,
        recall,
    )
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["id"] != col("id")
    )
    return salted_join(queries, knn_df, ["vector"], "inner", "id").withColumn(
        "neighbours", F.slice(other_neighbours, 1, k)
    )
