"""Single-pass Pearson correlation for all feature pairs, using the rows where both values are finite."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from coppice.functions.columns import quote_identifier, string_array_literal
from coppice.session import ship_package

# Guard against catastrophic cancellation: if a centred sum of squares falls below this fraction of the raw sum,
# recompute it on the pair's finite rows. Shifting by one of those n values keeps the ratio at least 1/n, so the
# recursion ends after one step.
_CANCELLATION_TOLERANCE = 1e-6
_BATCH_ROWS = 10_000


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (i, j) describes feature i over rows where features i and j are both finite."""

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _batch_moments(columns: np.ndarray) -> _Moments:
    is_finite = np.isfinite(columns)
    mask = is_finite.astype(np.float64)
    origin = np.where(
        is_finite.any(axis=1),
        columns[np.arange(len(columns)), is_finite.argmax(axis=1)],
        0,
    )[:, None]
    shifted = np.where(is_finite, columns - origin, 0)
    counts = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = np.square(shifted) @ mask.T
    offset = sums / np.maximum(counts, 1)
    moments = _Moments(
        counts,
        origin + offset,
        raw_squares - offset * sums,
        shifted @ shifted.T - offset * sums.T,
    )
    for i, j in np.argwhere(moments.squares < _CANCELLATION_TOLERANCE * raw_squares):
        pair_moments = _batch_moments(columns[[i, j]][:, is_finite[i] & is_finite[j]])
        for matrix, recomputed in zip(moments[1:], pair_moments[1:]):
            matrix[i, j], matrix[j, i] = recomputed[0, 1], recomputed[1, 0]
    return moments


def _merge(a: _Moments, b: _Moments) -> _Moments:
    """Merge moments with the Chan-Golub-LeVeque update, which keeps a constant feature's variance exactly zero."""
    counts = a.rows + b.rows
    delta = b.mean - a.mean
    b_fraction = b.rows / np.maximum(counts, 1)
    mean = np.where(a.rows > 0, a.mean + delta * b_fraction, b.mean)
    weight = a.rows * b_fraction
    return _Moments(
        counts,
        mean,
        a.squares + b.squares + delta**2 * weight,
        a.products + b.products + delta * delta.T * weight,
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )
    moments = (
        _batch_moments(
            np.stack([c.to_numpy(zero_copy_only=False) for c in chunk.columns])
        )
        for chunk in chunks
    )
    first = next(moments, None)
    if first is not None:
        counts, mean, squares, products = reduce(_merge, moments, first)
        a, b = np.nonzero(np.triu(counts))
        values = [
            counts[a, b].astype(np.int64),
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            [a, b, *values], names=["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
        )


def pairwise_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``pair_rows`` and ``correlation`` for each unordered feature pair.

    The correlation is null if either feature is constant on the pair's rows. Each partition reduces its rows to
    centred moments with matrix products, so only one summary per pair and partition is shuffled.
    """
    spark = df.sparkSession
    ship_package(spark)
    schema = "a bigint, b bigint, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"
    moments_df = df.selectExpr(
        *(f"double({quote_identifier(name)})" for name in features)
    ).mapInArrow(_partition_moments, schema)
    all_pairs_df = spark.range(len(features), numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id, {len(features) - 1})) AS b", "0L AS n"
    )
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    # Subtract the minimum partition mean so that all means are exactly 0 for a constant feature.
    shifted_df = moments_df.unionByName(
        all_pairs_df, allowMissingColumns=True
    ).withColumns(
        {
            mean_col: col(mean_col) - F.min(mean_col).over(pair_window)
            for mean_col in ("mean_a", "mean_b")
        }
    )

    def merge_centred_sums(within_col: str, x: str, y: str):
        between = F.sum(n * col(x) * col(y)) - try_divide(
            F.sum(n * col(x)) * F.sum(n * col(y)), F.sum(n)
        )
        return (F.sum(within_col) + between).alias(within_col)

    merged_df = shifted_df.groupBy("a", "b").agg(
        F.sum(n).alias("pair_rows"),
        merge_centred_sums("aa", "mean_a", "mean_a"),
        merge_centred_sums("bb", "mean_b", "mean_b"),
        merge_centred_sums("ab", "mean_a", "mean_b"),
    )
    feature_names = string_array_literal(features)
    coefficient = expr(
        "IF(aa > 0 AND bb > 0, IF(a = b, 1, greatest(-1, least(1, ab / sqrt(aa) / sqrt(bb)))), NULL)"
    )
    return merged_df.select(
        feature_names[col("a")].alias("feature_a"),
        feature_names[col("b")].alias("feature_b"),
        "pair_rows",
        coefficient.alias("correlation"),
    )
