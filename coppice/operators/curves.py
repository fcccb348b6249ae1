"""Assign points to equal-sized buckets along space-filling curves without shuffling their vectors.

Points are ordered by curve key, then by ID. Only keys and IDs are shuffled, in blocks, to find the lower boundary
of each bucket. Rows are then assigned to buckets by binary search over those boundaries.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from coppice.functions.arrow import from_columns, to_lists, to_matrix
from coppice.operators.skew import min_shuffle_partitions

# Target number of points per slice, a contiguous range of a curve that is sorted as a unit.
SLICE_POINTS = 1 << 17
_SAMPLES_PER_SLICE = 16
_CURVE_DIMENSIONS, _CURVE_BITS = 16, 48
_CURVE_SORT_KEYS = [("key", "ascending"), ("id", "ascending")]


@dataclass(frozen=True)
class SpaceFillingCurves:
    """``orders`` Z-order curves over the box from ``low`` to ``high``, each on a randomly rotated and shifted grid."""

    low: np.ndarray
    high: np.ndarray
    orders: int

    def keys(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the vectors' Z-order keys for each curve: bit-interleaved grid coordinates, most significant first."""
        num_dims = len(self.low)
        centre = self.low / 2 + self.high / 2
        scale = 4 * np.linalg.norm(self.high / 2 - self.low / 2) or 1
        points = (to_matrix(vectors, num_dims) - centre) / scale
        for order in range(self.orders):
            rng = np.random.default_rng(order)
            axes = np.linalg.qr(
                rng.normal(size=(num_dims, min(num_dims, _CURVE_DIMENSIONS)))
            )[0]
            # Unlike a matrix product, this sum gives a row the same floating-point rounding in any batch.
            rotated = sum(
                column[:, None] * axis for column, axis in zip(points.T, axes)
            )
            grid_coords = (rotated + rng.uniform(0.25, 0.75, axes.shape[1])).clip(
                0, 1 - 1e-15
            ) * 2.0**64
            bits = np.unpackbits(
                grid_coords.astype(">u8")[:, :, None].view(np.uint8),
                axis=2,
                count=_CURVE_BITS,
            )
            packed = np.ascontiguousarray(
                np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
            )
            yield packed.view(f"S{packed.shape[1]}").ravel()


class _CurveBoundaries(NamedTuple):
    """Range boundaries on one curve, sorted by key and ID."""

    keys: np.ndarray
    ids: list

    def passed(self, keys: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Count the boundaries at or before each row. Null IDs sort last among equal keys."""
        positions = self.keys.searchsorted(keys, "right")
        tied = np.flatnonzero(self.keys[positions - 1] == keys if self.ids else [])
        for row, start, row_id in zip(
            tied, self.keys.searchsorted(keys[tied]), ids.take(tied).to_pylist()
        ):
            if row_id is not None:
                positions[row] = bisect_right(self.ids, row_id, start, positions[row])
        return positions


def _boundary_schema(points_df: DataFrame) -> StructType:
    return (
        StructType()
        .add("order", "long")
        .add("key", "binary")
        .add("id", points_df.schema["id"].dataType)
    )


def _build_boundary_table(order: int, keys: bytes, ids: pa.Array) -> pa.Table:
    """Build a table with one row per ID, unpacking its key from the concatenated fixed-width ``keys``."""
    key_array = pa.Array.from_buffers(
        pa.binary(len(keys) // len(ids)), len(ids), [None, pa.py_buffer(keys)]
    )
    return pa.table(
        {
            "order": np.full(len(ids), order),
            "key": key_array.cast(pa.binary()),
            "id": ids,
        }
    )


def _collect_boundaries(
    rows: DataFrame, orders: int, stride: int = 1
) -> list[_CurveBoundaries]:
    """Collect and sort rows on the driver, taking every ``stride``-th row of each curve as a boundary."""
    sorted_table = rows.toArrow().sort_by(_CURVE_SORT_KEYS)
    boundaries = []
    for order in range(orders):
        curve_table = sorted_table.filter(sorted_table["order"].to_numpy() == order)
        keys, ids = (
            curve_table[name].to_pylist()[stride - 1 :: stride]
            for name in ("key", "id")
        )
        boundaries.append(_CurveBoundaries(np.array(keys, bytes), ids))
    return boundaries


def _sample_slice_boundaries(
    points_df: DataFrame, curves: SpaceFillingCurves
) -> list[_CurveBoundaries]:
    """Sample slice boundaries about ``SLICE_POINTS`` apart. They distribute the sort and do not affect the buckets."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order, keys in enumerate(curves.keys(batch["vector"])):
                yield from _build_boundary_table(
                    order, keys.tobytes(), batch["id"]
                ).to_batches()

    sample_df = points_df.filter(
        pmod(xxhash64("id", "vector"), SLICE_POINTS // _SAMPLES_PER_SLICE) == 0
    )
    return _collect_boundaries(
        sample_df.mapInArrow(compute_keys, _boundary_schema(points_df)),
        curves.orders,
        _SAMPLES_PER_SLICE,
    )


def _compute_bucket_boundaries(
    points_df: DataFrame, curves: SpaceFillingCurves, count: int, buckets: int
) -> list[_CurveBoundaries]:
    """Compute the lower boundary of every bucket except the first, using exact global ranks."""
    slice_starts = _sample_slice_boundaries(points_df, curves)
    boundary_schema = _boundary_schema(points_df)
    schema = StructType.fromDDL(
        "order bigint, slice_no bigint, before bigint, keys binary"
    )
    schema = schema.add("ids", ArrayType(boundary_schema["id"].dataType))

    def to_blocks(
        order: int,
        slice_ids: np.ndarray,
        offsets: np.ndarray,
        keys: list[bytes],
        ids: pa.ListArray,
    ):
        return pa.record_batch(
            [np.full(len(slice_ids), order), slice_ids, offsets, keys, ids],
            schema.names,
        )

    def partition_by_slice(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_counts = [np.zeros(len(starts.ids) + 1, int) for starts in slice_starts]
        ids = None
        for batch in batches:
            ids = batch["id"]
            for order, keys in enumerate(curves.keys(batch["vector"])):
                slices = slice_starts[order].passed(keys, ids)
                sort_indices, (slice_ids, sizes) = np.argsort(slices), np.unique(
                    slices, return_counts=True
                )
                slice_counts[order][slice_ids] += sizes
                chunks = [
                    chunk.tobytes()
                    for chunk in np.split(keys[sort_indices], np.cumsum(sizes)[:-1])
                ]
                yield to_blocks(
                    order,
                    slice_ids,
                    np.zeros_like(sizes),
                    chunks,
                    to_lists(ids.take(sort_indices), sizes),
                )
        # Emit an empty block per slice with its rank offset: the number of this partition's points in earlier slices.
        for order, sizes in enumerate(slice_counts if ids is not None else ()):
            empty_ids = to_lists(ids[:0], np.zeros_like(sizes))
            yield to_blocks(
                order,
                np.arange(len(sizes)),
                np.cumsum(sizes) - sizes,
                [b""] * len(sizes),
                empty_ids,
            )

    def select_boundaries(blocks: pa.Table) -> pa.Table:
        ids = blocks["ids"].combine_chunks().flatten()
        offset = int(blocks["before"].to_numpy().sum())
        if not len(ids):
            return pa.table(
                {"order": blocks["order"][:0], "key": blocks["keys"][:0], "id": ids}
            )
        slice_table = _build_boundary_table(
            blocks["order"][0].as_py(), b"".join(blocks["keys"].to_pylist()), ids
        )
        previous, last = (
            max(rank - 1, 0) * buckets // count for rank in (offset, offset + len(ids))
        )
        indices = [
            (bucket * count + buckets - 1) // buckets - offset
            for bucket in range(previous + 1, last + 1)
        ]
        return slice_table.sort_by(_CURVE_SORT_KEYS).take(np.array(indices, int))

    blocks_df = points_df.mapInArrow(partition_by_slice, schema).repartition(
        min_shuffle_partitions(points_df.sparkSession), "order", "slice_no"
    )
    return _collect_boundaries(
        blocks_df.groupBy("order", "slice_no").applyInArrow(
            select_boundaries, boundary_schema
        ),
        curves.orders,
    )


def assign_buckets(
    points_df: DataFrame, curves: SpaceFillingCurves, count: int, buckets: int
) -> Column:
    """Return a column of bucket IDs, one per curve, dividing the ``count`` points evenly into ``buckets`` buckets.

    Rows need ``id`` and ``vector`` columns, as in ``points_df``. A row with a null ID gets the bucket of the last
    point at or before it on the curve.
    """
    boundaries = _compute_bucket_boundaries(
        points_df.select("id", "vector"), curves, count, buckets
    )

    @arrow_udf("array<bigint>")
    def get_bucket_ids(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return from_columns(
            np.array(
                [
                    starts.passed(keys, ids)
                    for starts, keys in zip(boundaries, curves.keys(vectors))
                ]
            )
        )

    return get_bucket_ids("id", "vector")
