"""Compute bin edges from exact counts over all rows, independent of row order and partitioning.

The first pass counts each feature's values in 4,096 fixed ranges. Later passes refine only the ranges that have too
many rows for a bin and more than one distinct value; one refinement pass is typical. The amount of data collected to
the driver depends on the number of features and bins, not on the row count.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.arrow import to_columns
from coppice.functions.float_keys import KEY_BITS, from_sortable_keys, to_sortable_keys
from coppice.models.model import FEATURES

_INITIAL_RANGES = 4_096
_RANGES_PER_BIN = 4


class _Ranges(NamedTuple):
    """Disjoint, inclusive ranges of a feature's sortable keys, in ascending order, with a row count for each."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "_Ranges":
        return _Ranges(*(column[selector] for column in self))

    def cut_into(self, parts: np.ndarray) -> "_Ranges":
        """Split each range into ``parts`` equal-width subranges, at most one per key, with zeroed row counts."""
        spans = self.high - self.low + 1
        parts = np.minimum(parts, spans)
        index = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        low, spans, parts = (
            np.repeat(column, parts) for column in (self.low, spans, parts)
        )
        return _Ranges(
            low + index * spans // parts,
            low + (index + 1) * spans // parts - 1,
            np.zeros_like(low),
        )


def _aggregate_ranges(
    df: DataFrame, feature_ranges: Mapping[int, _Ranges]
) -> dict[int, _Ranges]:
    """Count finite values per feature and range. Return the non-empty ranges, narrowed to the observed min and max."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = [
            _Ranges(high.copy(), low.copy(), np.zeros_like(low))
            for low, high, _ in feature_ranges.values()
        ]
        for batch in batches:
            for ranges, acc, values in zip(
                feature_ranges.values(),
                accumulators,
                to_columns(batch[0], len(feature_ranges)),
            ):
                keys = np.sort(to_sortable_keys(values[np.isfinite(values)])).astype(
                    np.int64
                )
                starts = keys.searchsorted(ranges.low)
                ends = keys.searchsorted(ranges.high, "right")
                nonempty = np.flatnonzero(ends > starts)
                acc.low[nonempty] = np.minimum(
                    acc.low[nonempty], keys[starts[nonempty]]
                )
                acc.high[nonempty] = np.maximum(
                    acc.high[nonempty], keys[ends[nonempty] - 1]
                )
                acc.rows[nonempty] += (ends - starts)[nonempty]
        range_ids = [
            feature << KEY_BITS | ranges.low
            for feature, ranges in feature_ranges.items()
        ]
        merged = _Ranges(*map(np.concatenate, zip(*accumulators)))
        yield pa.record_batch(
            {"place": np.concatenate(range_ids), **merged._asdict()}
        ).filter(merged.rows > 0)

    values_df = df.selectExpr(
        f"array({', '.join(f'{FEATURES}[{feature}]' for feature in feature_ranges)})"
    )
    partial_df = values_df.mapInArrow(
        count_partition, "place bigint, low bigint, high bigint, rows bigint"
    )
    totals = (
        partial_df.groupBy("place")
        .agg(F.min("low"), F.max("high"), F.sum("rows"))
        .toArrow()
        .sort_by("place")
    )
    range_ids, *columns = (column.to_numpy() for column in totals.columns)
    features = range_ids >> KEY_BITS
    return {
        i: _Ranges(*columns).take(slice(*features.searchsorted([i, i + 1])))
        for i in feature_ranges
    }


def _rows_per_bin(row_counts: np.ndarray, max_bins: int) -> float:
    """Return the target row count per bin, with each range using at most two bins regardless of its row count."""
    top_counts = np.sort(row_counts)[::-1][: (max_bins - 1) // 2]
    remaining_rows = row_counts.sum() - np.append(0, np.cumsum(top_counts))
    return float(
        (remaining_rows / (max_bins - 2 * np.arange(len(remaining_rows)))).min()
    )


def _needs_refinement(ranges: _Ranges, max_bins: int) -> np.ndarray:
    has_spare_bins = len(ranges.rows) < max_bins
    return (ranges.low < ranges.high) & (
        has_spare_bins | (ranges.rows > 2 * _rows_per_bin(ranges.rows, max_bins))
    )


def _cuts(ranges: _Ranges, max_bins: int) -> np.ndarray:
    """Return the lower bound of every bin but the first. Very frequent values get their own bin; the rest share."""
    bin_indices = np.arange(len(ranges.rows))
    if len(bin_indices) > max_bins:
        widths = np.minimum(ranges.rows / _rows_per_bin(ranges.rows, max_bins), 2)
        bin_indices = np.floor(np.cumsum(widths) - widths / 2).clip(max=max_bins - 1)
    return from_sortable_keys(ranges.low[1:][np.diff(bin_indices) > 0])


def fit_cuts(df: DataFrame, num_features: int, max_bins: int) -> list[np.ndarray]:
    """Return the cut points that divide each feature's finite values into at most ``max_bins`` bins."""
    full_range = _Ranges(*np.array([[0], [(1 << KEY_BITS) - 1], [0]]))
    finalized = dict.fromkeys(range(num_features), full_range.take(slice(0)))
    pending = dict.fromkeys(
        range(num_features), full_range.cut_into(np.array([_INITIAL_RANGES]))
    )
    while pending:
        counted = _aggregate_ranges(df, pending)
        pending = {}
        for feature, subranges in counted.items():
            ranges = _Ranges(*map(np.concatenate, zip(finalized[feature], subranges)))
            ranges = ranges.take(np.argsort(ranges.low))
            should_refine = _needs_refinement(ranges, max_bins)
            finalized[feature], to_refine = ranges.take(~should_refine), ranges.take(
                should_refine
            )
            if should_refine.any():
                weights = to_refine.rows / to_refine.rows.sum() + 1 / len(
                    to_refine.rows
                )
                pending[feature] = to_refine.cut_into(
                    np.ceil(weights * _RANGES_PER_BIN * max_bins).astype(np.int64)
                )
    return [_cuts(finalized[feature], max_bins) for feature in range(num_features)]
