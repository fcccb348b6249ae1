"""Binned training data for boosting: one byte per value, in column-major blocks of a few thousand rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop

from coppice.functions.arrow import to_columns
from coppice.functions.columns import named
from coppice.functions.draws import draw
from coppice.models.edges import fit_cuts
from coppice.models.model import FEATURES
from coppice.models.tasks import Task
from coppice.session import checkpoint, ship_package

PART_COLUMN = "part"
BLOCK_SCHEMA = "bins binary, labels binary, parts binary, draws binary, margins binary"

# Bounds on values (rows x features) per partition: large enough to amortize per-pass task overhead,
# small enough to cache.
_MIN_VALUES_PER_PARTITION = 500_000
_MOST_VALUES = 128_000_000


class Block(NamedTuple):
    """A block of binned training rows. ``margins`` holds raw predictions from earlier trees and is initially empty."""

    bins: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    draws: np.ndarray
    margins: np.ndarray

    def encode(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in self._asdict().items()}
        )

    @classmethod
    def decode(cls, batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Block]:
        dtypes = (np.uint8, np.float64, np.uint8, np.uint64, np.float64)
        for batch in batches:
            for cells in zip(*(batch[name] for name in cls._fields)):
                bins, labels, parts, draws, margins = (
                    np.frombuffer(c.as_buffer(), t) for c, t in zip(cells, dtypes)
                )
                yield cls(
                    bins.reshape(-1, len(labels)),
                    labels,
                    parts,
                    draws,
                    margins.reshape(-1, len(labels)),
                )


@dataclass(frozen=True)
class Bins:
    """Ascending lower bin edges for each feature, starting at negative infinity. Bin 0 is reserved for missing values.

    Histograms concatenate the bins of all features, with one slot per bin.
    """

    edges: tuple[np.ndarray, ...]

    @classmethod
    def from_cuts(cls, cuts: Iterable[Sequence[float]]) -> Bins:
        return cls(
            tuple(
                np.array([-np.inf, *feature_cuts], np.float32) for feature_cuts in cuts
            )
        )

    @property
    def cuts(self) -> list[list[float]]:
        return [edges[1:].tolist() for edges in self.edges]

    @cached_property
    def first_slots(self) -> np.ndarray:
        """Each feature's start offset in the histogram, followed by the total slot count."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.edges)])

    @cached_property
    def feature_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.edges), dtype=np.int32), np.diff(self.first_slots)
        )

    def __reduce__(self):
        """Pickle only the edges, omitting cached properties, because the bins are sent to tasks on every pass."""
        return Bins, (self.edges,)

    @property
    def slot_count(self) -> int:
        return int(self.first_slots[-1])

    def assign(self, columns: np.ndarray) -> np.ndarray:
        binned = (
            edges.searchsorted(values, "right") * ~np.isnan(values)
            for edges, values in zip(self.edges, columns)
        )
        return np.array(list(binned), np.uint8)

    def lower_edges(self, bins: np.ndarray, features: Iterable[int]) -> np.ndarray:
        """Map bin indices to their lower edges for the given features.

        Trees that split on these edges give the same predictions for them as for the original values.
        """
        columns = np.empty(bins.shape, np.float32)
        for feature in features:
            np.append(np.float32(np.nan), self.edges[feature]).take(
                bins[feature], out=columns[feature], mode="clip"
            )
        return columns


class LabelSummary(NamedTuple):
    """Label statistics for one part (split or fold), or for one class within a part for classification tasks."""

    part: int
    rows: int
    mean: float
    deviation: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class TrainingSet:
    """Binned rows, each assigned to a numbered part such as a split or fold. Reusable across model fits."""

    task: Task
    bins: Bins
    blocks: DataFrame
    partitions: int
    labels: tuple[LabelSummary, ...]

    def rows_in(self, parts: Sequence[int] | None = None) -> int:
        return sum(
            summary.rows
            for summary in self.labels
            if parts is None or summary.part in parts
        )


def _summarise_labels(rows: DataFrame, task: Task) -> tuple[LabelSummary, ...]:
    groups = (
        rows.groupBy(PART_COLUMN, "label")
        if task.classifies
        else rows.groupBy(PART_COLUMN)
    )
    summaries = groups.agg(
        count("*"), avg("label"), stddev_pop("label"), F.min("label"), F.max("label")
    )
    return tuple(
        sorted(LabelSummary(*row) for row in summaries.drop("label").collect())
    )


def _repartition_if_small(rows: DataFrame, values: int) -> tuple[DataFrame, int]:
    """Repartition a small dataset evenly across the cores it needs; coalesce a large one to avoid a shuffle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if values > cores * _MOST_VALUES:
        n_partitions = math.ceil(values / _MOST_VALUES)
        return rows.coalesce(n_partitions), n_partitions
    n_partitions = max(2, min(cores, values // _MIN_VALUES_PER_PARTITION))
    return rows.repartition(n_partitions, "draw"), n_partitions


def build_training_set(
    rows: DataFrame,
    key: str,
    task: Task,
    n_features: int,
    bins: Bins | int = 256,
    bin_parts: Sequence[int] = (0,),
) -> TrainingSet:
    """Bin and checkpoint ``rows``, which must have a feature vector, a numeric ``label`` and a ``part`` number.

    ``bins`` is either precomputed bins or the number of bins to fit. Fitting uses exactly the rows in ``bin_parts``.
    """
    ship_package(rows.sparkSession)
    labels = _summarise_labels(rows, task)
    if not isinstance(bins, Bins):
        bins = Bins.from_cuts(
            fit_cuts(
                rows.filter(col(PART_COLUMN).isin(*bin_parts)), n_features, bins - 1
            )
        )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors, targets, parts, draws in (batch.columns for batch in batches):
            binned = bins.assign(to_columns(vectors, n_features))
            yield Block(
                binned,
                targets.to_numpy(),
                parts.to_numpy(),
                draws.to_numpy(),
                np.empty(0),
            ).encode()

    row_draw = draw("rows", 0, named(key)).alias("draw")
    selected = rows.select(
        FEATURES,
        col("label").cast("double"),
        col(PART_COLUMN).cast("tinyint"),
        row_draw,
    )
    partitioned, n_partitions = _repartition_if_small(
        selected, n_features * sum(summary.rows for summary in labels)
    )
    return TrainingSet(
        task,
        bins,
        checkpoint(partitioned.mapInArrow(to_blocks, BLOCK_SCHEMA)),
        n_partitions,
        labels,
    )
