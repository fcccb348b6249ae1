"""Sum per-partition numeric vectors, using tree aggregation when there are many partitions."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

MAX_COLLECTED_BYTES = 128 << 20
_CHUNK_VALUES = 1 << 16
_FAN_IN = 256
_SCHEMA = StructType().add("start", "long").add("lane", "long").add("sums", "binary")


def _add_chunks(chunks: pa.Table) -> pa.Table:
    sums = sum(np.frombuffer(chunk.as_buffer()) for chunk in chunks["sums"])
    return chunks.slice(0, 1).set_column(
        2, "sums", pa.array([sums.tobytes()], chunks.schema.field("sums").type)
    )


def sum_over_partitions(
    df: DataFrame,
    num_partitions: int,
    aggregate_partition: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]
    ],
    length: int,
    max_overlap: int | None = None,
    max_collected_bytes: int = MAX_COLLECTED_BYTES,
) -> np.ndarray:
    """Sum the segments that ``aggregate_partition`` returns for each partition into a vector of ``length`` doubles.

    A segment is an ``(offset, values)`` pair. Segments must cover identical or disjoint ranges, and at most
    ``max_overlap`` partitions may emit the same range. They are split into chunks and merged on the executors until
    the partial sums fit in ``max_collected_bytes``.
    """

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for offset, sums in aggregate_partition(batches):
            for start in range(0, len(sums), _CHUNK_VALUES):
                chunk = sums[start : start + _CHUNK_VALUES].tobytes()
                yield pa.record_batch(
                    {"start": [offset + start], "lane": [partition_id], "sums": [chunk]}
                )

    partial_sums_df = df.mapInArrow(emit_chunks, _SCHEMA)
    num_groups = num_partitions
    while (
        num_groups > 1
        and min(num_groups, max_overlap or num_groups) * length * 8
        > max_collected_bytes
    ):
        regrouped_df = partial_sums_df.withColumn("lane", expr(f"lane DIV {_FAN_IN}"))
        partial_sums_df = regrouped_df.groupBy("start", "lane").applyInArrow(
            _add_chunks, _SCHEMA
        )
        num_groups = math.ceil(num_groups / _FAN_IN)
    result = np.zeros(length)
    collected = partial_sums_df.toArrow()
    for start, chunk in zip(collected["start"].to_pylist(), collected["sums"]):
        values = np.frombuffer(chunk.as_buffer())
        result[start : start + len(values)] += values
    return result
