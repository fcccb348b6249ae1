"""Text column helpers and vectorized word tokenization for Arrow batches."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from coppice.functions.columns import named
from coppice.llm.arrays import slice_by_size, to_byte_buffer, hash_spans
from coppice.session import ship_package

SLICE_BYTES = 512 << 10
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

WHITESPACE = string.whitespace
WHITESPACE_AND_PUNCTUATION = string.whitespace + string.punctuation


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def slices_of(
    values: pa.Array, limit: int = SLICE_BYTES, overhead: int = _ROW_OVERHEAD_BYTES
) -> Iterator[slice]:
    """Split a string or list array into slices of about ``limit`` bytes or elements, never splitting a value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy() + overhead, limit)


def with_arrow_column(
    df: DataFrame,
    name: str,
    result_type: str,
    func: Callable[..., pa.Array],
    *inputs: Column,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the column ``name`` by calling ``func`` with one Arrow array per input column.

    Each batch is sliced by the value sizes of the first input, so a task's working memory depends on its longest value.
    This also caps the session's Arrow batches at 4 MB unless a limit is already set, because both the executor and its
    Python workers retain buffers sized for the largest batch they have processed.
    """

    @arrow_udf(result_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices_of(columns[0], slice_size):
                yield func(*(column[row_slice] for column in columns))
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    arguments = struct(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs))
    )
    return df.withColumn(name, apply_in_slices(arguments))


def ascii_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """Ordered word spans for a batch of texts.

    ``data`` holds the lowercased, newline-terminated texts, which start at ``byte_offsets``. Lowercasing preserves the
    number of code points. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITESPACE) -> "Words":
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", "\n"
        )
        return cls.in_bytes(*to_byte_buffer(terminated), separators)

    @classmethod
    def in_bytes(
        cls, data: np.ndarray, byte_offsets: np.ndarray, separators: str
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(ascii_mask(data, separators), prepend=True))
        starts = boundaries[::2].copy()
        return cls(
            data,
            byte_offsets,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, truncated to its first ``max_bytes`` bytes if given."""
        return hash_spans(self.data, self.starts, self.lengths.clip(max=max_bytes))
