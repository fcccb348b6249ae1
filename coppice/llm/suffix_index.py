"""Build the suffix array, Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many short strings.

Construction is column-wise: step ``j`` inserts each string's suffix of length ``j``. Each step reads the previous index
file sequentially while writing the next one, so memory holds only a few values per string and one chunk of rows. See
Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string collections" (2013), and
Cox et al., "Lightweight LCP construction for very large collections of strings" (2016).

If the suffix ``S`` was inserted with the preceding symbol ``c``, the rank of ``cS`` among the suffixes starting with
``c`` equals the rank of that ``c`` in the BWT (LF mapping). Its LCP with a neighbour is one more than the minimum LCP
between ``S`` and the nearest row on that side whose BWT symbol is also ``c``.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow.fs as pafs

from coppice.llm.arrays import lengths_to_offsets
from coppice.sources.location import get_executor_file_system

CHUNK_ROWS = 1 << 17
_ALPHABET = np.arange(256, dtype=np.uint8)


class IndexChunk(NamedTuple):
    """Consecutive rows of the index, one per suffix in sorted order. Equal suffixes are ordered by string index.

    ``symbols`` is the BWT: the byte before the suffix plus one, or 0 if the suffix is a whole string. ``common`` is the
    LCP length with the previous row, and ``starts`` is the suffix's offset in the strings' byte buffer.
    """

    symbols: np.ndarray
    common: np.ndarray
    starts: np.ndarray


class _Insertion(NamedTuple):
    """Rows to insert at ascending ``positions`` of the next index. ``below`` is each one's LCP with the next row."""

    positions: np.ndarray
    rows: IndexChunk
    below: np.ndarray


@contextmanager
def private_folder(parent_uri: str) -> Iterator[pafs.FileSystem]:
    """Create a temporary directory for a single task attempt, and delete it on exit."""
    fs = get_executor_file_system(parent_uri)
    temp_dir = f"index-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield pafs.SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)


def _read_and_delete_chunks(
    folder: pafs.FileSystem,
    file_name: str,
    chunk_sizes: list[int],
    template: IndexChunk,
) -> Iterator[IndexChunk]:
    """Yield the chunks of an index file, then delete the file."""
    with folder.open_input_stream(file_name) as stream:
        for size in chunk_sizes:
            yield IndexChunk(
                *(
                    np.frombuffer(
                        stream.read_buffer(size * column.itemsize), column.dtype
                    )
                    for column in template
                )
            )
    folder.delete_file(file_name)


def _merge_chunks(
    old_chunks: Iterable[IndexChunk], insertion: _Insertion, chunk_rows: int
) -> Iterator[tuple[IndexChunk, np.ndarray]]:
    """Merge new rows into the index, yielding each chunk with the positions of its inserted rows."""
    old_rows_before = insertion.positions - np.arange(len(insertion.positions))
    old_count = low = 0
    for old_chunk in old_chunks:
        high = np.searchsorted(
            old_rows_before, old_count + len(old_chunk.symbols), side="right"
        )
        new_positions = insertion.positions[low:high] - (old_count + low)
        is_old = np.ones(len(old_chunk.symbols) + len(new_positions), bool)
        is_old[new_positions] = False
        merged = IndexChunk(
            *(np.empty(len(is_old), column.dtype) for column in old_chunk)
        )
        for column, old_values, new_values in zip(merged, old_chunk, insertion.rows):
            column[is_old], column[new_positions] = old_values, new_values[low:high]
        has_next = new_positions < len(is_old) - 1
        merged.common[new_positions[has_next] + 1] = insertion.below[low:high][has_next]
        if low and old_rows_before[low - 1] == old_count:
            merged.common[0] = insertion.below[low - 1]
        size = math.ceil(len(is_old) / math.ceil(len(is_old) / chunk_rows))
        for start in range(0, len(is_old), size):
            in_chunk = slice(*np.searchsorted(new_positions, [start, start + size]))
            yield IndexChunk(
                *(column[start : start + size] for column in merged)
            ), new_positions[in_chunk] - start
        old_count = old_count + len(old_chunk.symbols)
        low = high


class _InsertionScanner:
    """Scan chunks as they are written to compute the rank and LCPs of each new row's next longer suffix.

    From earlier chunks, only the last row of each symbol is retained, along with the minimum LCP between those rows.
    """

    def __init__(self, count: int, length_dtype: np.dtype):
        self.ranks = np.zeros(count, np.int64)
        self.above = np.zeros(count, length_dtype)
        self.below = np.zeros(count, length_dtype)
        self.symbol_counts = np.zeros(len(_ALPHABET), np.int64)
        self._symbols = np.zeros(0, np.uint8)
        self._common = np.zeros(0, length_dtype)
        self._new = self._numbers = np.zeros(0, np.int64)
        self._seen = 0

    def read(self, chunk: IndexChunk, new_positions: np.ndarray) -> None:
        insertion_ids = np.concatenate(
            [self._numbers, np.arange(self._seen, self._seen + len(new_positions))]
        )
        self._seen += len(new_positions)
        new_positions = np.concatenate([self._new, new_positions + len(self._symbols)])
        symbols = np.concatenate([self._symbols, chunk.symbols])
        lcp = np.concatenate(
            [self._common, chunk.common, np.zeros(1, chunk.common.dtype)]
        )

        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=order), len(symbols)
        )
        sort_ranks = np.empty(len(symbols), np.int32)
        sort_ranks[order] = np.arange(len(symbols), dtype=np.int32)
        sort_ranks = sort_ranks[new_positions]
        new_symbols = symbols[new_positions].astype(np.intp)
        self.symbol_counts[self._symbols] -= 1
        self.ranks[insertion_ids] = (self.symbol_counts - bounds[:-1])[
            new_symbols
        ] + sort_ranks
        self.symbol_counts += np.diff(bounds)

        has_previous = sort_ranks > bounds[new_symbols]
        has_next = sort_ranks + 1 < bounds[new_symbols + 1]
        # Reverse the rows so that reduceat does not scan the gaps between consecutive rows' ranges.
        ranges = (
            np.stack(
                [
                    order[sort_ranks - has_previous],
                    new_positions,
                    order[sort_ranks + has_next],
                ],
                axis=1,
            )[::-1]
            + 1
        )
        extended_lcp = np.minimum.reduceat(lcp, ranges.ravel()).reshape(-1, 3)[::-1] + 1
        self.above[insertion_ids[has_previous]] = extended_lcp[has_previous, 0]
        self.below[insertion_ids[has_next]] = extended_lcp[has_next, 1]

        last_rows = np.sort(order[bounds[1:][np.diff(bounds) > 0] - 1])
        self._symbols, self._common = symbols[last_rows], np.minimum.reduceat(
            lcp[:-1], np.append(0, last_rows[:-1] + 1)
        )
        self._new, self._numbers = (
            np.searchsorted(last_rows, new_positions[~has_next]),
            insertion_ids[~has_next],
        )


def build_suffix_index(
    data: np.ndarray,
    offsets: np.ndarray,
    folder: pafs.FileSystem,
    chunk_rows: int = CHUNK_ROWS,
) -> Iterator[IndexChunk]:
    """Index one or more strings and return the chunks, empty suffixes first. ``data`` must not contain 0xFF."""
    n_strings = len(offsets) - 1
    lengths = np.diff(offsets)
    length_dtype = np.min_scalar_type(lengths.max() + 1)
    start_dtype = np.min_scalar_type(len(data))
    preceding_symbols = np.append(np.uint8(0), data + 1)

    def build_suffix_rows(
        string_ids: np.ndarray, length: int, lcp: np.ndarray
    ) -> IndexChunk:
        starts = offsets[string_ids + 1] - length
        return IndexChunk(
            preceding_symbols[starts] * (lengths[string_ids] > length),
            lcp,
            starts.astype(start_dtype),
        )

    string_ids = np.arange(n_strings)
    new_rows = build_suffix_rows(string_ids, 0, np.zeros(n_strings, length_dtype))
    chunks = [(new_rows, string_ids)]
    for length in range(1, lengths.max() + 2):
        scanner = _InsertionScanner(len(string_ids), length_dtype)
        chunk_sizes = []
        file_name = f"suffixes-under-{length}"
        with folder.open_output_stream(file_name) as stream:
            for chunk, new_positions in chunks:
                scanner.read(chunk, new_positions)
                chunk_sizes.append(len(chunk.symbols))
                stream.writelines(chunk)
        spilled_chunks = _read_and_delete_chunks(
            folder, file_name, chunk_sizes, new_rows
        )
        active = np.argsort(new_rows.symbols, kind="stable")[
            np.count_nonzero(new_rows.symbols == 0) :
        ]
        bucket_starts = lengths_to_offsets(
            np.append(n_strings, scanner.symbol_counts[1:])
        )
        positions = bucket_starts[new_rows.symbols[active]] + scanner.ranks[active]
        string_ids = string_ids[active]
        new_rows = build_suffix_rows(string_ids, length, scanner.above[active])
        chunks = _merge_chunks(
            spilled_chunks,
            _Insertion(positions, new_rows, scanner.below[active]),
            chunk_rows,
        )
    return spilled_chunks
