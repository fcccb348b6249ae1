"""Split texts into short overlapping fragments so that equal windows always fall in fragments with equal keys.

A window's anchor depends only on the window's own bytes: it is the substring that begins or ends with the window's
minimum-hash seed (a mod-minimiser; Groot Koerkamp and Pibiri, 2024). Consecutive windows usually share an anchor, and
each such run forms one fragment, keyed by a hash of the anchor. For 50-byte windows, anchors are 29 bytes long and a
fragment contains about 15 windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from coppice.llm.arrays import (
    from_byte_buffer,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

_SEED_BYTES = 7
_WINDOWS_PER_STEP = 1 << 15
MIN_WIDTH, MAX_WIDTH = 8, 4096


def _find_anchors(uint64_words: np.ndarray, width: int) -> tuple[np.ndarray, int]:
    """Return the anchor start offset for the window at each position, and the anchor length."""
    seeds_per_window = width - _SEED_BYTES + 1
    half = seeds_per_window // 2
    anchors = np.full(len(uint64_words), -1, np.int32)
    positions = np.arange(_WINDOWS_PER_STEP + seeds_per_window, dtype=np.int32)
    for start in range(0, len(uint64_words) - width + 1, _WINDOWS_PER_STEP):
        seeds = uint64_words[start : start + _WINDOWS_PER_STEP + seeds_per_window - 1]
        # The multiplier's zero low byte drops the eighth byte. The position in the low bits breaks ties to the left.
        minima = (seeds * 0x9E3779B97F4A7D00 >> 48 << 16).astype(np.int32) | positions[
            : len(seeds)
        ]
        covered = 1
        while step := min(covered, seeds_per_window - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minima &= 0xFFFF
        anchors[start : start + len(minima)] = (
            minima
            + start
            - np.int32(half) * (minima - positions[: len(minima)] >= half)
        )
    return anchors, half + _SEED_BYTES


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's start offset, window count and 64-bit key. Every window is in exactly one fragment."""
    uint64_words = sliding_uint64(data)
    anchors, anchor_bytes = _find_anchors(uint64_words, width)
    tail_lengths = np.diff(offsets).clip(max=width - 1)
    anchors[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    runs = run_offsets(anchors)
    has_anchor = anchors[runs[:-1]] >= 0
    starts = runs[:-1][has_anchor]
    keys = np.zeros(len(starts), np.uint64)
    anchors = anchors[starts].astype(np.intp)
    for byte_offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        keys = splitmix64(keys + uint64_words[anchors + byte_offset])
    return starts, np.diff(runs)[has_anchor], keys


def copy_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy short, possibly overlapping spans of ``data`` into an array of byte strings."""
    max_length = lengths.max(initial=0)
    padded = sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )[starts]
    return from_byte_buffer(
        padded[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def window_counts(strings: pa.Array, width: int) -> np.ndarray:
    return pc.binary_length(strings).to_numpy() - width + 1


@dataclass(frozen=True)
class Distinct:
    """Dictionary-encoded strings, with the smallest owner id for each distinct string.

    ``sources`` maps each distinct string to one of its input indices, and ``numbers`` maps each input string to its
    dictionary index.
    """

    strings: pa.Array
    owners: np.ndarray
    sources: np.ndarray
    numbers: np.ndarray
    is_later: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, owner_ids: np.ndarray) -> "Distinct":
        """Deduplicate ``strings``, preserving the order of first occurrence."""
        encoded = strings.dictionary_encode()
        codes = encoded.indices.to_numpy()
        source_indices = np.empty(len(encoded.dictionary), np.int64)
        source_indices[codes] = np.arange(len(codes))
        min_owner_ids = owner_ids[source_indices]
        np.minimum.at(min_owner_ids, codes, owner_ids)
        return cls(
            encoded.dictionary,
            min_owner_ids,
            source_indices,
            codes,
            owner_ids > min_owner_ids[codes],
        )

    def spread(self, is_duplicate: np.ndarray, width: int) -> np.ndarray:
        """Map per-window duplicate flags from the distinct strings back to the input strings.

        A window is a duplicate if it also occurs under a smaller id.
        """
        counts = window_counts(self.strings, width)
        starts = lengths_to_offsets(counts)[self.numbers]
        counts = counts[self.numbers]
        return is_duplicate[concat_ranges(starts, counts)] | np.repeat(
            self.is_later, counts
        )
