"""MinHash LSH bands and exact intersection sizes for sets of word n-grams, computed locally within a task."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.functions.arrow import from_columns
from coppice.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    sums,
)
from coppice.llm.texts import Words, slices_of

SKETCH_TYPE = (
    "struct<set_key: struct<high: long, low: long>, size: long, bands: array<long>>"
)
_GRAMS_PER_PRODUCT = 1024
_PAIRS_PER_BATCH = 1 << 19
# Approximate number of matrix product cells that can be computed for the cost of counting one pair directly.
_PRODUCT_SPEED_UP = 1024


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any of the ``bands`` bands."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band (fewest false positives) that still reach ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                bands = (
                    1
                    if threshold == 1
                    else math.log1p(-recall) / math.log1p(-(threshold**rows))
                )
                return cls(math.ceil(bands), rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )


def hash_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit n-gram hashes and their offsets. A text under ``n`` words is one n-gram."""
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts.clip(min=n))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for position in range(n):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded[position : position + len(rolling_hashes)]
        )
    gram_counts = (word_counts - n + 1).clip(min=1)
    grams = splitmix64(rolling_hashes[concat_ranges(padded_offsets[:-1], gram_counts)])
    offsets = lengths_to_offsets(gram_counts)
    for start, end in pairwise(offsets.tolist()):
        grams[start:end].sort()
    is_first_occurrence = np.append(True, grams[1:] != grams[:-1])
    is_first_occurrence[offsets[:-1]] = True
    return grams[is_first_occurrence], lengths_to_offsets(
        sums(is_first_occurrence, offsets)
    )


def sketch(texts: pa.Array, n: int, banding: Banding) -> pa.StructArray:
    """Compute a sketch of each text's n-gram set: a 128-bit key, the set size and one hash per LSH band."""
    grams, offsets = hash_ngram_sets(texts, n)
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    odd_hashes = grams.astype(np.uint32) | 1
    multipliers = (
        splitmix64(np.arange(1, banding.bands * banding.rows + 1)).astype(np.uint32) | 1
    )
    signatures = np.stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )
    band_hashes = splitmix64(np.arange(banding.bands))[:, None]
    for row in signatures.reshape(banding.rows, banding.bands, -1):
        band_hashes = splitmix64(band_hashes + row)
    key_halves = [
        sums(values, offsets).view(np.int64) for values in (grams, splitmix64(grams))
    ]
    return pa.StructArray.from_arrays(
        [
            pa.StructArray.from_arrays(key_halves, ["high", "low"]),
            np.diff(offsets),
            from_columns(band_hashes.view(np.int64)),
        ],
        ["set_key", "size", "bands"],
    )


class _PostingLists(NamedTuple):
    """Flattened posting lists: n-gram ``i`` occurs in the sets ``sets[starts[i] : starts[i] + counts[i]]``."""

    sets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def incidence(self, gram_indices: np.ndarray, set_count: int) -> np.ndarray:
        matrix = np.zeros((set_count, len(gram_indices)), np.float32)
        counts = self.counts[gram_indices]
        matrix[
            self.sets[concat_ranges(self.starts[gram_indices], counts)],
            np.repeat(np.arange(len(gram_indices)), counts),
        ] = 1
        return matrix


@dataclass(frozen=True)
class InvertedSets:
    """An inverted index over n-gram sets, storing each set's size and a posting list per distinct n-gram."""

    sizes: np.ndarray
    grams: np.ndarray
    holders: _PostingLists

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "InvertedSets":
        hashed_batches = [
            hash_ngram_sets(texts[batch], n) for batch in slices_of(texts)
        ]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in hashed_batches])
        grams = np.concatenate([grams for grams, _ in hashed_batches])
        order = np.argsort(grams)
        posting_offsets = run_offsets(grams[order])
        set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        return cls(
            sizes,
            grams[order[posting_offsets[:-1]]],
            _PostingLists(set_ids, posting_offsets[:-1], np.diff(posting_offsets)),
        )

    def overlaps(self, other: "InvertedSets") -> np.ndarray:
        """Return the exact intersection size of every set in this index with every set in ``other``.

        N-grams shared by few pairs are counted pair by pair, and the rest by multiplying binary incidence matrices.
        """
        other_indices = other.grams.searchsorted(self.grams).clip(
            max=len(other.grams) - 1
        )
        shared_indices = np.flatnonzero(other.grams[other_indices] == self.grams)
        left, right = (
            postings._replace(
                starts=postings.starts[indices], counts=postings.counts[indices]
            )
            for postings, indices in (
                (self.holders, shared_indices),
                (other.holders, other_indices[shared_indices]),
            )
        )
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int32)
        pair_counts = left.counts * right.counts
        is_common = pair_counts * _PRODUCT_SPEED_UP > overlaps.size
        common_grams = np.flatnonzero(is_common)
        rare_grams = np.flatnonzero(~is_common)
        for start in range(0, len(common_grams), _GRAMS_PER_PRODUCT):
            grams = common_grams[start : start + _GRAMS_PER_PRODUCT]
            product = (
                left.incidence(grams, len(self.sizes))
                @ right.incidence(grams, len(other.sizes)).T
            )
            overlaps += product.astype(np.int32)
        for grams in (
            rare_grams[batch]
            for batch in slice_by_size(pair_counts[rare_grams], _PAIRS_PER_BATCH)
        ):
            rows = left.sets[concat_ranges(left.starts[grams], left.counts[grams])]
            grams = grams.repeat(left.counts[grams])
            columns = right.sets[
                concat_ranges(right.starts[grams], right.counts[grams])
            ]
            np.add.at(
                overlaps, (rows.repeat(right.counts[grams]), columns), np.int32(1)
            )
        return overlaps
