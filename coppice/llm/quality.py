"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Every feature ``i`` has a weight and a latent vector ``v_i``, and each pair of a document's features adds
``<v_i, v_j> x_i x_j`` to its log odds. The sum over all pairs equals ``(|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``,
which takes time linear in the number of features (Rendle, "Factorization Machines", 2010).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from coppice.functions.arrow import to_matrix
from coppice.functions.columns import named
from coppice.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    sums,
)
from coppice.llm.columns import unique_column_name
from coppice.llm.examples import SampleLimits, iter_batches, sample_labelled_documents
from coppice.llm.texts import Words, ascii_mask, sanitize_text, with_arrow_column
from coppice.operators.skew import spread

_WORD_BITS = 16
_METADATA_SLOTS = 4096
_STATISTIC_SLOTS = 512
_WORD_HASH_BUCKETS = 1 << _WORD_BITS
_NUM_BINS = 12
_BATCH_BYTES = 256 << 10
_LEARNING_RATE = 0.1
_PROSE_PUNCTUATION = ".,;:!?'\"-()"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".!?",
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR feature matrix: document ``i`` has the ``slots`` and ``values`` in ``offsets[i]:offsets[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _count_hashed_words(words: Words, bits: int) -> SparseFeatures:
    """Compute term frequencies per text, bucketing each word by the top ``bits`` bits of its hash."""
    keys = np.sort(
        offsets_to_parent_indices(words.offsets) << bits
        | (words.hashes() >> 64 - bits).astype(np.int64)
    )
    runs = run_offsets(keys)
    return SparseFeatures(
        keys[runs[:-1]] & (1 << bits) - 1,
        np.diff(runs),
        np.searchsorted(runs, words.offsets),
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, counts: SparseFeatures
) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text: character classes, word and line lengths, and repetition."""
    data, byte_offsets = to_byte_buffer(texts)
    lines = Words.in_bytes(words.data, words.byte_offsets, "\n")
    n_bytes, n_words, n_lines = (
        np.diff(offsets).clip(min=1)
        for offsets in (byte_offsets, words.offsets, lines.offsets)
    )
    class_positions = (
        np.flatnonzero(ascii_mask(data, characters))
        for characters in _CHARACTER_CLASSES
    )
    statistics = [
        *(
            np.sqrt(np.diff(np.searchsorted(positions, byte_offsets)) / n_bytes)
            for positions in class_positions
        ),
        np.log2(n_words) / 16,
        np.log2(n_words / n_lines) / 10,
        sums(words.lengths, words.offsets) / n_words / 16,
        sums(words.lengths <= 3, words.offsets) / n_words,
        sums(words.lengths > 20, words.offsets) / n_words,
        sums(counts.values == 1, counts.offsets) / n_words,
        np.diff(counts.offsets) / n_words,
        np.sqrt(sums(counts.values * (counts.values - 1), counts.offsets)) / n_words,
        np.diff(_count_hashed_words(lines, 40).offsets) / n_lines,
    ]
    return np.stack(statistics, axis=1).clip(0, 1)


def extract_features(texts: pa.Array, metadata_hashes: np.ndarray) -> SparseFeatures:
    """Build features from square-rooted relative term frequencies, continuous and binned statistics, and metadata."""
    words = Words.of(texts)
    counts = _count_hashed_words(words, _WORD_BITS)
    statistics = _compute_text_statistics(texts, words, counts)
    base_slots = (
        _WORD_HASH_BUCKETS
        + _METADATA_SLOTS
        + (_NUM_BINS + 2) * np.indices(statistics.shape)[1]
    )
    bin_slots = base_slots + 1 + (statistics * _NUM_BINS).astype(int)
    slots = np.hstack(
        [base_slots, bin_slots, _WORD_HASH_BUCKETS + metadata_hashes % _METADATA_SLOTS]
    )
    values = np.hstack(
        [
            2 * statistics - 1,
            np.full(bin_slots.shape, 0.25),
            np.full(metadata_hashes.shape, 0.25),
        ]
    )
    term_frequencies = counts.values / np.repeat(
        np.diff(words.offsets), np.diff(counts.offsets)
    )
    insert_positions = np.repeat(counts.offsets[1:], slots.shape[1])
    return SparseFeatures(
        np.insert(counts.slots, insert_positions, slots.ravel()).astype(np.int32),
        np.insert(np.sqrt(term_frequencies), insert_positions, values.ravel()).astype(
            np.float32
        ),
        lengths_to_offsets(np.diff(counts.offsets) + slots.shape[1]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))


@dataclass(frozen=True)
class QualityModel:
    """Row 0 of ``parameters`` holds the linear weights, the other rows the latent factors (under 300 KB per row)."""

    bias: float
    parameters: np.ndarray
    metadata_columns: tuple[str, ...] = ()

    def forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's log odds, each feature's parameters times its value, and their sums per document."""
        terms = self.parameters.take(features.slots, axis=1) * features.values
        totals = sums(terms, features.offsets)
        sum_squares = sums(
            np.einsum("kn,kn->n", terms[1:], terms[1:]), features.offsets
        )
        return (
            self.bias
            + totals[0]
            + (np.square(totals[1:]).sum(axis=0) - sum_squares) / 2,
            terms,
            totals,
        )

    def gradient(self, features: SparseFeatures, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to ``parameters``."""
        log_odds, terms, totals = self.forward(features)
        feature_counts = np.diff(features.offsets)
        partials = np.repeat(totals, feature_counts, axis=1) - terms
        partials[0] = 1
        errors = (
            np.repeat((_sigmoid(log_odds) - labels) / len(labels), feature_counts)
            * features.values
        )
        return np.stack(
            [
                np.bincount(features.slots, row * errors, self.parameters.shape[1])
                for row in partials
            ]
        )

    def scores(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        features = extract_features(
            texts, to_matrix(metadata, len(self.metadata_columns))
        )
        return pa.array(_sigmoid(self.forward(features)[0]))


def _hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column as a category. Numbers are binned by sign and power of two; null is its own category."""

    def to_category(name: str) -> Column:
        if not isinstance(documents.schema[name].dataType, NumericType):
            return named(name).cast("string")
        value = named(name).cast("double")
        return signum(value) * rint(log2(F.abs(value) + 1))

    return array(*(xxhash64(lit(name), to_category(name)) for name in columns)).cast(
        "array<long>"
    )


def _fit(
    sample: pa.Table,
    metadata_columns: Sequence[str],
    rank: int,
    steps: int,
    penalty: float,
) -> QualityModel:
    """Train with mini-batch AdaGrad, using the prior log odds of the labels as the bias."""
    batches = [
        (
            extract_features(texts, to_matrix(rows["metadata"], len(metadata_columns))),
            labels,
        )
        for texts, labels, rows in iter_batches(sample, _BATCH_BYTES)
    ]
    shape = (1 + rank, _WORD_HASH_BUCKETS + _METADATA_SLOTS + _STATISTIC_SLOTS)
    parameters = 0.01 * np.random.default_rng(0).standard_normal(shape, np.float32)
    parameters[0] = 0
    positives = sample["label"].to_numpy().sum()
    prior = np.log((positives + 1) / (len(sample) - positives + 1))
    model = QualityModel(float(prior), parameters, tuple(metadata_columns))
    squared_gradients = np.full(shape, 1e-3, np.float32)
    for step in range(steps if batches else 0):
        gradient = (
            model.gradient(*batches[step % len(batches)]).astype(np.float32)
            + penalty * parameters
        )
        squared_gradients += np.square(gradient)
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_gradients)
    return model


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata_columns: Sequence[str] = (),
    limits: SampleLimits = SampleLimits(),
    rank: int = 6,
    steps: int = 800,
    penalty: float = 1e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a factorisation machine with ``rank`` latent factors and an L2 ``penalty`` on a sample capped by ``limits``.

    See ``sample_labelled_documents`` for null and duplicate handling. With no training data, all scores are about 0.5.
    """
    metadata = _hash_metadata(documents, metadata_columns).alias("metadata")
    sample = sample_labelled_documents(
        documents, labels, label_column, limits, id_column, text_column, [metadata]
    )
    return _fit(sample, metadata_columns, rank, steps, penalty)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1 to every row, including duplicates.

    Texts are never truncated, null text is scored as an empty string, and null metadata is treated as a separate
    category.
    """
    inputs = sanitize_text(text_column), _hash_metadata(
        documents, model.metadata_columns
    )
    return with_arrow_column(
        spread(documents), score_column, "double", model.scores, *inputs
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    score_column = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, text_column, score_column)
        .filter(col(score_column) >= threshold)
        .drop(score_column)
    )
