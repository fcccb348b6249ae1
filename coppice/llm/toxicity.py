"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document-level labels.

A sentence is toxic with probability ``sigmoid(prior + the weights of its hashed words and stems)``, and a document is
toxic if any of its sentences is (noisy-OR). With ``hazard = -log(1 - probability)``, a document's hazard is the sum of
its sentence hazards plus a leak term for toxicity that no sentence explains. Weights are non-negative, so benign words
can't offset toxic ones.

Long texts are more likely than short ones to contain ambiguous words by chance, so the prior is a bias plus a learned
brevity term for sentences in short texts. That term decays to zero with length, so padding can't mask a clear insult.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.functions.arrow import to_lists
from coppice.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    hash_spans,
    sums,
)
from coppice.llm.examples import SampleLimits, iter_batches, sample_labelled_documents
from coppice.llm.texts import (
    WHITESPACE_AND_PUNCTUATION,
    Words,
    ascii_mask,
    sanitize_text,
    with_arrow_column,
)
from coppice.operators.skew import spread

_HASH_BITS = 21
_STEM_BYTES = (4, 6, 8)
_PADDING_INDEX = 0
_LONG_TEXT_SENTENCES = 256
_MIN_LIFT, _MIN_TOXIC_USES = 2, 2
_INITIAL_BIAS, _LEAK = -7.0, 0.01
_ASSESSMENT_SCHEMA = "score double, n_sentences long, offending array<struct<start: int, length: int, score: double>>"


def _hash_features(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return hashed feature indices: one row for whole words and one per stem length.

    Words shorter than the stem length get ``_PADDING_INDEX``, which has weight 0.
    """
    hashes = [hash_spans(data, starts, lengths)]
    for size in _STEM_BYTES:
        stems = splitmix64(hash_spans(data, starts, lengths.clip(max=size)))
        hashes.append(np.where(lengths >= size, stems, _PADDING_INDEX))
    return (np.stack(hashes) >> 64 - _HASH_BITS).astype(np.int32)


@dataclass(frozen=True)
class _Bags:
    """Texts as bags of sentences. ``slots`` has a column of feature indices per distinct word, indexed by ``words``."""

    slots: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray
    sentence_offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Bags":
        terminators = np.flatnonzero(ascii_mask(words.data[:-1], ".!?\n"))
        breaks = terminators[
            (words.data[terminators] == ord("\n"))
            | (words.data[terminators + 1] <= ord(" "))
        ]
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[np.searchsorted(words.starts, breaks)] = is_sentence_start[
            words.offsets
        ] = True
        word_offsets = np.flatnonzero(is_sentence_start)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        position_by_id = np.empty(len(encoded.dictionary), np.int64)
        position_by_id[word_ids] = np.arange(len(word_ids))
        feature_indices = _hash_features(
            words.data, words.starts[position_by_id], words.lengths[position_by_id]
        )
        return cls(
            feature_indices,
            word_ids,
            word_offsets,
            np.searchsorted(word_offsets, words.offsets),
        )

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each sentence."""
        return sums(
            weights.take(self.slots).sum(axis=0).take(self.words), self.word_offsets
        ).astype(np.float64)

    def brevity(self) -> np.ndarray:
        """Return each sentence's brevity feature, which approaches 0 as its text gains sentences."""
        counts = np.diff(self.sentence_offsets)
        return np.repeat(np.log1p(_LONG_TEXT_SENTENCES / counts.clip(min=1)), counts)

    def renumbered(self, index_map: np.ndarray) -> "_Bags":
        """Remap feature indices and drop words whose features all map to ``_PADDING_INDEX``, keeping all sentences."""
        feature_indices = index_map[self.slots]
        is_active = (feature_indices != _PADDING_INDEX).any(axis=0)
        mask = is_active[self.words]
        words = (np.cumsum(is_active) - 1)[self.words[mask]]
        word_offsets = lengths_to_offsets(mask)[self.word_offsets]
        return _Bags(
            feature_indices.compress(is_active, axis=1),
            words,
            word_offsets,
            self.sentence_offsets,
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, WHITESPACE_AND_PUNCTUATION)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level toxicity model with a fixed size of 8 MB."""

    weights: np.ndarray
    brevity_weight: float
    bias: float

    def hazards(self, bags: _Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-sentence and per-text hazards."""
        prior = self.bias + self.brevity_weight * bags.brevity()
        sentence_hazards = np.logaddexp(0, prior + bags.evidence(self.weights))
        return sentence_hazards, sums(sentence_hazards, bags.sentence_offsets) + _LEAK

    def assess(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        words = _tokenize(texts)
        bags = _Bags.of(words)
        sentence_scores, scores = map(_hazard_to_probability, self.hazards(bags))
        is_toxic = sentence_scores >= sentence_threshold
        first = bags.word_offsets[:-1][is_toxic]
        last = bags.word_offsets[1:][is_toxic] - 1
        text_starts = words.byte_offsets[
            offsets_to_parent_indices(bags.sentence_offsets)[is_toxic]
        ]
        byte_offsets = np.stack(
            [text_starts, words.starts[first], words.starts[last] + words.lengths[last]]
        )
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
        origin, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [start - origin, end - start, sentence_scores[is_toxic]],
            ["start", "length", "score"],
        )
        return pa.StructArray.from_arrays(
            [
                scores,
                np.diff(bags.sentence_offsets),
                to_lists(spans, sums(is_toxic, bags.sentence_offsets)),
            ],
            ["score", "n_sentences", "offending"],
        )


def _model_from_parameters(parameters: np.ndarray) -> ToxicityModel:
    return ToxicityModel(parameters[:-2], *parameters[-2:].tolist())


def _compute_gradient(
    parameters: np.ndarray, batches: list[tuple[_Bags, np.ndarray]]
) -> np.ndarray:
    """Compute the gradient of the log loss summed over all documents."""
    model = _model_from_parameters(parameters)
    gradient = np.zeros_like(parameters)
    for bags, labels in batches:
        sentence_scores, scores = map(_hazard_to_probability, model.hazards(bags))
        sentence_grads = (
            np.repeat(1 - labels / scores, np.diff(bags.sentence_offsets))
            * sentence_scores
        )
        word_grads = np.bincount(
            bags.words, np.repeat(sentence_grads, np.diff(bags.word_offsets))
        ).astype(np.float32)
        for feature_indices in bags.slots:
            np.add.at(gradient, feature_indices, word_grads)
        gradient[-2:] += (sentence_grads * bags.brevity()).sum(), sentence_grads.sum()
    return gradient


def _select_candidate_features(batches: list[tuple[_Bags, np.ndarray]]) -> np.ndarray:
    """Return the indices of features that meet the minimum count in toxic texts and minimum lift over clean texts."""
    feature_counts = np.zeros((2, 1 << _HASH_BITS), np.float32)
    totals = np.ones(2)
    for bags, labels in batches:
        word_labels = np.repeat(
            labels, np.diff(bags.word_offsets[bags.sentence_offsets])
        )
        for label in (0, 1):
            counts = np.bincount(
                bags.words[word_labels == label], minlength=bags.slots.shape[1]
            ).astype(np.float32)
            totals[label] += counts.sum()
            for feature_indices in bags.slots:
                np.add.at(feature_counts[label], feature_indices, counts)
    feature_counts[:, _PADDING_INDEX] = 0
    return np.flatnonzero(
        (feature_counts[1] >= _MIN_TOXIC_USES)
        & (feature_counts[1] / totals[1] >= _MIN_LIFT * feature_counts[0] / totals[0])
    )


def _fit_rprop(
    batches: list[tuple[_Bags, np.ndarray]],
    n_features: int,
    epochs: int,
    sparsity: float,
) -> ToxicityModel:
    """Fit with Rprop: each parameter's step size grows while its gradient keeps its sign and shrinks when it flips.

    The sparsity penalty ramps up over the first half of the epochs. Applying it in full from the start would hold the
    weights of rare toxic words at zero.
    """
    parameters = np.append(np.zeros(n_features), [0, _INITIAL_BIAS]).astype(np.float32)
    weights = parameters[:-2]
    non_negative_params = parameters[:-1]
    step_sizes = np.full_like(parameters, 0.2)
    prev_direction = np.zeros_like(parameters)
    for epoch in range(1, epochs + 1):
        gradient = _compute_gradient(parameters, batches)
        gradient[:-2] += sparsity * min(1, 2 * epoch / epochs) / (1 + weights)
        direction = np.sign(gradient)
        sign_changed = direction * prev_direction < 0
        step_sizes = np.where(sign_changed, step_sizes * 0.5, step_sizes * 1.2).clip(
            0.001, 1.0
        )
        prev_direction = np.where(sign_changed, 0, direction)
        parameters -= step_sizes * prev_direction
        non_negative_params.clip(min=0, out=non_negative_params)
        weights[_PADDING_INDEX] = 0
    return _model_from_parameters(parameters)


def _fit(sample: pa.Table, epochs: int, sparsity: float) -> ToxicityModel:
    """Fit weights for the candidate features only, so each epoch skips most words. All other weights are 0."""
    batches = [
        (_Bags.of(_tokenize(texts)), labels)
        for texts, labels, _ in iter_batches(sample)
    ]
    candidates = _select_candidate_features(batches)
    index_map = np.full(1 << _HASH_BITS, _PADDING_INDEX, np.int32)
    index_map[candidates] = 1 + np.arange(len(candidates))
    batches = [(bags.renumbered(index_map), labels) for bags, labels in batches]
    model = _fit_rprop(batches, 1 + len(candidates), epochs, sparsity)
    return replace(model, weights=model.weights[index_map])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    epochs: int = 60,
    sparsity: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a sentence-level model from document-level labels, using a sample bounded by ``limits``.

    Each weight is penalized by ``sparsity * log(1 + weight)``, which favours a few words that explain many toxic
    documents. See ``sample_labelled_documents`` for how nulls and duplicate rows are handled. With no training
    examples, every text gets a low score.
    """
    return _fit(
        sample_labelled_documents(
            documents, labels, label_column, limits, id_column, text_column
        ),
        epochs,
        sparsity,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, ``n_sentences`` and ``offending`` to every row, including duplicates.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``. Each entry has a ``score`` and spans the
    first to the last word, as a zero-based ``start`` and a ``length`` in code points. A sentence ends at a newline, or
    at ``.``, ``!`` or ``?`` followed by whitespace. Texts are never truncated. A text that is null or has no words has
    no sentences, so its score is just the leak term, about 0.01.
    """
    scored_df = with_arrow_column(
        spread(documents),
        "score",
        _ASSESSMENT_SCHEMA,
        lambda texts: model.assess(texts, sentence_threshold),
        sanitize_text(text_column),
    )
    return scored_df.withColumns(
        {name: col("score")[name] for name in ("score", "n_sentences", "offending")}
    )
