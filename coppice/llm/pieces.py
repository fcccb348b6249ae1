"""SentencePiece encoding (unigram Viterbi) and decoding. Neither requires a shuffle.

A task encodes each distinct word once per batch of texts. It builds a lattice from the trie matches at every position,
splits it into segments wherever no piece spans a position, and runs Viterbi on all segments in one vectorised pass.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from coppice.functions.arrow import to_lists
from coppice.functions.columns import named
from coppice.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from coppice.llm.texts import slices_of, with_arrow_column
from coppice.llm.vocabulary import Vocabulary
from coppice.operators.skew import spread

# Large text batches deduplicate more words, but a lattice needs about 200 bytes of memory per input byte.
_TEXT_SLICE_BYTES = 2 << 20
_LATTICE_BYTES = 32 << 10


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each edge's start, end, id and score. Out-of-vocabulary characters get one fallback edge per byte."""
    starts, ends, ids = vocabulary.trie.matches(
        data, np.repeat(offsets[1:], np.diff(offsets))
    )
    is_lead_byte = data >> 6 != 2
    char_offsets = np.flatnonzero(np.append(is_lead_byte, True))
    char_indices = np.cumsum(is_lead_byte) - 1
    in_vocabulary = np.zeros(len(char_offsets), bool)
    in_vocabulary[
        char_indices[starts[char_indices[starts] == char_indices[ends - 1]]]
    ] = True
    oov = np.flatnonzero(~in_vocabulary[char_indices])
    fallback = (
        oov,
        oov + 1,
        vocabulary.byte_ids[data[oov]],
        is_lead_byte[oov] * vocabulary.fallback_score,
    )
    return [
        np.concatenate(parts)
        for parts in zip((starts, ends, ids, vocabulary.scores[ids]), fallback)
    ]


def _viterbi_segment(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word's highest-scoring segmentation. Ties prefer the longer last piece."""
    data, offsets = to_byte_buffer(words)
    starts, ends, ids, scores = _build_lattice(vocabulary, data, offsets)
    n_nodes = len(data) + 1
    is_boundary = (
        np.cumsum(
            np.bincount(starts + 1, minlength=n_nodes)
            - np.bincount(ends, minlength=n_nodes)
        )
        == 0
    )
    boundaries = np.flatnonzero(is_boundary)
    steps = concat_ranges(0, np.diff(boundaries))[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    starts = starts[order]
    ends = ends[order]
    ids = ids[order]
    scores = scores[order]

    best_scores = np.full(n_nodes, -np.inf)
    backpointers = np.zeros(n_nodes, np.int64)
    for low, high in pairwise(run_offsets(steps[order]).tolist()):
        path_scores = (
            scores[low:high] + best_scores[starts[low:high]]
            if low
            else scores[low:high]
        )
        improved = np.flatnonzero(path_scores > best_scores[ends[low:high]])
        end_nodes = ends[low + improved]
        best_scores[end_nodes], backpointers[end_nodes] = (
            path_scores[improved],
            low + improved,
        )

    is_piece_end = is_boundary.copy()
    positions = boundaries[1:]
    while len(positions):
        is_piece_end[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    piece_ends = np.flatnonzero(is_piece_end)
    return to_lists(
        ids[backpointers[piece_ends[1:]]], np.diff(np.searchsorted(piece_ends, offsets))
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    filled = texts.cast(pa.string()).fill_null("")
    if vocabulary.adds_space:
        filled = pc.if_else(
            pc.equal(filled, ""), "", pc.binary_join_element_wise("", filled, " ")
        )
    data, offsets = to_byte_buffer(filled)
    is_word_start = np.zeros(len(data) + 1, bool)
    if not vocabulary.joins_words:
        is_space = data == ord(" ")
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = from_byte_buffer(data, word_offsets).dictionary_encode()
    paths = [
        _viterbi_segment(vocabulary, words.dictionary[batch])
        for batch in slices_of(words.dictionary, _LATTICE_BYTES, 0)
    ]
    ids = (
        pa.chunked_array(paths, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    encoded = pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
    )
    return pc.if_else(texts.is_valid(), encoded, None) if texts.null_count else encoded


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    id_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    replacement = pa.array(["\ufffd".encode()], pa.large_binary())
    vocab_size = len(vocabulary.surfaces)
    surfaces = pa.concat_arrays([vocabulary.surfaces, replacement]).take(
        np.where(ids < 0, vocab_size, ids.clip(max=vocab_size))
    )
    data, offsets = to_byte_buffer(surfaces)
    texts = from_byte_buffer(data, offsets[id_offsets])
    if vocabulary.adds_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
    return pc.if_else(id_lists.is_valid(), texts, None)


def _with_encoded(
    documents: DataFrame,
    text_column: str,
    output_column: str,
    result_type: str,
    encode_fn: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    text = make_valid_utf8(named(text_column).cast("string"))
    return with_arrow_column(
        spread(documents),
        output_column,
        result_type,
        encode_fn,
        text,
        slice_size=_TEXT_SLICE_BYTES,
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of the highest-scoring segmentation to every row, including duplicates.

    Out-of-vocabulary characters fall back to UTF-8 byte pieces, and strings such as ``</s>`` are treated as plain text.
    Ties prefer the segmentation with the longer last piece. Texts are never truncated; an empty text produces no ids,
    and null stays null.
    """
    return _with_encoded(
        documents,
        text_column,
        ids_column,
        "array<int>",
        partial(encode_texts, vocabulary),
    )


def encode_with_round_trip_check(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` like ``encode`` and, in the same task, ``round_trips``: whether they decode to the input."""

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = encode_texts(vocabulary, texts)
        round_trips = pc.equal(
            decode_ids(vocabulary, ids), texts.cast(pa.large_binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trips"]
        )

    encoded = _with_encoded(
        documents,
        text_column,
        "token_ids",
        "token_ids array<int>, round_trips boolean",
        encode_and_verify,
    )
    return encoded.withColumns(
        {name: col("token_ids")[name] for name in ("token_ids", "round_trips")}
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a column that decodes each list of token ids back to the exact text passed to ``encode``.

    Whitespace markers become spaces, the added prefix space is stripped, and control pieces are skipped. Null stays
    null. Null or out-of-range ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    ids = named(ids_column).try_cast("array<int>")
    decoded = with_arrow_column(
        df,
        text_column,
        "binary",
        lambda id_lists: decode_ids(vocabulary, id_lists),
        ids,
    )
    return decoded.withColumn(
        text_column, make_valid_utf8(named(text_column).cast("string"))
    )
