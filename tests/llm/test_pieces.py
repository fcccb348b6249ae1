import os
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import queries
from coppice.llm.pieces import (
    decode,
    decode_ids,
    encode,
    encode_with_round_trip_check,
    encode_texts,
)
from coppice.llm.trie import DoubleArrayTrie
from coppice.llm.vocabulary import (
    PieceType,
    Piece,
    Vocabulary,
    parse_sentencepiece_model,
)
from tests.helpers import read_rows
from tests.llm.helpers import generate_text, table, with_conflicting_columns

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

SPECIAL_PIECES = [
    Piece("<unk>", 0, PieceType.UNKNOWN),
    Piece("<s>", 0, PieceType.CONTROL),
    Piece("</s>", 0, PieceType.CONTROL),
    *(Piece(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tand\nline\r\n",
    "\0",
    "</s> <unk> <0x41>",
    "größer 星级 🦩 ꙮ",
    "e\u0301",
]


@pytest.fixture(scope="module")
def model_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.from_model(model_file)


def serialize_unigram_model(pieces, squeezes_whitespace=False):
    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.text.encode())
            + b"\x15"
            + struct.pack("<f", piece.score)
            + bytes([24, piece.kind]),
        )
        for piece in pieces
    )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    normalizer = encode_field(1, b"identity") + bytes([32, squeezes_whitespace])
    return (
        b"".join(entries)
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, normalizer)
    )


@hypothesis_settings
@given(
    st.sets(
        st.binary(min_size=1, max_size=3)
        | st.text("ab", min_size=1, max_size=5).map(str.encode)
    ),
    st.data(),
)
def test_trie_finds_all_key_occurrences(keys, data):
    entries = {key: key_id for key_id, key in enumerate(sorted(keys))}
    text = b"".join(data.draw(st.lists(st.sampled_from([b"a", b"\0", *entries]))))
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    spans = ((start, end) for end in range(len(text) + 1) for start in range(end))
    assert set(zip(*matches)) == {
        (a, b, entries[text[a:b]]) for a, b in spans if text[a:b] in entries
    }


@hypothesis_settings
@given(
    st.dictionaries(
        st.text("abé\u2581", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("abé 星", max_size=14), min_size=1, max_size=4),
)
def test_encoding_selects_highest_scoring_segmentation(scores, texts):
    pieces = [*SPECIAL_PIECES, *(Piece(text, score) for text, score in scores.items())]
    small_vocab = Vocabulary.of(pieces)

    @cache
    def compute_best_score(text):
        candidate_scores = [
            score + compute_best_score(text[len(piece) :])
            for piece, score in scores.items()
            if text.startswith(piece)
        ]
        if text and text[0] not in scores:
            candidate_scores.append(
                small_vocab.fallback_score + compute_best_score(text[1:])
            )
        return max(candidate_scores, default=0)

    def score_piece(piece):
        return (
            piece.score
            if piece.kind == PieceType.NORMAL
            else small_vocab.fallback_score * (piece.surface[0] >> 6 != 2)
        )

    encoded = encode_texts(small_vocab, pa.array(texts)).to_pylist()
    for text, ids in zip(texts, encoded):
        assert sum(
            score_piece(pieces[token_id]) for token_id in ids
        ) == compute_best_score(text and f" {text}".replace(" ", "\u2581"))
    assert [
        text.decode()
        for text in decode_ids(
            small_vocab, pa.array(encoded, pa.list_(pa.int32()))
        ).to_pylist()
    ] == texts

    pieces_with_marker = [
        *SPECIAL_PIECES,
        *(Piece(text, score) for text, score in ({"\u2581": -5} | scores).items()),
    ]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=serialize_unigram_model(pieces_with_marker)
    )
    assert encode_texts(
        Vocabulary.of(pieces_with_marker), pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)


@hypothesis_settings
@given(st.lists(st.text() | st.text(" \u2581a"), min_size=1, max_size=5))
def test_encode_decode_round_trip_is_lossless(vocabulary, texts):
    decoded = decode_ids(vocabulary, encode_texts(vocabulary, pa.array(texts)))
    assert [text.decode() for text in decoded.to_pylist()] == texts


def test_token_ids_match_sentencepiece_library(model_file, small_data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(small_data_dir, "documents")),
    ]
    # SentencePiece sums scores in float32, so round to multiples of 1/16 to keep the sums exact.
    pieces = [
        piece._replace(score=round(16 * piece.score) / 16)
        for piece in parse_sentencepiece_model(model_file)[0]
    ]
    unigram_model = serialize_unigram_model(pieces)
    ids = encode_texts(
        Vocabulary.from_model(unigram_model), pa.array(texts)
    ).to_pylist()
    assert ids == sentencepiece.SentencePieceProcessor(
        model_proto=unigram_model
    ).encode(texts)
    assert [
        sentencepiece.SentencePieceProcessor(model_proto=model_file).decode(row)
        for row in ids[:20]
    ] == texts[:20]


def test_rejects_models_without_lossless_decoding():
    for model_bytes in (
        serialize_unigram_model(SPECIAL_PIECES, squeezes_whitespace=True),
        serialize_unigram_model(SPECIAL_PIECES[:100]),
    ):
        with pytest.raises(ValueError):
            Vocabulary.from_model(model_bytes)


def test_round_trips_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "a \u2581b",
        generate_text(500_000, 1),
        "a" * 20_000,
    ]
    df = with_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "x"), (None, "x")]),
        "token_ids",
        "input_0",
    )
    decoded_df = decode(encode(df, vocabulary), vocabulary, text_column="decoded")
    assert decoded_df.columns == [*df.columns, "decoded"]
    assert (
        decoded_df.filter("decoded <=> text AND input_0 = 'theirs'").count()
        == len(texts) + 2
    )
    assert (
        encode_with_round_trip_check(df, vocabulary).filter("round_trips").count()
        == len(texts) + 2
    )
    null_or_empty_df = decoded_df.filter("coalesce(text, '') = ''").orderBy("text")
    assert [row.token_ids for row in null_or_empty_df.collect()] == [None, []]


def test_invalid_token_ids_decode_to_replacement_characters(spark, vocabulary):
    letter_id = 3 + ord("A")
    incomplete_utf8_id = 3 + 0xE2
    df = table(
        spark,
        [([1, letter_id, 2],), ([letter_id, -1, 32_000, None, incomplete_utf8_id],)],
        "token_ids array<long>",
    )
    assert sorted(row.text for row in decode(df, vocabulary).collect()) == [
        "A",
        "A" + 4 * "\ufffd",
    ]


def test_tokenization_query_round_trips_all_documents_and_handles_empty_input(
    spark, vocabulary, small_data_dir
):
    tokenized_rows = queries.document_tokens(spark, small_data_dir).collect()
    assert len(tokenized_rows) == len(read_rows(small_data_dir, "documents")) and all(
        row.round_trips for row in tokenized_rows
    )
    assert queries.tokenize_documents(table(spark, []), vocabulary).collect() == []
