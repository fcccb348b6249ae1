import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import queries
from coppice.llm.arrays import to_byte_buffer
from coppice.llm.fragments import split_into_fragments
from coppice.llm.passage_dedup import remove_repeated_passages
from coppice.llm.suffix_index import private_folder, build_suffix_index
from tests.helpers import read_rows
from tests.llm.helpers import generate_text, table, with_conflicting_columns


def brute_force_passage_dedup(rows, width):
    """Yield the expected (document ID, size in bytes, removed spans, kept bytes) for each row."""
    documents = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(documents, key=lambda row: row[1]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    for doc_id, rank, text in documents:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", mask)
        ], kept_bytes


def assert_matches_brute_force(actual, rows, width=50):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passage_dedup(rows, width), key=repr
    )


def corpus():
    rng = random.Random(0)
    passage = generate_text(70, 1) + " größer 星级 😀\0 " + generate_text(20, 2)
    long_text = generate_text(60_000, 3)
    texts = [
        *(
            generate_text(rng.randrange(30), seed)
            + passage
            + generate_text(rng.randrange(30), -seed)
            for seed in range(10, 70)
        ),
        *(
            passage[start : start + length]
            for start in range(0, 200, 37)
            for length in (49, 50, 51)
        ),
        *(
            "".join(rng.choices("ab", weights=(12, 1), k=rng.randrange(400)))
            for _ in range(30)
        ),
        *(5 * [generate_text(40, 4)]),
        3 * generate_text(30, 5),
        long_text,
        long_text[150_000:] + long_text[:100_000],
        "x" * 3000,
        "x" * 50,
        "",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-9))


@pytest.mark.parametrize(
    "width, options",
    [
        (50, {}),
        (50, {"block_bytes": 100_000, "crowd": 3}),
        (8, {"block_bytes": 300_000}),
        (201, {"crowd": 20}),
    ],
)
def test_passage_dedup_matches_brute_force(spark, width, options):
    assert_matches_brute_force(
        remove_repeated_passages(table(spark, corpus()), width, **options),
        corpus(),
        width,
    )


def test_matches_use_original_text_and_never_cross_document_boundaries(spark):
    first = generate_text(40, 1)[:60]
    second = generate_text(40, 2)[:30]
    rows = [(1, first), (2, second), (3, first + second), (4, first[-25:] + second)]
    actual = remove_repeated_passages(table(spark, rows)).orderBy("doc_id").collect()
    assert [bytes(row.kept).decode() for row in actual] == [first, second, second, ""]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, tmp_path):
    rows = [
        (1, generate_text(30, 1)),
        (1, generate_text(30, 1)),
        (None, generate_text(60, 1)),
        (None, generate_text(60, 1)),
        (2, generate_text(40, 1)),
    ]
    df = with_conflicting_columns(table(spark, rows), "id", "block", "kept", "shard")
    assert_matches_brute_force(
        remove_repeated_passages(df, work_folder=tmp_path.as_uri()), rows
    )
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "short"), (2, "short")], [(1, generate_text(30, 1))]]
)
def test_handles_input_without_duplicate_passages(spark, rows):
    assert_matches_brute_force(remove_repeated_passages(table(spark, rows)), rows)


def test_repeated_passages_query_matches_brute_force(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_passage_dedup(rows, 50)
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_data_dir).collect())
    ) == sorted(expected)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=12), min_size=1, max_size=10),
    st.sampled_from([1, 3, 7, 1000]),
)
def test_suffix_index_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_rows):
    data, offsets = to_byte_buffer(pa.array(strings))
    suffixes = sorted(
        (
            data[start:end].tobytes(),
            string_index,
            start,
            data[start - 1] + 1 if start > string_start else 0,
        )
        for string_index, (string_start, end) in enumerate(zip(offsets, offsets[1:]))
        for start in range(string_start, end + 1)
    )
    texts, _, starts, symbols = zip(*suffixes)
    lcp_lengths = (
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(texts, texts[1:])),
    )
    with private_folder(tmp_path_factory.getbasetemp().as_uri()) as work_dir:
        chunks = list(build_suffix_index(data, offsets, work_dir, chunk_rows))
    assert max(len(chunk.symbols) for chunk in chunks) <= max(chunk_rows, len(strings))
    assert [tuple(np.concatenate(column)) for column in zip(*chunks)] == [
        symbols,
        lcp_lengths,
        starts,
    ]


def test_identical_windows_get_same_key_at_any_offset():
    text = "".join(
        generate_text(3 + seed, seed) + generate_text(40, 0) for seed in range(200)
    ).encode()
    starts, counts, keys = split_into_fragments(*to_byte_buffer(pa.array([text])), 50)
    assert np.array_equal(
        np.append(starts, len(text) - 49), np.append(0, starts + counts)
    )
    key_by_window = {}
    for start, key in enumerate(np.repeat(keys, counts)):
        assert key_by_window.setdefault(text[start : start + 50], key) == key
    assert counts.mean() > 12
