import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, xxhash64

from coppice.llm import queries, queries_sql
from coppice.llm.bloom import MAX_BLOCKS, BloomFilter
from coppice.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_rows, physical_plan, records, run_sql
from tests.llm.helpers import (
    assert_no_python_udfs,
    generate_text,
    table,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(200_000, 1)
TEXTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0c b",
    " a b",
    "a b ",
    "A b",
    "a\u00a0b",
    "",
    None,
    " ",
    "\n\n",
]
ROWS = [
    *enumerate(
        [
            *TEXTS,
            LONG_TEXT,
            LONG_TEXT.replace(" ", "\n"),
            LONG_TEXT + "x",
            " " * 100_000,
        ],
        start=-2,
    )
]


@pytest.mark.parametrize("max_filter_blocks", [MAX_BLOCKS, 1])
def test_groups_duplicates_by_normalized_text(
    spark, as_on_a_cluster, max_filter_blocks
):
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc_id, text in ROWS
    }
    actual = records(
        find_exact_duplicates(table(spark, ROWS), max_filter_blocks=max_filter_blocks)
    )
    assert sorted(row["doc_id"] for row in actual) == sorted(normalized)
    for row in actual:
        group = [
            doc_id
            for doc_id, text in normalized.items()
            if text == normalized[row["doc_id"]]
        ]
        digest = hashlib.sha256(normalized[row["doc_id"]].encode()).hexdigest()
        assert list(row.values())[1:] == [
            min(group),
            len(group),
            row["doc_id"] == min(group),
            digest,
        ]


def test_exact_duplicates_query_matches_sql(spark, data_dir):
    actual = records(queries.exact_duplicates(spark, data_dir))
    assert_same_rows(actual, run_sql(queries_sql.EXACT_DUPLICATES, data_dir))


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    df = table(
        spark,
        [(5, "x"), (5, "x"), (None, "x"), (None, "y"), (None, "y"), (6, "z"), (6, "w")],
    )
    actual = {tuple(row[:4]) for row in find_exact_duplicates(df).collect()}
    assert actual == {
        (5, 5, 3, True),
        (None, 5, 3, False),
        (None, None, 2, True),
        (6, 6, 1, True),
    }
    deduplicated_rows = drop_exact_duplicates(df).orderBy("text").collect()
    assert list(map(tuple, deduplicated_rows)) == [
        (6, "w"),
        (5, "x"),
        (None, "y"),
        (6, "z"),
    ]


def test_dedup_preserves_full_rows_with_conflicting_columns(spark):
    df = with_conflicting_columns(
        table(spark, ROWS), "value", "Block", "cells", "key", "row", "order", "kept"
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected_ids = {
        row.doc_id for row in find_exact_duplicates(df).filter("kept").collect()
    }
    assert sorted(deduplicated_df.collect()) == sorted(
        row for row in df.collect() if row.doc_id in expected_ids
    )


def test_handles_skewed_duplicate_group(spark, as_on_a_cluster):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'copy', CAST(id AS string)) AS text"
    )
    stats_df = (
        find_exact_duplicates(df)
        .groupBy("group_size")
        .agg(count("*"), count_if("kept"), F.min("keep_id"))
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        (1, 20_000, 20_000, 0),
        (10_000, 10_000, 1, 1),
    ]


def test_bloom_filter_flags_all_duplicates_and_skips_shuffle_for_most_unique_rows(
    spark,
):
    df = spark.range(21_000).selectExpr("id % 20000 AS key")
    key_hash = xxhash64("key")
    candidates_df, unique_df = BloomFilter.of_repeated(df, key_hash).split(df, key_hash)
    assert candidates_df.filter("key < 1000").count() == 2000
    assert (
        candidates_df.count() + unique_df.count() == 21_000
        and unique_df.count() > 0.97 * 19_000
    )
    assert "hashpartitioning" not in physical_plan(unique_df)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    for operator in (find_exact_duplicates, drop_exact_duplicates):
        assert operator(table(spark, [])).collect() == []
        df = table(spark, ROWS[:5])
        assert_no_python_udfs(spark, lambda: operator(df).collect())
