import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coppice.llm import mixing, queries
from coppice.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.helpers import read_rows
from tests.llm.helpers import (
    assert_no_python_udfs,
    generate_text,
    table,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["large"] * 16 + ["middle"] * 3 + [None]
ROWS = [
    (doc_id, "word " * (1 + doc_id % 19), SOURCES[doc_id % 20])
    for doc_id in range(4000)
]


def count_tokens_by_source(rows):
    totals = Counter()
    for _, text, source, *_ in rows:
        totals[source] += len((text or "").split())
    return totals


def test_choose_exponent_matches_manual_calculation():
    size_histogram, target_entropy = {100: 1, 900: 1}, 2 - 0.75 * math.log2(
        3
    )  # Entropy of a 1:3 split.
    assert choose_exponent(
        size_histogram, MixTarget(target_entropy, None)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        size_histogram, MixTarget(None, max_epochs=2.5)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        size_histogram, MixTarget(1.0, max_epochs=2.5)
    ) == pytest.approx(0.5)
    assert choose_exponent(size_histogram, MixTarget(None, max_epochs=5)) == 0
    assert choose_exponent(size_histogram, MixTarget(0.1, max_epochs=5)) == 1
    assert choose_exponent(
        size_histogram, MixTarget(1.0, max_epochs=2, budget_tokens=9000)
    ) == pytest.approx(1)
    assert (
        choose_exponent({100: 7}, MixTarget()) == choose_exponent({}, MixTarget()) == 1
    )


@pytest.mark.parametrize("max_broadcast_sources", [100, 0])
def test_each_source_meets_token_budget_with_full_epochs_and_one_partial_epoch(
    spark, monkeypatch, max_broadcast_sources
):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_SOURCES", max_broadcast_sources)
    mixed_rows = mix_sources(
        table(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA), MixTarget(0.9, None, 50_000)
    ).collect()
    input_counts, (exponent,) = count_tokens_by_source(ROWS), {
        row.place.exponent for row in mixed_rows
    }
    weights = {
        source: size**exponent / sum(n**exponent for n in input_counts.values())
        for source, size in input_counts.items()
    }
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.9)
    for source, token_count in count_tokens_by_source(mixed_rows).items():
        assert abs(token_count - 50_000 * weights[source]) <= 10
    epochs_by_doc = defaultdict(list)
    for row in mixed_rows:
        epochs_by_doc[row.doc_id].append(row.place.epoch)
    for doc_id, _, source in ROWS:
        full_epochs = int(50_000 * weights[source] / input_counts[source])
        assert sorted(epochs_by_doc[doc_id]) in (
            list(range(full_epochs)),
            list(range(full_epochs + 1)),
        )


def test_epochs_permute_same_blocks_and_positions_interleave_sources(spark):
    mixed_rows = mix_sources(
        table(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA), MixTarget(None, max_epochs=4.0)
    ).collect()
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 4
    assert all(0 <= row.place.position < 1 for row in mixed_rows)

    def get_blocks(epoch):
        ids_by_position = defaultdict(list)
        for row in sorted(mixed_rows, key=lambda row: (row.place.position, row.doc_id)):
            if row.source is None and row.place.epoch == epoch:
                ids_by_position[row.place.position].append(row.doc_id)
        return list(ids_by_position.values())

    assert (
        len(get_blocks(0)) == 16
        and get_blocks(0) != get_blocks(1)
        and sorted(get_blocks(0)) == sorted(get_blocks(1))
    )
    first_half_counts = count_tokens_by_source(
        row for row in mixed_rows if row.place.position < 0.5
    )
    total_counts = count_tokens_by_source(mixed_rows)
    assert all(
        first_half_counts[source] / total_counts[source] == pytest.approx(0.5, abs=0.06)
        for source in total_counts
    )


def test_mixture_depends_on_seed_but_not_row_order(spark):
    def collect_mixture(rows, partitions, seed):
        df = table(spark, rows, SOURCE_DOCUMENTS_SCHEMA, partitions)
        return sorted(mix_sources(df, seed=seed).select("doc_id", "place").collect())

    assert (
        collect_mixture(ROWS, 3, 0)
        == collect_mixture(ROWS[::-1], 1, 0)
        != collect_mixture(ROWS, 3, 1)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", ""),
        (1, "a b", ""),
        (2, None, ""),
        (None, "c", None),
        (None, "", None),
    ]
    rows += [(3, generate_text(200_000, 1), "long"), (4, " ", "wordless")]
    df = with_conflicting_columns(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        "draw",
        "epoch",
        "place",
        "document",
        "source_key",
    )
    two_epoch_target = MixTarget(
        entropy=None, max_epochs=None, budget_tokens=2 * 200_005
    )
    mixed_df = mix_sources(df, two_epoch_target, place_column=None)
    assert mixed_df.columns == df.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * df.filter("NOT source <=> 'wordless'").collect()
    )
    epoch_rows = (
        mix_sources(df, two_epoch_target).select("place.epoch", "draw").collect()
    )
    assert Counter(map(tuple, epoch_rows)) == {(0, "theirs"): 6, (1, "theirs"): 6}


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert mix_sources(table(spark, [], SOURCE_DOCUMENTS_SCHEMA)).collect() == []
    df = table(spark, ROWS[:100], SOURCE_DOCUMENTS_SCHEMA)
    assert_no_python_udfs(spark, lambda: mix_sources(df).collect())


def test_source_mixture_query_matches_corpus_token_count(spark, data_dir):
    corpus_tokens = sum(
        len(row["text"].encode().split()) for row in read_rows(data_dir, "documents")
    )
    mixed_tokens = (
        queries.source_mixture(spark, data_dir).agg(F.sum("n_tokens")).first()[0]
    )
    assert mixed_tokens == pytest.approx(corpus_tokens, rel=0.02)
