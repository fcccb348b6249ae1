import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import queries, queries_sql
from coppice.llm.components import connected_components
from coppice.llm.jaccard_join import JaccardSettings, drop_near_duplicates, jaccard_join
from coppice.llm.minhash import Banding, InvertedSets, sketch
from tests.helpers import assert_same_rows, read_rows, records, run_sql
from tests.llm.helpers import components, table, with_conflicting_columns, words


def ngrams(text):
    tokens = (text or "").lower().encode().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    }


def brute_force_jaccard_join(rows):
    sets = {doc_id: ngrams(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, root, degrees[doc_id], doc_id == root)
        for doc_id, root in components(sets, edges).items()
    )


def apply_random_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
    return edited


def corpus():
    base_words = words(200, 1)
    shared_prefix = words(60, 2)
    sliding_words = words(900, 3)
    long_words = words(60_000, 4)
    texts = [
        *(apply_random_edits(base_words, seed % 7, seed) for seed in range(90)),
        *(shared_prefix + words(10 + seed, 100 + seed) for seed in range(40)),
        *(sliding_words[start : start + 150] for start in range(0, 750, 12)),
        *(words(50, 500 + seed) for seed in range(30)),
        long_words,
        apply_random_edits(long_words, 20, 0),
        long_words[:30_000] + words(30_000, 5),
    ]
    texts = [
        *map(" ".join, texts),
        " \n".join(base_words).upper(),
        "two words",
        "Two  words",
        "two",
        "",
        None,
        " ",
        "é 星",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(block_nodes=7)]
)
def test_edge_counts_and_components_match_brute_force(spark, as_on_a_cluster, settings):
    df = table(spark, corpus())
    expected = brute_force_jaccard_join(corpus())
    assert sorted(map(tuple, jaccard_join(df, settings).collect())) == expected
    kept_ids = sorted(
        row.doc_id for row in drop_near_duplicates(df, settings).collect()
    )
    assert kept_ids == [doc_id for doc_id, _, _, is_kept in expected if is_kept]


def test_near_duplicates_query_matches_brute_force(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    ]
    assert sorted(
        map(tuple, queries.near_duplicates(spark, small_data_dir).collect())
    ) == brute_force_jaccard_join(rows)


def test_near_duplicates_query_matches_sql(spark, data_dir):
    assert_same_rows(
        records(queries.near_duplicates(spark, data_dir)),
        run_sql(queries_sql.NEAR_DUPLICATES, data_dir),
    )


def test_similarity_threshold_is_inclusive(spark):
    first, second = words(104, 1), words(104, 2)
    rows = [
        (doc_id, " ".join(tokens))
        for doc_id, tokens in enumerate([first, first[:84], second, second[:83]])
    ]
    assert [
        row.n_links
        for row in jaccard_join(table(spark, rows)).orderBy("doc_id").collect()
    ] == [1, 1, 0, 0]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = " ".join(words(99, 1))
    similar_text = " ".join(words(100, 1))
    unrelated_text = " ".join(words(30, 2))
    df = table(
        spark,
        [
            (1, text),
            (1, text),
            (2, similar_text),
            (None, text),
            (3, unrelated_text),
            (4, "alone"),
            (4, "alone"),
        ],
    )
    df = with_conflicting_columns(
        df, "id", "node", "linked", "kept", "n_links", "block", "sketch"
    )
    assert Counter(map(tuple, jaccard_join(df).collect())) == {
        (1, 1, 2, True): 2,
        (2, 1, 2, False): 1,
        (None, None, 0, True): 1,
        (3, 3, 0, True): 1,
        (4, 4, 1, True): 2,
    }
    deduplicated_df = drop_near_duplicates(df).orderBy("doc_id")
    assert deduplicated_df.columns == df.columns
    assert [(row.doc_id, row.linked) for row in deduplicated_df.collect()] == [
        (doc_id, "theirs") for doc_id in (None, 1, 3, 4)
    ]


def test_handles_empty_input(spark):
    assert (
        jaccard_join(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )


def test_lsh_banding_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 16)
    banding = Banding.for_recall(0.8, 0.9, 64)
    assert (
        Banding(banding.bands - 1, banding.rows).recall(0.8)
        < 0.9
        <= banding.recall(0.8)
    )
    texts = [
        " ".join(words(length, seed)) for seed in range(3000) for length in (54, 44)
    ]
    bands = np.array(sketch(pa.array(texts), 5, banding).field("bands").to_pylist())
    assert (bands[::2] == bands[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_overlaps_of_common_and_rare_ngrams_are_exact():
    texts = [
        " ".join(
            apply_random_edits(words(40, seed % 3), 2, seed) + words(9, 10 + seed % 60)
        )
        for seed in range(150)
    ]
    left_index, right_index = (
        InvertedSets.of(pa.array(batch), 5) for batch in (texts[:80], texts[80:])
    )
    assert left_index.overlaps(right_index).tolist() == [
        [len(ngrams(a) & ngrams(b)) for b in texts[80:]] for a in texts[:80]
    ]


def test_connected_components_on_long_paths_and_large_star_graph(
    spark, as_on_a_cluster
):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path[:199], path[1:200]),
        *zip(path[200:], path[201:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, [*edges, (7, 7)], "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
