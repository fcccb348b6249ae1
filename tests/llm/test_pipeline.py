from collections import Counter

import pytest

import corpus_pipeline
from coppice.llm.mixing import MixTarget, choose_exponent
from tests.llm.helpers import generate_text, table, with_conflicting_columns, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = range(300)
JUNK = range(300, 360)
COPIES = range(400, 420)
NEAR_COPIES = range(500, 520)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {doc_id: generate_text(120, doc_id) for doc_id in GOOD}
    texts |= {doc_id: " | ".join(words(120, doc_id)) for doc_id in JUNK}
    texts |= {doc_id: texts[doc_id % 7].replace(" ", "  ", 1) for doc_id in COPIES}
    texts |= {doc_id: f"{texts[doc_id % 11]} w{doc_id}." for doc_id in NEAR_COPIES}
    rows = [
        (doc_id, text, "xx", "large" if doc_id % 8 else "small", len(text))
        for doc_id, text in texts.items()
    ]
    corpus_path = tmp_path_factory.mktemp("corpus")
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in GOOD), 0) for doc_id in (*GOOD, *JUNK)[::2]]
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(corpus_path / "labels.parquet")
    )
    return str(corpus_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, tmp_path):
    tokenized_rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)).orderBy("doc_id").collect()
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [[row.doc_id for row in rows] for rows in stage_outputs]
    assert ids_by_stage[:3] == [
        [*GOOD, *COPIES, *NEAR_COPIES],
        [*GOOD, *NEAR_COPIES],
        [*GOOD],
    ]
    input_counts, mixed_counts = (
        Counter(row.source for row in rows) for rows in stage_outputs[2:4]
    )
    expected_ratio = (input_counts["small"] / input_counts["large"]) ** choose_exponent(
        dict.fromkeys(input_counts.values(), 1), MixTarget()
    )
    assert (
        mixed_counts["small"] / mixed_counts["large"]
        == pytest.approx(expected_ratio, rel=0.02)
        and mixed_counts["small"] > 2 * input_counts["small"]
    )
    assert sorted(row.doc_id for row in tokenized_rows) == ids_by_stage[3] and all(
        row.round_trips for row in tokenized_rows
    )

    output_paths = sorted(tmp_path.rglob("*"))
    corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == output_paths


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    duplicate_rows = 2 * [(3, generate_text(120, 3), "xx", None, 700)]
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        (2, generate_text(150_000, 2), None, None, None),
        *duplicate_rows,
    ]
    df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "value",
        "place",
        "token_ids",
    )
    result_df = stage(spark, df, corpus_dir)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    if name == "quality_classifier":
        assert (
            id_counts[3] == 2 and max(id_counts[doc_id] for doc_id in (None, 1, 2)) <= 1
        )
    else:
        expected = {"exact_dedup": [1, 2, 3], "near_dedup": [None, 1, 2, 3]}.get(
            name, [None, 1, 2, 3, 3]
        )
        assert id_counts == Counter(expected)
    assert name == "sentencepiece" or (result_df.dtypes, result_df.first().place) == (
        df.dtypes,
        "theirs",
    )
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_dir).collect() == []
