import random
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from coppice.llm import queries
from coppice.llm.examples import SampleLimits, is_held_out, sample_labelled_documents
from coppice.llm.model_files import load_classifier, save_classifier
from coppice.llm.quality import (
    SparseFeatures,
    QualityModel,
    drop_low_quality,
    extract_features,
    fit_quality,
    score_quality,
)
from coppice.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from coppice.sources.catalog import read_table
from tests.helpers import auc, read_rows
from tests.llm.helpers import generate_text, table, with_conflicting_columns, words

# Synthetic placeholders for insults.
INSULTS = ("grobnik", "zlorp", "fnargle")
LABELS_SCHEMA = "doc_id long, label int"


def generate_toxic_text(seed):
    return f"{generate_text(8 * (seed % 5), seed, 300)} You {INSULTS[seed % 3]} w{seed % 300}! {generate_text(16, -seed, 300)}"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        (
            generate_toxic_text(seed)
            if seed % 4 == 0
            else f"You {generate_text(40, seed, 300)}"
        )
        for seed in range(600)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(600)]
    return fit_toxicity(
        table(spark, list(enumerate(texts))),
        table(spark, labels, LABELS_SCHEMA),
        "label",
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        " | ".join(words(40, seed)) if seed % 4 == 0 else generate_text(10 + seed, seed)
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 != 0)) for seed in range(200)]
    return fit_quality(
        table(spark, list(enumerate(texts))),
        table(spark, labels, LABELS_SCHEMA),
        "label",
        steps=200,
    )


def test_locates_toxic_sentences_from_document_labels(spark, toxicity_model):
    text = f"İß 星级 😀 w1.5 w2.\nw3 ZLORP, w4\n{generate_text(80, 1, 300)} Such a grobnik w5? w6."
    rows = [
        (1, text),
        (2, generate_text(80, 2, 300)),
        (3, f"{generate_text(100_000, 3, 300)} fnargle"),
        (4, generate_text(4000, 3, 300)),
    ]
    actual = (
        score_toxicity(table(spark, rows), toxicity_model).orderBy("doc_id").collect()
    )
    sentences = [
        [row.text[span.start : span.start + span.length] for span in row.offending]
        for row in actual
    ]
    assert sentences == [["w3 ZLORP, w4", "Such a grobnik w5"], [], ["fnargle"], []]
    assert [row.score >= 0.5 for row in actual] == [True, False, True, False]
    assert actual[0].n_sentences == 14


def fit_toxicity_model(spark, examples):
    texts, labels = (list(enumerate(column)) for column in zip(*examples))
    return fit_toxicity(
        table(spark, texts), table(spark, labels, LABELS_SCHEMA), "label"
    )


def test_distinguishes_unseen_insult_variant_from_benign_word_with_same_prefix(spark):
    stems = ("grobalt", "grobnik")
    model = fit_toxicity_model(
        spark,
        [
            (f"{generate_text(24, n, 300)} You {stems[n % 2]}x{n}.", n % 2)
            for n in range(300)
        ],
    )
    benign, toxic = (
        model.assess(pa.array([f"You {stem}ish." for stem in stems]), 0.5)
        .field("score")
        .to_pylist()
    )
    assert benign < 0.1 and toxic > 10 * benign


def test_ambiguous_word_scores_higher_in_short_text(spark):
    def make_example(seed):
        is_short, has_word = seed % 2 == 0, seed % 3 == 0
        return generate_text(
            16 if is_short else 1600, seed, 300
        ) + has_word * " zlorp", int(is_short and has_word)

    texts, labels = zip(*map(make_example, range(300, 330)))
    scores = (
        fit_toxicity_model(spark, map(make_example, range(300)))
        .assess(pa.array(texts), 0.5)
        .field("score")
        .to_numpy()
    )
    assert np.array_equal(scores >= 0.5, labels)


def test_document_score_is_noisy_or_of_sentence_scores(toxicity_model):
    baseline, result = toxicity_model.assess(
        pa.array(["", generate_text(400, 9, 300)]), sentence_threshold=0
    ).to_pylist()
    p_benign = np.prod([1 - sentence["score"] for sentence in result["offending"]])
    assert len(result["offending"]) == 50 and result["score"] == pytest.approx(
        1 - (1 - baseline["score"]) * p_benign
    )


def test_forward_matches_pairwise_sum_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = QualityModel(0.3, rng.normal(size=(4, 9)))
    features = SparseFeatures(
        np.array([0, 2, 3, 7, 2]), rng.normal(size=5), np.array([0, 4, 4, 5])
    )
    labels = np.eye(3)[0]
    terms = model.parameters[:, features.slots[:4]] * features.values[:4]
    pairwise_sum = sum(
        terms[1:, i] @ terms[1:, j] for i, j in combinations(range(4), 2)
    )
    assert model.forward(features)[0][:2] == pytest.approx(
        [0.3 + terms[0].sum() + pairwise_sum, 0.3]
    )

    def loss(delta):
        log_odds = QualityModel(0.3, model.parameters + delta).forward(features)[0]
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    step = 1e-6 * rng.normal(size=(4, 9))
    assert (model.gradient(features, labels) * step).sum() == pytest.approx(
        (loss(step) - loss(-step)) / 2, rel=1e-4
    )


def test_features_are_independent_of_batching():
    texts = ["", "One line\none line", generate_text(50, 1), "  "]
    batched = extract_features(pa.array(texts), np.arange(4)[:, None])
    for i, text in enumerate(texts):
        single = extract_features(pa.array([text]), np.array([[i]]))
        span = slice(*batched.offsets[i : i + 2])
        assert np.array_equal(single.slots, batched.slots[span]) and np.array_equal(
            single.values, batched.values[span]
        )


def test_factorization_machine_learns_word_metadata_interaction(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["aaa", "bbb"]), rng.choice(["web", None]))
        for doc_id in range(400)
    ]
    labels = [
        (doc_id, int((text == "aaa") == (site is None))) for doc_id, text, site in rows
    ]
    documents = table(spark, rows, "doc_id long, text string, site string")
    documents = documents.withColumn("text", concat_ws(" ", "text", "doc_id"))
    model = fit_quality(
        documents, table(spark, labels[:300], LABELS_SCHEMA), "label", ["site"]
    )
    scores = dict(score_quality(documents, model).select("doc_id", "score").collect())
    assert all((scores[doc_id] > 0.5) == label for doc_id, label in labels[300:])


def test_edge_case_rows_get_valid_scores(spark, toxicity_model, quality_model):
    rows = [
        (1, None),
        (2, ""),
        (3, "...\n"),
        (None, "x" * 300_000),
        (4, "twice"),
        (4, "twice"),
        (5, generate_text(300_000, 1)),
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "score", "offending", "label", "input_0"
    )
    for score_fn, model in (
        (score_toxicity, toxicity_model),
        (score_quality, quality_model),
    ):
        actual = score_fn(documents, model).drop("text").orderBy("doc_id").collect()
        assert len(actual) == len(rows) and all(
            0 <= row.score <= 1 and row.label == "theirs" for row in actual
        )
        assert actual[1].score == actual[2].score and actual[4].score == actual[5].score
        assert score_fn(table(spark, []), model).collect() == []


def test_save_and_load_preserves_scores(spark, folder, toxicity_model, quality_model):
    documents = table(
        spark,
        [(1, generate_toxic_text(4), "web"), (2, generate_text(60, 2), None)],
        "id long, text string, site string",
    )
    with_metadata = replace(quality_model, metadata_columns=("site",))
    cases = (
        (score_toxicity, toxicity_model),
        (score_quality, quality_model),
        (score_quality, with_metadata),
    )
    for i, (score_fn, model) in enumerate(cases):
        save_classifier(model, folder / f"{i}.npz")
        loaded = load_classifier(type(model), folder / f"{i}.npz")
        assert sorted(score_fn(documents, loaded).collect()) == sorted(
            score_fn(documents, model).collect()
        )
    with pytest.raises(FileExistsError):
        save_classifier(quality_model, folder / "0.npz")
    with pytest.raises(ValueError):
        load_classifier(ToxicityModel, folder / "1.npz")


def test_drop_low_quality_preserves_input_columns(spark, quality_model):
    df = with_conflicting_columns(
        table(spark, [(1, generate_text(60, 999)), (2, " | ".join(words(50, 999)))]),
        "score",
    )
    assert (
        drop_low_quality(df, quality_model, 0.3).collect()
        == df.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (1, 7)], [(1, 1)], [(1, 0), (2, 0)], [(2, 1)]]
)
def test_fit_handles_missing_classes(spark, labels):
    documents = table(spark, [(1, "some words"), (2, None)])
    labels = table(spark, labels, LABELS_SCHEMA)
    toxicity = score_toxicity(
        documents, fit_toxicity(documents, labels, "label", epochs=5)
    )
    quality = score_quality(documents, fit_quality(documents, labels, "label", steps=5))
    assert all(0 <= row.score <= 1 for row in toxicity.collect() + quality.collect())


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    rows = [
        (doc_id, "copy" if doc_id % 2 else f"text {doc_id:05}") for doc_id in range(200)
    ] * 2
    labels = table(
        spark,
        [(doc_id, label) for doc_id in range(200) for label in (0, 1)],
        LABELS_SCHEMA,
    )

    def sample(limits, partitions=3):
        documents = with_conflicting_columns(
            table(spark, rows, partitions=partitions), "id", "label", "size"
        )
        return sample_labelled_documents(
            documents, labels, "label", limits, "doc_id", "text"
        ).to_pydict()

    full_sample = sample(SampleLimits())
    assert sorted(full_sample["text"]) == sorted({text for _, text in rows}) and set(
        full_sample["label"]
    ) == {1}
    assert 0 < len(sample(SampleLimits(rows=30))["text"]) <= 30
    assert 90 <= len("".join(sample(SampleLimits(text_bytes=100))["text"])) <= 100
    assert sample(SampleLimits(rows=30)) == sample(SampleLimits(rows=30), partitions=1)


@pytest.mark.parametrize(
    "job, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, large_data_dir, job, label):
    true_labels = {
        row["doc_id"]: row[label] for row in read_rows(large_data_dir, "labels")
    }
    actual = job(spark, large_data_dir).collect()
    assert len(actual) == len(read_rows(large_data_dir, "documents", ["doc_id"]))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    held_out = [row for row in actual if row.held_out and row.doc_id in true_labels]
    assert (
        auc(
            [true_labels[row.doc_id] for row in held_out],
            [row.score for row in held_out],
        )
        > 0.95
    )
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, small_data_dir, folder, job
):
    flip_mask = is_held_out(col("doc_id")).cast("int")
    flipped_labels = {
        name: col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")
    }
    (folder / "labels.parquet").save(
        read_table(spark, small_data_dir, "labels").withColumns(flipped_labels)
    )
    masked_metadata = {"lang": lit("xx"), "source": lit("xx")}
    (folder / "documents.parquet").save(
        read_table(spark, small_data_dir, "documents").withColumns(masked_metadata)
    )
    assert sorted(job(spark, folder.path).collect()) == sorted(
        job(spark, small_data_dir).collect()
    )
