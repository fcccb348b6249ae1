"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of them (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.llm import pieces
from coppice.llm.embedding_dedup import find_near_duplicate_vectors
from coppice.llm.exact_dedup import find_exact_duplicates
from coppice.llm.examples import is_held_out
from coppice.llm.jaccard_join import jaccard_join
from coppice.llm.mixing import mix_sources, word_count
from coppice.llm.passage_dedup import remove_repeated_passages
from coppice.llm.quality import QualityModel, fit_quality, score_quality
from coppice.llm.toxicity import fit_toxicity, score_toxicity
from coppice.llm.vocabulary import Vocabulary
from coppice.session import checkpoint
from coppice.sources.catalog import read_table
from coppice.sources.location import Location

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the training split, with ``n_chars`` as the only metadata feature."""
    return fit_quality(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir),
        metadata_columns=["n_chars"],
    )


def load_piece_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the SentencePiece vocabulary from ``tokenizer_dir``, defaulting to the local path in ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Vocabulary.from_model(
        (Location(spark, folder) / PIECE_MODEL_FILE).read_bytes()
    )


def tokenize_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and whether the tokens decode to the original text."""
    encoded = pieces.encode_with_round_trip_check(
        documents.select("doc_id", "text"), vocabulary
    )
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "coalesce(array_size(token_ids), 0) AS n_tokens",
        "round_trips",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels, then score every document for toxicity and locate its toxic sentences."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(
        documents, fit_toxicity(documents, _read_training_labels(spark, data_dir))
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD, "n_sentences", "offending")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels, then score every document for quality."""
    return _select_predictions(
        score_quality(
            _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
        ),
        QUALITY_THRESHOLD,
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at a cosine similarity of at least 0.98, and keep the first of each cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and keep the first of each group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word 5-grams have a Jaccard similarity of at least 0.8."""
    return jaccard_join(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and an output hash per document."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and check that the encode/decode round trip is lossless."""
    return tokenize_documents(
        _read_documents(spark, data_dir), load_piece_vocabulary(spark)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document samples of a corpus-sized mixture, with sources rebalanced to 95% of the maximum entropy."""
    token_counts = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(col("text")).alias("n_tokens")
    )
    return mix_sources(checkpoint(token_counts), tokens=col("n_tokens")).select(
        *token_counts.columns, "place.*"
    )
