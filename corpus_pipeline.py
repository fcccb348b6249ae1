"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All stages but the last preserve their input columns, including extra ones. Every stage processes texts of any length
without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from coppice.llm.exact_dedup import drop_exact_duplicates
from coppice.llm.jaccard_join import drop_near_duplicates
from coppice.llm.mixing import mix_sources
from coppice.llm.quality import drop_low_quality
from coppice.llm.queries import (
    QUALITY_THRESHOLD,
    load_piece_vocabulary,
    train_quality_model,
    tokenize_documents,
)
from coppice.session import resolve_output_folder
from coppice.sources.catalog import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Null text scores as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the lowest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, and all rows with a null ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null is treated as a separate source."""
    return mix_sources(docs, place_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and verify the decode round trip. Null text yields null token IDs."""
    return tokenize_documents(docs, load_piece_vocabulary(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_copy),
    ("near_dedup", keep_first_near_copy),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next stage.

    Output goes to ``output_dir``, or to a new subfolder of the shared folder. Stages whose output already exists are
    skipped, so an interrupted run can be resumed.
    """
    folder, docs = resolve_output_folder(spark, output_dir), read_table(
        spark, sf_dir, "documents"
    )
    for name, stage in STAGES:
        (folder / name).publish(
            lambda staging_dir: stage(spark, docs, sf_dir).write.parquet(
                staging_dir.path
            )
        )
        docs = spark.read.parquet((folder / name).path)
    return docs
