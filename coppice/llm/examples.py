"""Labelled examples for the text classifiers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from coppice.functions.columns import named
from coppice.llm.texts import SLICE_BYTES, slices_of, sanitize_text

_NUM_FOLDS = 5
_SAMPLE_PARTS = 32


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 64 << 20


def is_held_out(document_id: Column) -> Column:
    """Check whether an id is in the deterministic 20% holdout split reserved for evaluation."""
    return crc32(document_id.cast("string")) % _NUM_FOLDS == 0


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
    extra_columns: Sequence[Column] = (),
) -> pa.Table:
    """Return a reproducible, randomly ordered sample within ``limits``: full ``text``, ``label`` and ``extra_columns``.

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels counts as 1. Texts are deduplicated
    so that a large duplicate group can't dominate the sample. Only the sampled texts are shuffled.
    """
    spark = documents.sparkSession
    document_id = named(id_column).cast("long").alias("id")
    sampled_labels = (
        labels.select(document_id, named(label_column).cast("double").alias("label"))
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(limits.rows)
    )
    texts = documents.select(
        document_id, sanitize_text(text_column).alias("text"), *extra_columns
    )
    text_hash = xxhash64("text").alias("text_hash")
    sizes = texts.join(broadcast(sampled_labels), "id").select(
        "id", "label", text_hash, octet_length("text").alias("size")
    )

    selected, remaining_bytes = {}, limits.text_bytes
    for row in (
        sizes.distinct()
        .orderBy(xxhash64("id"), "text_hash")
        .limit(limits.rows)
        .collect()
    ):
        if row.text_hash not in selected and row.size <= remaining_bytes:
            selected[row.text_hash] = {
                "id": row.id,
                "text_hash": row.text_hash,
                "label": row.label,
            }
            remaining_bytes -= row.size
    schema = pa.schema(
        {"id": pa.int64(), "text_hash": pa.int64(), "label": pa.float64()}
    )
    selected_df = spark.createDataFrame(
        pa.Table.from_pylist(list(selected.values()), schema)
    )
    sample = texts.select("*", text_hash).join(
        broadcast(selected_df), ["id", "text_hash"]
    )
    deduplicated = sample.repartition(_SAMPLE_PARTS, "text_hash").dropDuplicates(
        ["text_hash"]
    )
    return (
        deduplicated.sortWithinPartitions("text_hash").drop("id", "text_hash").toArrow()
    )


def iter_batches(
    sample: pa.Table, batch_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray, pa.Table]]:
    """Yield the texts, labels and table slice for each consecutive batch, without copying the whole sample."""
    for batch_slice in slices_of(sample["text"], batch_bytes):
        yield sample["text"][batch_slice].combine_chunks(), sample["label"][
            batch_slice
        ].to_numpy(), sample[batch_slice]
