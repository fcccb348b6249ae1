"""Test that operators that shuffle return the same rows after partial loss of intermediate results."""

from collections import Counter

import numpy as np
import pytest

from coppice.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from coppice.llm.exact_dedup import find_exact_duplicates
from coppice.llm.jaccard_join import jaccard_join
from coppice.llm.license_templates import TEMPLATES
from coppice.llm.licenses import scan_licenses
from coppice.llm.mixing import mix_sources
from coppice.llm.passage_dedup import remove_repeated_passages
from tests.llm.helpers import generate_text, table

CORPUS_SCHEMA = (
    "doc_id long, text string, source string, path string, embedding array<double>"
)
OPERATORS = {
    "exact_dedup": find_exact_duplicates,
    "jaccard_join": jaccard_join,
    "passages": lambda df: remove_repeated_passages(df, block_bytes=16 << 10),
    "vectors": lambda df: find_near_duplicate_vectors(
        df, 0.98, GraphSettings(shard_size=70), "doc_id", label_column=None
    ),
    "licenses": lambda df: scan_licenses(df, repository_column="source"),
    "mixing": mix_sources,
}


def document(doc_id):
    text = generate_text(120, doc_id % 40) + (doc_id > 80) * f" w{doc_id}"
    embedding = np.random.default_rng(doc_id % 40).normal(size=8) + (doc_id > 80) * 0.01
    if doc_id % 50 == 1:
        return (
            doc_id,
            next(iter(TEMPLATES.values()))[0],
            "large",
            f"{doc_id % 3}/LICENSE",
            embedding.tolist(),
        )
    return (
        doc_id,
        text,
        "large" if doc_id % 10 else "small",
        f"{doc_id % 4}/{doc_id}.txt",
        embedding.tolist(),
    )


def simulate_executor_loss(spark):
    """Drop all cached blocks and every other map output of each shuffle. Return the number of map outputs dropped."""
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    tracker = spark._jsc.sc().env().mapOutputTracker()
    num_dropped = 0
    shuffles = tracker.shuffleStatuses().toList().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index, map_status in enumerate(shuffle._2().mapStatuses()):
            if map_status is not None and map_index % 2 == 0:
                tracker.unregisterMapOutput(
                    shuffle._1(), map_index, map_status.location()
                )
                num_dropped += 1
    return num_dropped


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_output_is_unaffected_by_executor_loss_and_input_order(spark, operator):
    rows = list(map(document, range(120)))
    result_df = operator(table(spark, rows, CORPUS_SCHEMA).repartition(4, "doc_id"))
    expected = Counter(map(repr, result_df.collect()))
    assert expected and simulate_executor_loss(spark)
    assert Counter(map(repr, result_df.collect())) == expected
    assert (
        Counter(
            map(
                repr,
                operator(
                    table(spark, rows[::-1], CORPUS_SCHEMA, partitions=1)
                ).collect(),
            )
        )
        == expected
    )
