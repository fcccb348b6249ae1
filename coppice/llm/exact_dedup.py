"""Exact deduplication in two passes, with SQL functions alone.

The first pass builds a Bloom filter of the hashes that may be repeated. In the second, rows that miss the filter are
unique and pass straight through; only the others are shuffled and compared by SHA-256. ``max_filter_blocks`` bounds
the broadcast filter: with more repeated texts than about twice that number, more unique rows take the shuffle, and
the results stay the same.

Texts are equal when they are identical after each run of ASCII whitespace is replaced by one space. Null counts as
empty, texts of any length are read whole, and an empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from coppice.functions.columns import named
from coppice.llm.bloom import MAX_BLOCKS, BloomFilter
from coppice.operators.skew import salted_join
from coppice.session import checkpoint

# Single spaces, which are most of the whitespace, need no replacing.
_WHITESPACE_TO_REPLACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalise_whitespace(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _WHITESPACE_TO_REPLACE, " ")


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the smallest id stays, a null id ranking last. Rows with the same id and equal texts all count in
    ``group_size`` but are listed once, so that exactly one row of each group is kept.
    """
    digest = sha2(normalise_whitespace(named(text_column)), 256).alias("text_sha256")
    digests = checkpoint(documents.select(named(id_column).alias("doc_id"), digest))
    hashed = xxhash64("text_sha256")
    suspects, unique = BloomFilter.of_repeated(
        digests, hashed, max_filter_blocks
    ).split(digests, hashed)

    groups = suspects.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = salted_join(
        suspects.distinct(),
        groups,
        ["text_sha256"],
        "inner",
        "doc_id",
        keys_from=suspects,
    )
    alone = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", kept, "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """One whole row for each distinct text: that of the smallest id, a null id ranking last.

    Among rows that tie in id, a hash of their values decides, so that the choice doesn't depend on row order.
    """
    text = normalise_whitespace(named(text_column))
    hashed = xxhash64(text)
    suspects, unique = BloomFilter.of_repeated(
        documents, hashed, max_filter_blocks
    ).split(documents, hashed)
    return unique.union(deduplicate_by_key(suspects, sha2(text, 256), id_column))


def deduplicate_by_key(rows: DataFrame, key: Column, id_column: str) -> DataFrame:
    """Each key's row of the smallest id. Every task chooses among its own rows first, which tames a hot key."""
    row = struct(*map(named, rows.columns))
    order = struct(
        named(id_column).isNull(), named(id_column), xxhash64(row.cast("string"))
    )
    keyed = rows.select(key.alias("key"), row.alias("row"), order.alias("order"))
    return keyed.groupBy("key").agg(min_by("row", "order").alias("row")).select("row.*")
