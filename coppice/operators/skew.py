"""Mitigate data skew when one key, or one small file, holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

# Keys beyond the most frequent ones hold under 0.4% of the rows each; adaptive execution handles the remaining skew.
_MAX_HOT_KEYS = 256
_MIN_ROWS_PER_SALT = 1000
_BYTES_PER_SCAN_TASK = 32 << 20
_COPIES_PER_TASK = 100_000


def min_shuffle_partitions(spark: SparkSession) -> int:
    """Return the minimum number of shuffle partitions needed to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work. Larger inputs aren't shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) > num_cores * _BYTES_PER_SCAN_TASK
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores)


def _salts_per_key(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salts for each key hash with more than one task's share of the rows."""
    sketch = expr(f"approx_top_k(key_hash, {_MAX_HOT_KEYS})")
    row_count, top_keys = (
        df.select(key_hash.alias("key_hash")).agg(F.count("*"), sketch).first()
    )
    rows_per_task = max(
        row_count / min_shuffle_partitions(df.sparkSession), _MIN_ROWS_PER_SALT
    )
    return {
        key: math.ceil(2 * count / rows_per_task)
        for key, count in top_keys or ()
        if count > rows_per_task
    }


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Column | str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``left_df`` across multiple tasks.

    If ``right_df`` is within the session's broadcast threshold, nothing is shuffled and a plain join is used.
    Otherwise a sketch of the join keys finds the hot keys; their rows get a salt from ``spread_by``, and only the
    matching rows of ``right_df`` are replicated per salt. Adaptive execution alone isn't enough: it can't split a join
    whose other side is an aggregate on the same key. If ``left_df`` is expensive to compute, pass a cheaper DataFrame
    with roughly the same keys as ``keys_from`` to build the sketch from.
    """
    on = list(on)
    broadcast_threshold = (
        left_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(right_df) <= broadcast_threshold:
        return left_df.join(right_df, on, how)
    key_hash = xxhash64(
        *(
            col(name).try_cast(left_df.schema[name].dataType.simpleString())
            for name in on
        )
    )
    hot_key_salts = _salts_per_key(
        left_df if keys_from is None else keys_from, key_hash
    )
    if not hot_key_salts:
        return left_df.join(right_df, on, how)
    salts_by_key = expr(
        "map("
        + ", ".join(f"{key}L, {num_salts}" for key, num_salts in hot_key_salts.items())
        + ")"
    )
    num_salts = coalesce(try_element_at(salts_by_key, key_hash), lit(1))
    # The partition id separates duplicate rows and, unlike a random number, is stable across task retries.
    salt = pmod(F.hash(spread_by, spark_partition_id()), num_salts)
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left_df.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str, key: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``index_col``. Large counts are split across tasks."""
    chunk_starts = sequence(
        lit(1).cast("bigint"), col(count_col), lit(_COPIES_PER_TASK)
    )
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        index_col, explode(chunk_starts)
    )
    chunk_end = least(col(index_col) + (_COPIES_PER_TASK - 1), col(count_col))
    chunks_df = chunks_df.repartition(
        min_shuffle_partitions(df.sparkSession), key, index_col
    )
    return chunks_df.withColumn(
        index_col, explode(sequence(col(index_col), chunk_end))
    ).drop(count_col)
