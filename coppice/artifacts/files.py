"""Verify stored files against their manifests and list the files of staged exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from coppice.artifacts.stores import HASH_PREFIX, Store
from coppice.functions.columns import all_of, holds
from coppice.operators.skew import salted_join
from coppice.session import checkpoint

STAGING_DIR = "staging"
EXPORT_FORMATS = ("onnx", "ubj")
# Maximum files per format in one nested manifest row; longer lists are paginated.
FILES_PER_PAGE = 10_000


def verify_files(declared_files: DataFrame, store: Store) -> DataFrame:
    """Add ``actual_size`` and ``status`` (FOUND, NOT_FOUND or CORRUPTED) to rows of ``file_path``, ``size``, ``hash``.

    Paths are not normalized, so ``..`` segments are never resolved.
    """
    joined = salted_join(
        declared_files,
        store.digests(declared_files),
        ["file_path"],
        "left",
        spread_by=F.hash(*declared_files.columns),
    )
    hash_matches = col("hash").startswith(HASH_PREFIX) & (
        lower("hash") == col("file_hash")
    )
    is_intact = holds((col("size") == col("size_bytes")) & hash_matches)
    status = (
        when(col("size_bytes").isNull(), "NOT_FOUND")
        .when(is_intact, "FOUND")
        .otherwise("CORRUPTED")
    )
    return (
        joined.withColumn("status", status)
        .withColumnRenamed("size_bytes", "actual_size")
        .drop("file_hash")
    )


def _extract_staging_path_part(group_index: int) -> Column:
    return regexp_extract(
        "file_path",
        rf"(?s)\A{STAGING_DIR}/([^/]+)/(({'|'.join(EXPORT_FORMATS)})/.+)",
        group_index,
    )


def list_export_files(staged_files: DataFrame, store: Store) -> DataFrame:
    """List each file under ``staging/<export>/<format>/`` with its export's total size and ``publishable`` flag.

    ``staged_files`` is the store's listing of ``staging``. An export is publishable if it has every required format.
    """
    digests = store.digests(
        staged_files,
        col("file_path").startswith(f"{STAGING_DIR}/")
        & (_extract_staging_path_part(0) != ""),
    )
    path_parts = (
        _extract_staging_path_part(group_index).alias(name)
        for group_index, name in enumerate(["export_id", "path", "format"], start=1)
    )
    files = checkpoint(digests.select(*path_parts, "size_bytes", "file_hash"))
    export_stats = files.groupBy("export_id").agg(
        F.sum("size_bytes").alias("total_size_bytes"),
        all_of(bool_or(col("format") == name) for name in EXPORT_FORMATS).alias(
            "publishable"
        ),
        count("*").alias("file_count"),
    )
    return salted_join(files, export_stats, ["export_id"], "inner", spread_by="path")


def build_export_manifests(files: DataFrame) -> DataFrame:
    """Build a nested manifest for each publishable export, with one entry per format. Large manifests are paginated."""
    page_count = ceil(col("file_count") / FILES_PER_PAGE)
    paginated = files.filter("publishable").withColumn(
        "page_no", pmod(xxhash64("path"), page_count)
    )
    entry = struct(
        "path", col("size_bytes").alias("size"), col("file_hash").alias("hash")
    )
    page_key = ["export_id", "page_no", "total_size_bytes"]
    by_format = paginated.groupBy(*page_key, "format").agg(
        sort_array(collect_list(entry)).alias("files")
    )
    return by_format.groupBy(*page_key).agg(
        sort_array(collect_list(struct("format", "files"))).alias("alternatives")
    )


def find_failed_exports(files: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Return staged exports that are missing some or all of the required formats."""
    exports = staged_files.select(
        regexp_extract("file_path", rf"\A{STAGING_DIR}/([^/]+)/", 1).alias("export_id")
    )
    publishable = files.filter("publishable").select("export_id").distinct()
    failed = exports.filter(col("export_id") != "").distinct().subtract(publishable)
    return failed.withColumn("error_code", lit("MODEL_EXPORT_FAILED"))
