"""Jobs that validate model bundle manifests and artifact files."""

from pyspark.sql import DataFrame, SparkSession

from coppice.artifacts import admission, files, manifests
from coppice.artifacts.stores import FolderStore, Store, TableStore
from coppice.session import resolve_output_folder
from coppice.sources.catalog import read_table
from coppice.sources.location import Location


def _open_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Return a file store backed by ``store_dir`` if provided, otherwise by the ``stored_files`` table."""
    if store_dir:
        return FolderStore(Location(spark, store_dir))
    return TableStore(read_table(spark, data_dir, "stored_files"))


def admit_models_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check whether each bundle can be loaded for scoring, returning READY with its weight file or an error code."""
    return admission.admit_models(
        read_table(spark, data_dir, "bundles"), _open_store(spark, data_dir, store_dir)
    )


def verify_artifacts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Verify the size and hash of each file declared in a manifest, reporting FOUND, NOT_FOUND or CORRUPTED."""
    declared_df = manifests.explode_declared_files(
        read_table(spark, data_dir, "bundles")
    )
    verified_df = files.verify_files(
        declared_df, _open_store(spark, data_dir, store_dir)
    )
    return verified_df.select(
        "bundle_id",
        "artifact_no",
        "alternative_no",
        "file_no",
        "path",
        "actual_size",
        "status",
    )


def build_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the files of every staged export.

    Writes a manifest to ``manifests`` for each complete export and a row to ``failed`` for each incomplete one.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    store = _open_store(spark, data_dir, store_dir)
    staged_files_df = store.listing(files.STAGING_DIR)
    export_files_df = files.list_export_files(staged_files_df, store)
    (output_folder / "manifests").save(files.build_export_manifests(export_files_df))
    (output_folder / "failed").save(
        files.find_failed_exports(export_files_df, staged_files_df)
    )
    return export_files_df.drop("file_count")


def check_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report structural errors in each bundle's manifest and whether it is usable for scoring."""
    return manifests.check_manifests(read_table(spark, data_dir, "bundles"))


def choose_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bundle's weight files: one for prediction and one for explanation."""
    return manifests.choose_weight_files(read_table(spark, data_dir, "bundles"))


def safe_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage properties of each bundle that are safe to publish."""
    return manifests.get_publishable_properties(read_table(spark, data_dir, "bundles"))
