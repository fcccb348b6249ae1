"""Check whether a scoring run can load a model, using the same rules for manifest tables and single requests."""

import json
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from coppice.artifacts.files import EXPORT_FORMATS, verify_files
from coppice.artifacts.manifests import (
    UNSUPPORTED_FORMAT_CODE,
    WEIGHTS_ARTIFACT,
    find_manifest_problems,
    requires_other_artifacts,
)
from coppice.artifacts.stores import Store
from coppice.errors import INVALID_PAYLOAD, require

# This library's native model format and the suffix of its main file.
OWN_FORMAT = "checkpoint"
HEADER_FILE = "model.json"
# Placeholder artifacts accepted in a request for a registry model.
EMPTY_MODEL_ARTIFACTS = {WEIGHTS_ARTIFACT: {"required_for_inference": True}}

_EXPORT_SUFFIXES = tuple((name, f".{name}") for name in EXPORT_FORMATS)
_FILES_TYPE = "array<struct<path:string,size:bigint,hash:string>>"
_ARTIFACTS_TYPE = f"array<struct<name:string,required:boolean,alternatives:array<struct<format:string,files:{_FILES_TYPE}>>>>"


class DeclaredFile(NamedTuple):
    """Model file metadata declared in a manifest or request."""

    path: str
    size: int
    hash: str


class SelectedWeights(NamedTuple):
    """The format and files of the model weights selected for a run."""

    format: str
    files: tuple[DeclaredFile, ...]


@cache
def _admission_columns(suffixes: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """Build the ``weights`` and ``refusal`` (error code) columns.

    Weights use the first format with exactly one file matching its suffix.
    """
    alternatives = get(
        F.filter("artifacts", lambda artifact: artifact["name"] == WEIGHTS_ARTIFACT), 0
    )["alternatives"]

    def get_weights_for_format(format_name: str, suffix: str) -> Column:
        files = get(
            F.filter(
                alternatives, lambda alternative: alternative["format"] == format_name
            ),
            0,
        )["files"]
        main_paths = F.filter(files["path"], lambda path: lower(path).endswith(suffix))
        weights = struct(
            lit(format_name).alias("format"),
            get(main_paths, 0).alias("path"),
            files.alias("files"),
        )
        return when(array_size(main_paths) == 1, weights)

    is_invalid = array_size(find_manifest_problems(col("storage_prefix"))) > 0
    error_code = when(is_invalid, INVALID_PAYLOAD).when(
        requires_other_artifacts() | isnull("weights"), UNSUPPORTED_FORMAT_CODE
    )
    return coalesce(*(get_weights_for_format(*entry) for entry in suffixes)), error_code


def _with_admission(
    bundles: DataFrame, suffixes: tuple[tuple[str, str], ...]
) -> DataFrame:
    weights, error_code = _admission_columns(suffixes)
    return bundles.withColumn("weights", weights).withColumn("refusal", error_code)


def admit_models(bundles: DataFrame, store: Store) -> DataFrame:
    """Return each bundle's ``outcome`` (READY or an error code) and the ``path`` of its weights or first invalid file.

    Files are verified only for valid manifests, and only for the selected alternative.
    """
    checked = _with_admission(bundles, _EXPORT_SUFFIXES)
    selected_files = checked.filter("refusal IS NULL").select(
        "*", posexplode("weights.files").alias("file_no", "file")
    )
    declared_files = selected_files.selectExpr(
        "bundle_id",
        "weights.path AS main",
        "file_no",
        "file.*",
        "concat(storage_prefix, file.path) AS file_path",
    )
    is_intact = col("status") == "FOUND"
    outcome = (
        when(is_intact, "READY")
        .otherwise(concat(lit("MODEL_ARTIFACT_"), "status"))
        .alias("outcome")
    )
    path = when(is_intact, col("main")).otherwise(col("path")).alias("path")
    first_failure = F.min(struct(is_intact, "file_no", outcome, path)).alias("first")
    verified = (
        verify_files(declared_files, store).groupBy("bundle_id").agg(first_failure)
    )
    verified = verified.select("bundle_id", "first.outcome", "first.path")
    return verified.union(
        checked.filter("refusal IS NOT NULL").selectExpr("bundle_id", "refusal", "NULL")
    )


def serialize_artifacts(model_artifacts: Mapping) -> str:
    """Serialize a request's ``model_artifacts`` as bundle ``artifacts`` JSON, treating wrongly typed fields as null."""

    def get_typed_field(parent: object, name: str, expected_type: type) -> object:
        return (
            parent[name]
            if isinstance(parent, dict) and type(parent.get(name)) is expected_type
            else None
        )

    def normalize_alternative(entry: object) -> dict:
        files = (
            {
                name: get_typed_field(file, name, expected_type)
                for name, expected_type in DeclaredFile.__annotations__.items()
            }
            for file in get_typed_field(entry, "files", list) or ()
        )
        return {"format": get_typed_field(entry, "format", str), "files": list(files)}

    def normalize_artifact(name: str, artifact: object) -> dict:
        alternatives = list(
            map(
                normalize_alternative,
                get_typed_field(artifact, "alternatives", list) or (),
            )
        )
        return {
            "name": name,
            "required": get_typed_field(artifact, "required_for_inference", bool),
            "alternatives": alternatives,
        }

    return json.dumps(
        [
            normalize_artifact(name, artifact)
            for name, artifact in sorted(model_artifacts.items())
            if artifact is not None
        ]
    )


def resolve_weights(
    spark: SparkSession, artifacts: str, prefix: str
) -> SelectedWeights:
    """Select weights from the output of ``serialize_artifacts``, preferring the native format.

    Raises an error if the artifacts are malformed or unsupported.
    """
    bundle = spark.sql(
        f"SELECT from_json(:artifacts, '{_ARTIFACTS_TYPE}') AS artifacts, :prefix AS storage_prefix FROM VALUES (0)",
        {"artifacts": artifacts, "prefix": prefix},
    )
    (row,) = _with_admission(
        bundle, ((OWN_FORMAT, HEADER_FILE), *_EXPORT_SUFFIXES)
    ).collect()
    require(row.refusal != INVALID_PAYLOAD, "model.model_artifacts: malformed")
    require(
        not row.refusal,
        "model.model_artifacts: a required part can't be applied",
        UNSUPPORTED_FORMAT_CODE,
    )
    return SelectedWeights(
        row.weights.format, tuple(DeclaredFile(*file) for file in row.weights.files)
    )
