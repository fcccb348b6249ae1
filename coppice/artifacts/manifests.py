"""Validate and read model bundle manifests. Each manifest is one nested row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    array_size,
    col,
    concat,
    exists,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)

from coppice.artifacts.files import EXPORT_FORMATS
from coppice.artifacts.stores import INVALID_SEGMENT_PATTERN, HASH_PREFIX
from coppice.errors import INVALID_PAYLOAD
from coppice.functions.columns import true_flag_names, holds, has_unique_elements
from coppice.functions.json_values import (
    Json,
    optimization_barrier,
    json_object_entries,
)

# Allowed artifact names and formats in a bundle.
WEIGHTS_ARTIFACT = "model_weights"
ARTIFACT_NAMES = (WEIGHTS_ARTIFACT, "preprocessor", "pipeline")
FORMATS = ("onnx", "ubj", "pickle", "checkpoint")

# A property is never published if its name contains one of these keywords or equals RUNTIME_PATH_PROPERTY.
SECRET_KEYWORDS = ("access", "credential", "key", "password", "secret", "token")
RUNTIME_PATH_PROPERTY = "runtime_storage_path"

UNSUPPORTED_FORMAT_CODE = "MODEL_FORMAT_UNSUPPORTED"


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _any_invalid(values: Column, predicate) -> Column:
    return exists(values, lambda value: ~holds(predicate(value)))


def find_manifest_problems(prefix: Column) -> Column:
    """Return the sorted names of checks that ``artifacts`` fails. Paths are validated with ``prefix`` prepended."""
    artifacts = col("artifacts")
    alternatives = _flatten_non_null(artifacts["alternatives"])
    files = _flatten_non_null(alternatives["files"])
    paths = transform(files["path"], lambda path: concat(prefix, path))

    def is_non_empty(items: Column) -> Column:
        return holds(array_size(items) > 0)

    problems = {
        "empty": ~is_non_empty(artifacts)
        | _any_invalid(artifacts["alternatives"], is_non_empty)
        | _any_invalid(alternatives["files"], is_non_empty),
        "name": ~has_unique_elements(artifacts["name"])
        | _any_invalid(artifacts["name"], lambda name: name.isin(*ARTIFACT_NAMES)),
        "required": _any_invalid(artifacts["required"], lambda flag: flag.isNotNull()),
        "format": exists(
            artifacts["alternatives"],
            lambda artifact_alternatives: ~has_unique_elements(
                artifact_alternatives["format"]
            ),
        )
        | _any_invalid(alternatives["format"], lambda name: name.isin(*FORMATS)),
        "path": ~has_unique_elements(paths)
        | _any_invalid(
            paths, lambda path: ~path.rlike(rf"[:\\]|{INVALID_SEGMENT_PATTERN}")
        ),
        "size": _any_invalid(files["size"], lambda size: size >= 0),
        "hash": _any_invalid(
            files["hash"],
            lambda digest: digest.rlike(rf"\A{HASH_PREFIX}[0-9a-fA-F]{{64}}\z"),
        ),
    }
    return true_flag_names(problems)


def requires_other_artifacts() -> Column:
    return exists(
        "artifacts",
        lambda artifact: (artifact["name"] != WEIGHTS_ARTIFACT) & artifact["required"],
    )


def check_manifests(bundles: DataFrame) -> DataFrame:
    """Return each bundle's sorted manifest ``problems`` and a ``verdict`` on whether it can be used for scoring."""
    status = (
        when(array_size("problems") > 0, INVALID_PAYLOAD)
        .when(
            requires_other_artifacts()
            | ~array_contains("artifacts.name", WEIGHTS_ARTIFACT),
            UNSUPPORTED_FORMAT_CODE,
        )
        .otherwise("OK")
    )
    checked = bundles.withColumn("problems", find_manifest_problems(lit("")))
    return checked.select("bundle_id", "problems", status.alias("verdict"))


def choose_weight_files(
    bundles: DataFrame, predict_format: str = "onnx", explain_format: str = "ubj"
) -> DataFrame:
    """Return the format and path of each bundle's weight files for prediction and explanation.

    An alternative is supported if exactly one of its files has its format's suffix. Selects the first supported
    alternative in the preferred format, falling back to the first supported one in any format.
    """

    def get_weight_file(alternative: Column) -> Column:
        format_name = lower(alternative["format"])
        paths = F.filter(
            alternative["files"]["path"],
            lambda path: lower(path).endswith(concat(lit("."), format_name)),
        )
        is_supported = format_name.isin(*EXPORT_FORMATS) & (array_size(paths) == 1)
        return when(
            is_supported,
            struct(format_name.alias("format"), get(paths, 0).alias("path")),
        )

    def select_weight_file(purpose: str, preferred_format: str) -> list[Column]:
        selected = get(
            concat(
                F.filter("supported", lambda file: file["format"] == preferred_format),
                "supported",
            ),
            0,
        )
        return [
            selected["format"].alias(f"{purpose}_format"),
            selected["path"].alias(f"{purpose}_path"),
        ]

    weights = get(
        F.filter("artifacts", lambda artifact: artifact["name"] == WEIGHTS_ARTIFACT), 0
    )
    supported = bundles.withColumn(
        "supported", array_compact(transform(weights["alternatives"], get_weight_file))
    )
    return supported.select(
        "bundle_id",
        *select_weight_file("predict", predict_format),
        *select_weight_file("explain", explain_format),
    )


def explode_declared_files(bundles: DataFrame) -> DataFrame:
    """Explode manifests into one row per file, with its array indexes, declared metadata and expected ``file_path``."""
    return (
        bundles.select(
            "bundle_id",
            "storage_prefix",
            posexplode("artifacts").alias("artifact_no", "artifact"),
        )
        .select(
            "*",
            posexplode("artifact.alternatives").alias("alternative_no", "alternative"),
        )
        .select("*", posexplode("alternative.files").alias("file_no", "file"))
        .select(
            *("bundle_id", "artifact_no", "alternative_no", "file_no", "file.*"),
            concat("storage_prefix", "file.path").alias("file_path"),
        )
    )


def get_publishable_properties(bundles: DataFrame) -> DataFrame:
    """Return one row per string-valued storage property with a non-sensitive key. Duplicate keys use the last value."""
    entries = col("entries")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return (
            array_position(reverse(entries["key"]), entry["key"])
            == array_size(entries) - index
        )

    parsed = bundles.select(
        "bundle_id",
        optimization_barrier(json_object_entries(col("storage_properties"))).alias(
            "entries"
        ),
    )
    properties = parsed.select(
        "bundle_id", inline(F.filter(entries, is_last_occurrence))
    )
    name, value = lower("key"), Json("value").string
    is_safe = (
        value.isNotNull()
        & (name != RUNTIME_PATH_PROPERTY)
        & ~name.rlike("|".join(SECRET_KEYWORDS))
    )
    return properties.filter(is_safe).select(
        "bundle_id", col("key").alias("property_name"), value.alias("property_value")
    )
