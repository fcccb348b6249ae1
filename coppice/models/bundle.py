"""Publish a model as a folder of files with the protocol's manifest, and load it using only that manifest."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.ml import PipelineModel

from coppice.artifacts.admission import (
    HEADER_FILE,
    OWN_FORMAT,
    DeclaredFile,
    SelectedWeights,
)
from coppice.artifacts.manifests import UNSUPPORTED_FORMAT_CODE, WEIGHTS_ARTIFACT
from coppice.artifacts.stores import HASH_PREFIX
from coppice.errors import require
from coppice.models.checkpoints import read_trees, write_trees
from coppice.models.model import Model
from coppice.models.registry import validate_trees
from coppice.models.tasks import Task
from coppice.operators.timeseries import PivotLayout
from coppice.operators.treatments import Preprocessor
from coppice.sources.location import Location

MANIFEST_FILE = "manifest.json"
TREES_FILE = "trees.parquet"
_MLLIB_DIR = "mllib"
_PREPROCESSOR_DIR = "preprocessor"
_IDENTITY_FIELDS = ("model_id", "version_id", "tenant_id", "algorithm_key")


def _model_metadata(model: Model) -> dict:
    """Return the metadata shared by the manifest and the model header."""
    return {
        **{
            name: getattr(model, name)
            for name in (
                *_IDENTITY_FIELDS,
                "input_names",
                "class_labels",
                "positive_code",
            )
        },
        "task_type": model.task.kind,
        "objective": model.task.objective if model.is_boosted else None,
        "pivot_layout": model.pivot and asdict(model.pivot),
    }


def _write_files(model: Model, folder: Location) -> None:
    if model.is_boosted:
        write_trees(model.learner, folder / TREES_FILE)
    else:
        model.learner.save((folder / _MLLIB_DIR).path)
    if model.preprocessor:
        model.preprocessor.save(folder / _PREPROCESSOR_DIR)
    header = {
        **_model_metadata(model),
        "classes": model.task.classes,
        "objective_settings": asdict(model.task.loss),
        "base_margins": model.learner.base_margins if model.is_boosted else None,
        "has_preprocessor": model.preprocessor is not None,
        "other_files": folder.files(),
    }
    (folder / HEADER_FILE).create_json(header)


def _build_file_claim(folder: Location, path: str) -> DeclaredFile:
    return DeclaredFile(
        path, (folder / path).size(), HASH_PREFIX + (folder / path).sha256()
    )


def publish_model(
    model: Model,
    folder: Location,
    job_id: str = "",
    prefix: str | None = None,
    before_commit: Callable[[], None] = lambda: None,
) -> dict:
    """Atomically write the model's files and manifest, and return the manifest.

    ``prefix`` is the folder's path relative to its bucket and defaults to the last path segment. Nothing is published
    if ``before_commit`` raises. If the folder already contains a model, it is left unchanged, and that model must come
    from the same job.
    """
    prefix = prefix or f"{folder.address.rpartition('/')[2]}/"
    bucket = f"{folder.address}/".removesuffix(f"/{prefix}")

    def write_bundle(staging_dir: Location) -> None:
        _write_files(model, staging_dir)
        files = [
            _build_file_claim(staging_dir, path)._asdict()
            for path in staging_dir.files()
        ]
        weights = {
            "required_for_inference": True,
            "alternatives": [{"format": OWN_FORMAT, "files": files}],
        }
        manifest = {
            **_model_metadata(model),
            "job_id": job_id,
            "created_at": datetime.now(UTC).isoformat(),
            "storage": {
                "type": "nas",
                "bucket": bucket,
                "prefix": prefix,
                "properties": {},
            },
            "model_artifacts": {WEIGHTS_ARTIFACT: weights},
            "total_size_bytes": sum(file["size"] for file in files),
        }
        (staging_dir / MANIFEST_FILE).create_json(manifest)
        before_commit()

    folder.publish(write_bundle)
    published = (
        (folder / MANIFEST_FILE).read_json()
        if (folder / MANIFEST_FILE).exists()
        else {}
    )
    require(
        published.get("job_id") == job_id,
        "storage_context.prefix: the folder is taken",
        "MODEL_EXPORT_FAILED",
    )
    return published


def published_files(manifest: Mapping) -> tuple[DeclaredFile, ...]:
    """Return the files listed in a manifest written by ``publish_model``."""
    return tuple(
        DeclaredFile(**file)
        for file in manifest["model_artifacts"][WEIGHTS_ARTIFACT]["alternatives"][0][
            "files"
        ]
    )


def verify_bundle(folder: Location, files: Sequence[DeclaredFile]) -> None:
    """Raise on the first of ``files`` that is missing or has a size or hash mismatch. No other file is opened."""
    for file in files:
        require(
            (folder / file.path).is_file(),
            "model: a declared file is missing",
            "MODEL_ARTIFACT_NOT_FOUND",
        )
        is_intact = _build_file_claim(folder, file.path) == file._replace(
            hash=file.hash.lower()
        )
        require(
            is_intact,
            "model: a file differs from what was declared",
            "MODEL_ARTIFACT_CORRUPTED",
        )


def load_model(folder: Location, weights: SelectedWeights | None = None) -> Model:
    """Load the model in ``folder`` after verifying the files listed in ``weights`` or, by default, in its manifest."""
    if weights is None:
        require(
            (folder / MANIFEST_FILE).exists(),
            "model: its manifest is missing",
            "MODEL_ARTIFACT_NOT_FOUND",
        )
        weights = SelectedWeights(
            OWN_FORMAT, published_files((folder / MANIFEST_FILE).read_json())
        )
    verify_bundle(folder, weights.files)
    declared_paths = {file.path for file in weights.files}
    require(
        weights.format == OWN_FORMAT and HEADER_FILE in declared_paths,
        "model: its format can't be loaded",
        UNSUPPORTED_FORMAT_CODE,
    )
    header = (folder / HEADER_FILE).read_json()
    require(
        declared_paths.issuperset(header["other_files"]),
        "model: needs an undeclared file",
        "MODEL_ARTIFACT_NOT_FOUND",
    )

    task = Task(header["task_type"], header["classes"])
    base_margins = header["base_margins"]
    model = Model(
        (
            task.with_objective(header["objective"], header["objective_settings"])
            if base_margins
            else task
        ),
        tuple(header["input_names"]),
        (
            read_trees(folder / TREES_FILE, base_margins)
            if base_margins
            else PipelineModel.load((folder / _MLLIB_DIR).path)
        ),
        tuple(header["class_labels"]),
        header["positive_code"],
        (
            Preprocessor.load(folder / _PREPROCESSOR_DIR)
            if header["has_preprocessor"]
            else None
        ),
        pivot=header["pivot_layout"] and PivotLayout.from_json(header["pivot_layout"]),
        **{name: header[name] for name in _IDENTITY_FIELDS},
    )
    if model.is_boosted:
        validate_trees(model)
    return model
