"""Save and load a fitted text classifier as a single file, so later jobs can score without labelled data."""

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np

from coppice.llm.quality import QualityModel
from coppice.llm.toxicity import ToxicityModel
from coppice.sources.location import Location

Classifier = TypeVar("Classifier", QualityModel, ToxicityModel)


def save_classifier(model: QualityModel | ToxicityModel, file: Location) -> None:
    """Atomically write the model as a compressed NumPy archive. The path must not already exist."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    if not file.create(buffer.getvalue()):
        raise FileExistsError(file.path)


def load_classifier(model_class: type[Classifier], file: Location) -> Classifier:
    """Load a model written by ``save_classifier``. Pickle is disabled, so a file can't execute arbitrary code."""
    with np.load(io.BytesIO(file.read_bytes()), allow_pickle=False) as archive:
        if set(archive) != {field.name for field in fields(model_class)}:
            raise ValueError(f"{file.path} holds no {model_class.__name__}")
        return model_class(
            *(
                _deserialize_field(archive[field.name], field.type)
                for field in fields(model_class)
            )
        )


def _deserialize_field(value: np.ndarray, field_type: type) -> object:
    return value if field_type is np.ndarray else field_type(value.tolist())
