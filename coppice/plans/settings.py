"""Shared types and helpers for parsing validated requests into training and scoring specs."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from coppice.errors import require
from coppice.operators.oversampling import MAX_CLASSES
from coppice.plans.reading import DeclaredColumn

ENTITY, LABEL = "entity", "label"

# Jobs add these columns alongside the features, so feature names must not collide with them.
RESERVED_NAMES = frozenset(
    """entity label load_order event_time source_rows split_name fold_no copy_no part feature_vector margin
    probabilities pred_code pred_label pred_probability pred_value task_type threshold filter_mode filter_labels
    explain_mode explanation execution_id tenant_id model_ref progress_key""".split()
)

Setting = TypeVar("Setting")


@dataclass(frozen=True)
class ModelLimits:
    """Size limits for trained models, needed because vectors are dense and reports list every feature and class."""

    max_features: int = 4_096
    max_classes: int = MAX_CLASSES


@dataclass(frozen=True)
class StorageLocation:
    """A model's bucket and prefix, as specified in a request."""

    bucket: str
    prefix: str

    def __post_init__(self):
        is_literal_path = not re.search(r"[*?\[\]{}:\\]", self.prefix)
        require(
            is_literal_path,
            "prefix: has characters that file systems read as a pattern",
        )


def get_setting(section: Mapping | None, name: str, default: Setting) -> Setting:
    """Return a setting, or ``default`` if it is missing or null. It must have the same JSON type as ``default``."""
    value = (section or {}).get(name)
    require(
        value is None or type(value) is type(default), f"{name}: has the wrong type"
    )
    return default if value is None else value


def parse_declared_features(features: Sequence[Mapping]) -> tuple[DeclaredColumn, ...]:
    columns = tuple(DeclaredColumn.from_request(feature) for feature in features)
    has_no_reserved_names = not any(
        column.result.lower() in RESERVED_NAMES for column in columns
    )
    require(has_no_reserved_names, "features[].result_column: uses a reserved name")
    return columns


def resolve_positive_code(
    labels: Sequence[str], positive_label: object, default: int = 1
) -> int:
    """Return the code of a binary model's positive class."""
    if positive_label is None:
        return default
    require(
        str(positive_label) in labels,
        "positive_label_value: must name one of the two classes",
    )
    return labels.index(str(positive_label))
