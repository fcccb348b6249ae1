"""Parse a validated scoring request into a typed job spec.

Extensions are optional, so malformed ones are ignored. A malformed label filter is rejected, as it affects the output.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from coppice.artifacts.admission import serialize_artifacts
from coppice.errors import require
from coppice.events.progress import REPORT_INTERVAL_ROWS
from coppice.models.results import FILTER_MODES, RunOptions
from coppice.models.scoring import APPROXIMATE, EXACT
from coppice.operators.entities import labels_in_code_order
from coppice.plans.pivot import PivotReadSpec
from coppice.plans.query_text import parse_read_specs
from coppice.plans.reading import DeclaredColumn, ReadSpec
from coppice.plans.settings import (
    ENTITY,
    StorageLocation,
    parse_declared_features,
    get_setting,
)
from coppice.protocol.triage import Request


def _parse_threshold(extensions: object) -> float | None:
    match extensions:
        case {"decision_threshold": threshold} if (
            type(threshold) in (int, float) and 0 <= threshold <= 1
        ):
            return float(threshold)
    return None


def _parse_explain_mode(extensions: object) -> str | None:
    match extensions:
        case {"explanation": {"enabled": True, **options}}:
            approximate = options.get("approximate", False)
            if (
                isinstance(approximate, bool)
                and str(options.get("method") or "TREE_SHAP").upper() == "TREE_SHAP"
            ):
                return APPROXIMATE if approximate else EXACT
    return None


def _parse_label_filter(
    label_filter: Mapping | None,
) -> tuple[str | None, tuple[str, ...]]:
    if label_filter is None:
        return None, ()
    mode = get_setting(label_filter, "mode", "").upper()
    labels = get_setting(label_filter, "labels", [])
    require(
        mode in FILTER_MODES and all(isinstance(label, str) for label in labels),
        "output.result_filter: malformed",
    )
    return mode, tuple(labels)


@dataclass(frozen=True)
class RequestedModel:
    """The model referenced by a scoring request, with the metadata the request expects it to have."""

    model_id: str
    version_id: str
    storage: StorageLocation
    artifacts: str
    task_type: str
    class_labels: tuple[str, ...]
    positive_label: str | None

    @classmethod
    def from_request(cls, model: Mapping) -> RequestedModel:
        positive_label = model.get("positive_label_value")
        return cls(
            model_id=model["model_id"],
            version_id=model["version_id"],
            storage=StorageLocation(
                get_setting(model["storage"], "bucket", ""),
                get_setting(model["storage"], "prefix", ""),
            ),
            artifacts=serialize_artifacts(model["model_artifacts"]),
            task_type=model["task_type"],
            class_labels=labels_in_code_order(get_setting(model, "label_mapping", {})),
            positive_label=None if positive_label is None else str(positive_label),
        )


def _parse_input(
    request: Request,
) -> tuple[ReadSpec | PivotReadSpec, DeclaredColumn, tuple[DeclaredColumn, ...]]:
    """Return the request's read spec, entity key and feature columns."""
    section = request.body["input"]
    if section.get("timeseries_pivot") is not None:
        pivot = PivotReadSpec.from_request(section, section, "query")
        return (
            pivot,
            DeclaredColumn(ENTITY, ENTITY),
            tuple(DeclaredColumn(name, name) for name in pivot.layout.names),
        )
    entity = DeclaredColumn.from_request(section["entity_key"])
    features = parse_declared_features(section["features"])
    read_spec, *extra_specs = parse_read_specs(
        section["query"]["sql"],
        ReadSpec.of_tables(section),
        [entity, *features],
        request.parameters,
    )
    require(not extra_specs, "query.sql: a scoring query is a single SELECT")
    return read_spec, entity, features


@dataclass(frozen=True)
class ScoringSpec:
    """``features`` are sorted, as only the model's feature order matters. Results go to ``table`` in ``database``."""

    model: RequestedModel
    read: ReadSpec | PivotReadSpec
    entity: DeclaredColumn
    features: tuple[DeclaredColumn, ...]
    table: str
    database: str
    options: RunOptions = RunOptions()
    tenant_id: str = ""
    time_limit_seconds: int | None = None
    progress_interval_rows: int = REPORT_INTERVAL_ROWS

    @property
    def sources(self) -> dict[str, str]:
        """Mapping from the job's column names to their source columns."""
        return {ENTITY: self.entity.source} | {
            feature.result: feature.source for feature in self.features
        }

    @classmethod
    def from_request(cls, request: Request) -> ScoringSpec:
        body = request.body
        read_spec, entity, features = _parse_input(request)
        extensions = body.get("extensions")
        execution = get_setting(body, "execution", {})
        filter_mode, filter_labels = _parse_label_filter(
            body["output"].get("result_filter")
        )
        return cls(
            model=RequestedModel.from_request(body["model"]),
            read=read_spec,
            entity=entity,
            features=tuple(sorted(features)),
            table=body["output"]["table_name"],
            database=body["output"]["datasource"]["database_name"],
            options=RunOptions(
                _parse_threshold(extensions),
                filter_mode,
                filter_labels,
                _parse_explain_mode(extensions),
            ),
            tenant_id=body["tenant_id"],
            time_limit_seconds=execution.get("max_execution_time_seconds"),
            progress_interval_rows=get_setting(
                execution, "progress_report_interval_rows", REPORT_INTERVAL_ROWS
            ),
        )
