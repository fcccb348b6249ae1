"""Build protocol requests in Python. Columns are given as ``name`` or ``alias.name``, with an optional ``AS``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from coppice.artifacts.admission import EMPTY_MODEL_ARTIFACTS
from coppice.events.public_log import PROTOCOL_VERSION
from coppice.models.registry import REGISTRY_STORAGE
from coppice.operators.joins import Relation
from coppice.operators.selection import Filter, FilterValue
from coppice.protocol.training_rules import TASKS_BY_CATEGORY

_PRIMARY_ALIAS = "t0"
_MANIFEST_MEMBERS = (
    "model_id",
    "version_id",
    "algorithm_key",
    "storage",
    "model_artifacts",
)
_PARAMETER_TYPES = {str: "String", int: "Int64", float: "Float64"}


def _qualify_column(column: str) -> str:
    return column if "." in column else f"{_PRIMARY_ALIAS}.{column}"


def _build_column_spec(column: str) -> dict:
    source_column, _, result_column = _qualify_column(column).partition(" AS ")
    alias, name = source_column.split(".")
    origin = {"table_alias": alias, "column_name": name, "column_type": "Auto"}
    return {"origin": origin, "result_column": result_column or name}


def _build_feature_specs(
    columns: Sequence[str], treatments: Mapping[str, Mapping] | None = None
) -> list[dict]:
    base_specs = (
        {"feature_id": name, "display_name": name, "feature_role": "REGULAR"}
        for name in columns
    )
    return [
        {
            **base_spec,
            **_build_column_spec(name),
            "treatment": (treatments or {}).get(name),
        }
        for name, base_spec in zip(columns, base_specs)
    ]


def _category(task_type: str) -> str:
    return next(
        category for category, tasks in TASKS_BY_CATEGORY.items() if task_type in tasks
    )


def build_registry_manifest(
    model_id: str, version_id: str, storage: tuple[str, str] = REGISTRY_STORAGE
) -> dict:
    """Build a placeholder manifest for scoring with a model from the registry."""
    bucket, prefix = storage
    return {
        "model_id": model_id,
        "version_id": version_id,
        "algorithm_key": "boosted_trees",
        "storage": {"type": "registry", "bucket": bucket, "prefix": prefix},
        "model_artifacts": EMPTY_MODEL_ARTIFACTS,
    }


@dataclass(frozen=True)
class Source:
    """A request's input source. ``tables`` are aliased t0, t1, ... and the first is the primary table."""

    tables: Sequence[str]
    entity: str
    filters: Sequence[Filter] = ()
    relations: Sequence[Relation] = ()
    limit: int | None = None
    database: str = "default"

    def scope(self) -> dict:
        tables = [
            {
                "table_alias": f"t{index}",
                "database_name": self.database,
                "table_name": name,
                "role": "JOINED" if index else "PRIMARY",
            }
            for index, name in enumerate(self.tables)
        ]
        relations = [
            {
                "left_alias": relation.left,
                "right_alias": relation.right,
                "join_type": relation.join_type,
                "on": [
                    {"left_column": left, "right_column": right}
                    for left, right in relation.on
                ],
            }
            for relation in self.relations
        ]
        # The protocol requires an address, even though tables are resolved through the service's catalog.
        datasource = {
            "type": "HIVE",
            "host": "catalog.invalid",
            "port": 9083,
            "database_name": self.database,
        }
        return {"datasource": datasource, "tables": tables, "relations": relations}

    def _select(
        self,
        columns: Sequence[str],
        filters: Sequence[Filter],
        limit: int | None,
        params: dict,
        table_index: int = 0,
    ) -> str:
        def bind_param(value: FilterValue) -> str:
            params[name := f"p{len(params)}"] = str(value)
            return f"{{{name}:{_PARAMETER_TYPES[type(value)]}}}"

        def render_predicate(predicate: Filter) -> str:
            values = ", ".join(map(bind_param, predicate.values))
            return f"{_qualify_column(predicate.column)} {predicate.operator} {f'({values})' if predicate.operator == 'IN' else values}"

        clauses = {
            "SELECT": ", ".join(_qualify_column(column) for column in columns),
            "FROM": f"{self.database}.{self.tables[table_index]} t{table_index}",
            "WHERE": " AND ".join(map(render_predicate, filters)),
            "LIMIT": limit,
        }
        return " ".join(
            f"{keyword} {text}" for keyword, text in clauses.items() if text
        )

    def query(self, columns: Sequence[str]) -> dict:
        params = {}
        return {
            "sql": self._select(
                [self.entity, *columns], self.filters, self.limit, params
            ),
            "params": params,
        }

    def series_query(self, columns: Sequence[str], filters: Sequence[Filter]) -> dict:
        """Build a query on the last table only. Its key column must have the same name as the entity key."""
        params, table_index = {}, len(self.tables) - 1
        entity_key = f"t{table_index}.{self.entity.rpartition('.')[2]}"
        return {
            "sql": self._select(
                [entity_key, *columns], filters, None, params, table_index
            ),
            "params": params,
        }

    def quota_query(
        self, columns: Sequence[str], target: str, quotas: Mapping[FilterValue, int]
    ) -> dict:
        params = {}
        branches = [
            self._select(
                [self.entity, *columns],
                [*self.filters, Filter(target, "=", (label,))],
                quota,
                params,
            )
            for label, quota in quotas.items()
        ]
        return {
            "sql": " UNION ALL ".join(f"({branch})" for branch in branches),
            "params": params,
        }


@dataclass(frozen=True)
class Target:
    """The column to predict. ``labels`` are ordered by class code; if omitted, the column must contain the codes."""

    column: str
    task_type: str
    labels: Sequence[str] = ()
    positive_label: str | int | None = None


@dataclass(frozen=True)
class Pivot:
    """Settings for pivoting a time series window from the source's last table; see ``coppice.plans.pivot``.

    ``filters`` apply to the feature rows and ``target_filters`` to the target rows.
    """

    time: str
    start: date
    granularity: str
    periods: int
    series: str | None = None
    series_values: Sequence[str] = ()
    aggregation: str = "SUM"
    filters: Sequence[Filter] = ()
    target_filters: Sequence[Filter] = ()
    target_aggregation: str = "SUM"
    target_periods: int = 1

    def members(
        self, source: Source, features: Sequence[str], query_field: str
    ) -> dict:
        passthrough_fields = (
            "granularity",
            "periods",
            "aggregation",
            "target_aggregation",
            "target_periods",
        )
        keys = [self.time, self.series] if self.series else [self.time]
        return {
            "entity_sampling_query": source.query([]),
            query_field: source.series_query([*keys, *features], self.filters),
            "timeseries_pivot": {
                "time_column": _build_column_spec(self.time),
                "series_column": self.series and _build_column_spec(self.series),
                "series_values": list(self.series_values),
                "start": self.start.isoformat(),
                **{name: getattr(self, name) for name in passthrough_fields},
            },
        }


def build_training_request(
    job_id: str,
    version: tuple[str, str],
    source: Source,
    features: Sequence[str],
    target: Target | None,
    hyper_params: Mapping[str, object],
    *,
    algorithm: str | None = None,
    quotas: Mapping[FilterValue, int] | None = None,
    treatments: Mapping[str, Mapping] | None = None,
    pivot: Pivot | None = None,
    tenant_id: str = "default",
    **sections: Mapping,
) -> dict:
    """Build a training request for ``version = (model_id, version_id)``. Supervised tasks default to boosted trees.

    ``sections`` are additional top-level request fields, such as ``data_split`` or ``evaluation``.
    """
    category = _category(target.task_type) if target else "CLUSTERING"
    default_algorithm = {"REGRESSION": "boosted_trees_reg", "CLUSTERING": "kmeans"}.get(
        category, "boosted_trees"
    )
    columns = [*features, target.column] if target else features
    request = {
        "protocol_version": PROTOCOL_VERSION,
        "job_id": job_id,
        "tenant_id": tenant_id,
        "model_id": version[0],
        "version_id": version[1],
        "algorithm": {
            "category": category,
            "algorithm_key": algorithm or default_algorithm,
            "hyper_params": hyper_params,
        },
        **source.scope(),
        "features": _build_feature_specs(features, treatments),
        "data_query": {
            "mode": "DIRECT_QUERY",
            "entity_key": _build_column_spec(source.entity),
            "query": (
                source.quota_query(columns, target.column, quotas)
                if quotas
                else source.query(columns)
            ),
        },
        "storage_context": {
            "type": "nas",
            "bucket": "models",
            "prefix": f"{'/'.join(version)}/",
        },
    }
    if pivot:
        request["data_query"] = {
            "mode": "TIMESERIES_PIVOT",
            "entity_key": _build_column_spec(source.entity),
            "target_query": source.series_query(
                [pivot.time, *columns[len(features) :]], pivot.target_filters
            ),
            **pivot.members(source, features, "feature_query"),
        }
    if target:
        request["target"] = {
            **_build_column_spec(target.column),
            "display_name": target.column,
            "task_type": target.task_type,
            "label_mapping": {label: code for code, label in enumerate(target.labels)},
            "positive_label_value": target.positive_label,
        }
    if quotas:
        class_amounts = {str(label): quota for label, quota in quotas.items()}
        request["data_sampling"] = {
            "class_balance": {
                "strategy": "CUSTOM_AMOUNT",
                "class_amounts": class_amounts,
            }
        }
    return request | sections


def build_scoring_request(
    execution_id: str,
    manifest: Mapping,
    task_type: str,
    source: Source,
    features: Sequence[str],
    table: str,
    *,
    pivot: Pivot | None = None,
    result_filter: Mapping | None = None,
    tenant_id: str = "default",
    **extensions: object,
) -> dict:
    """Build a scoring request that writes its results to ``table``.

    ``manifest`` is a report's ``artifact_manifest``, which pins the model's files, or ``build_registry_manifest()``.
    ``extensions`` may include a ``decision_threshold`` and ``explanation`` options.
    """
    scope = source.scope()
    return {
        "protocol_version": PROTOCOL_VERSION,
        "execution_id": execution_id,
        "task_id": execution_id,
        "tenant_id": tenant_id,
        "model": {
            **{name: manifest[name] for name in _MANIFEST_MEMBERS},
            "task_type": task_type,
            "algorithm_category": _category(task_type),
        },
        "input": {
            **scope,
            "features": _build_feature_specs(features),
            "entity_key": _build_column_spec(source.entity),
            **(
                pivot.members(source, features, "query")
                if pivot
                else {"query": source.query(features)}
            ),
        },
        "output": {
            "datasource": scope["datasource"],
            "table_name": table,
            "result_filter": result_filter,
        },
        "extensions": extensions,
    }
