"""Parse a validated training request into a typed job spec, rejecting protocol-valid options that are unsupported."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from coppice.errors import require
from coppice.functions.draws import DEFAULT_SEED
from coppice.models.losses import LOSS_SETTINGS
from coppice.models.mllib import MllibParams
from coppice.models.params import BoostingParams
from coppice.models.tasks import BINARY, CLUSTERING, MULTICLASS, Task
from coppice.models.tuning import TRIAL_BATCH_SIZE, SearchBudget, ParamRange
from coppice.operators.entities import labels_in_code_order
from coppice.operators.splitting import SplitRatios
from coppice.operators.treatments import FeatureTransform
from coppice.plans.pivot import PivotReadSpec
from coppice.plans.query_text import parse_read_specs
from coppice.plans.reading import DeclaredColumn, ReadSpec
from coppice.plans.settings import (
    ENTITY,
    LABEL,
    ModelLimits,
    StorageLocation,
    parse_declared_features,
    resolve_positive_code,
    get_setting,
)
from coppice.protocol.training_rules import (
    ALGORITHM_ALIASES,
    ALGORITHM_CATEGORIES,
    BOOSTED_ALGORITHMS,
    DEFAULT_RATIOS,
    QUOTA_STRATEGIES,
)
from coppice.protocol.triage import Request

DEFAULT_MAX_ROUNDS = 1000
DEFAULT_FOLDS = 5

# Optional training report artifacts and whether each is included by default.
REPORT_ARTIFACT_DEFAULTS = {
    "roc_curve": False,
    "threshold_analysis": False,
    "feature_importance": True,
    "correlation_matrix": False,
}

# Hyperparameters that configure the task or the report rather than the learner.
_TASK_SETTINGS = ("objective", "num_class", "eval_metric", *LOSS_SETTINGS)


@dataclass(frozen=True)
class SamplingConfig:
    """Entity sampling settings, applied in order: ``percent``, any class quotas, then ``limit``.

    ``quotas`` caps class sizes by raw label. Without it, undersampling reduces every class to the minority class size.
    ``targets`` sets the class sizes for oversampling and defaults to the majority class size.
    """

    percent: int | None = None
    limit: int | None = None
    seed: int = DEFAULT_SEED
    undersample: bool = False
    quotas: Mapping[str, int] | None = None
    oversample_method: str | None = None
    targets: Mapping[str, int] | None = None

    @classmethod
    def from_request(cls, section: Mapping) -> SamplingConfig:
        base_args = (
            section.get("sample_ratio"),
            section.get("sample_limit"),
            get_setting(section, "random_seed", DEFAULT_SEED),
        )
        class_balance = get_setting(section, "class_balance", {})
        if class_balance.get("strategy") in QUOTA_STRATEGIES:
            return cls(
                *base_args, undersample=True, quotas=class_balance.get("class_amounts")
            )
        method = get_setting(class_balance, "oversample_config", {}).get("method")
        return cls(
            *base_args,
            oversample_method=method,
            targets=class_balance.get("class_amounts"),
        )


@dataclass(frozen=True)
class SplitConfig:
    """Dataset split settings. Setting ``folds`` also enables cross-validation on the train split."""

    ratios: SplitRatios
    by_time: bool
    stratify: bool
    seed: int
    folds: int | None

    @classmethod
    def from_request(cls, section: Mapping) -> SplitConfig:
        ratios = (
            default if section.get(name) is None else section[name]
            for name, default in DEFAULT_RATIOS.items()
        )
        cv_config = get_setting(section, "cross_validation", {})
        return cls(
            ratios=SplitRatios(*ratios),
            by_time=section.get("strategy") == "TIME_ORDERED",
            stratify=get_setting(section, "stratify", False),
            seed=get_setting(section, "random_seed", DEFAULT_SEED) % 2**32,
            folds=(
                get_setting(cv_config, "folds", DEFAULT_FOLDS)
                if get_setting(cv_config, "enabled", False)
                else None
            ),
        )


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter search settings. Unsupported searches have no ``domains`` and use the supplied parameters."""

    sampler: str
    domains: tuple[ParamRange, ...]
    budget: SearchBudget
    scheduler: str

    @classmethod
    def from_request(cls, section: Mapping, is_boosted: bool) -> TuningConfig:
        sampler = section["sampler"]["type"]
        budget = section["budget"]
        search_space = (
            section["search_space"]
            if is_boosted and sampler in ("GRID", "RANDOM")
            else {}
        )
        return cls(
            sampler=sampler,
            domains=tuple(
                ParamRange(
                    name,
                    domain["min"],
                    domain["max"],
                    domain.get("step"),
                    domain.get("scale") == "LOG",
                )
                for name, domain in sorted(search_space.items())
            ),
            budget=SearchBudget(
                budget["max_trials"],
                budget.get("patience"),
                get_setting(budget, "parallelism", TRIAL_BATCH_SIZE),
            ),
            scheduler=get_setting(
                get_setting(section, "scheduler", {}), "type", "NONE"
            ),
        )


@dataclass(frozen=True)
class EvaluationConfig:
    """Metrics to report after each boosting round, and optional artifacts (``parts``) for the final report.

    AUC requires ranking all rows, so it is computed per round only if listed in ``realtime_metrics``.
    """

    primary_metric: str | None
    round_metrics: frozenset[str]
    parts: frozenset[str]

    @classmethod
    def from_request(cls, section: Mapping) -> EvaluationConfig:
        primary = get_setting(section, "primary_metric", "").strip().lower()
        additional, realtime = get_setting(
            section, "additional_metrics", []
        ), get_setting(section, "realtime_metrics", [])
        has_valid_names = all(
            isinstance(name, str) and name.strip() for name in additional + realtime
        )
        require(has_valid_names, "evaluation: metric names must be text")
        additional, realtime = (
            {name.strip().lower() for name in names} for names in (additional, realtime)
        )
        artifact_flags = get_setting(section, "artifacts", {})
        return cls(
            primary_metric=primary or None,
            round_metrics=frozenset(
                ({"loss", primary, *additional} - {"auc"}) | realtime
            ),
            parts=frozenset(
                name
                for name, default in REPORT_ARTIFACT_DEFAULTS.items()
                if get_setting(artifact_flags, name, default)
            ),
        )


def _resolve_algorithm_key(algorithm: Mapping) -> str:
    key = algorithm["algorithm_key"].lower()
    key = ALGORITHM_ALIASES.get(key, key)
    require(
        ALGORITHM_CATEGORIES.get(key) == algorithm["category"],
        "algorithm.algorithm_key: unsupported",
    )
    return key


def _resolve_class_labels(
    target: Mapping, hyper_params: Mapping, max_classes: int
) -> tuple[str, ...]:
    """Return class labels ordered by class code. Without a label mapping, the codes are used as labels."""
    if target.get("task_type") not in (BINARY, MULTICLASS):
        return ()
    labels = labels_in_code_order(get_setting(target, "label_mapping", {}))
    num_classes = (
        2
        if target["task_type"] == BINARY
        else get_setting(hyper_params, "num_class", len(labels))
    )
    require(
        2 <= num_classes <= max_classes, f"target: must have 2 to {max_classes} classes"
    )
    require(
        len(labels) in (0, num_classes),
        "target.label_mapping: doesn't fit the class count",
    )
    return labels or tuple(str(code) for code in range(num_classes))


def _parse_learner_params(
    body: Mapping, algorithm: str, split_config: SplitConfig
) -> BoostingParams | MllibParams:
    hyper_params = body["algorithm"]["hyper_params"]
    learner_params = {
        name: value
        for name, value in hyper_params.items()
        if name not in _TASK_SETTINGS
    }
    if algorithm not in BOOSTED_ALGORITHMS:
        require(
            not split_config.folds,
            "data_split.cross_validation: is offered for boosted trees",
        )
        return MllibParams(algorithm, learner_params, split_config.seed)
    patience = get_setting(body, "resource_limits", {}).get("early_stopping_patience")
    params = (
        BoostingParams(seed=split_config.seed)
        .updated(learner_params)
        .updated({"early_stopping_rounds": patience})
    )
    require(
        not params.early_stopping_rounds or split_config.ratios.validation,
        "early stopping needs a validation split",
    )
    return params


def _parse_declared_columns(
    body: Mapping, target: Mapping
) -> dict[str, DeclaredColumn]:
    """Return features keyed by result name, plus the entity key and target (if declared) under fixed names."""
    columns = {
        feature.result: feature for feature in parse_declared_features(body["features"])
    }
    columns_by_role = {ENTITY: body["data_query"].get("entity_key"), LABEL: target}
    return columns | {
        role: DeclaredColumn.from_request(column)
        for role, column in columns_by_role.items()
        if column
    }


def _build_direct_read(
    request: Request,
    columns: Mapping[str, DeclaredColumn],
    sampling_config: SamplingConfig,
) -> ReadSpec:
    base_read = ReadSpec.of_tables(request.body)
    branches = parse_read_specs(
        request.body["data_query"]["query"]["sql"],
        base_read,
        list(columns.values()),
        request.parameters,
    )
    if not sampling_config.quotas:
        require(len(branches) == 1, "query.sql: UNION ALL needs class amounts")
        return branches[0]

    # The per-class UNION ALL branches duplicate the quotas, so a single scan with those quotas replaces them.
    for branch in branches:
        filters_by_class = [
            (predicate.column, predicate.operator) for predicate in branch.filters
        ] == [(columns[LABEL].source, "=")]
        require(
            filters_by_class and branch.limit,
            "query.sql: each branch must select and limit exactly one class",
        )
    return base_read


def _resolve_input(
    request: Request, target: Mapping, sampling_config: SamplingConfig
) -> tuple[ReadSpec | PivotReadSpec, dict[str, str], dict[str, Mapping]]:
    """Return the read spec, the job-to-source column mapping, and each feature's declaration."""
    body = request.body
    features = {feature["result_column"]: feature for feature in body["features"]}
    if body["data_query"]["mode"] == "DIRECT_QUERY":
        columns = _parse_declared_columns(body, target)
        sources = {name: column.source for name, column in columns.items()}
        return _build_direct_read(request, columns, sampling_config), sources, features
    pivot = PivotReadSpec.from_request(
        body, body["data_query"], "feature_query", target
    )
    names = [*pivot.layout.names, ENTITY, *([LABEL] if target else [])]
    return (
        pivot,
        dict(zip(names, names)),
        {name: features[cell[0]] for name, cell in pivot.layout.cells.items()},
    )


@dataclass(frozen=True)
class TrainingSpec:
    """Training job configuration. ``sources`` maps the job's column names to source columns."""

    identity: Mapping[str, str]
    read: ReadSpec | PivotReadSpec
    sources: Mapping[str, str]
    feature_ids: Mapping[str, str]
    treatments: Mapping[str, FeatureTransform]
    task: Task
    class_labels: tuple[str, ...]
    positive_code: int
    algorithm: str
    params: BoostingParams | MllibParams
    max_rounds: int
    sampling: SamplingConfig
    splitting: SplitConfig
    tuning: TuningConfig | None
    evaluation: EvaluationConfig
    storage: StorageLocation
    limits: ModelLimits
    time_limit_seconds: int | None

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.feature_ids)

    @property
    def is_boosted(self) -> bool:
        return isinstance(self.params, BoostingParams)

    @classmethod
    def from_request(
        cls, request: Request, limits: ModelLimits = ModelLimits()
    ) -> TrainingSpec:
        body = request.body
        hyper_params = request.body["algorithm"]["hyper_params"]
        algorithm = _resolve_algorithm_key(body["algorithm"])
        target = {} if algorithm == "kmeans" else body["target"]
        labels = _resolve_class_labels(target, hyper_params, limits.max_classes)
        task = Task(target.get("task_type", CLUSTERING), len(labels))
        if algorithm in BOOSTED_ALGORITHMS:
            task = task.with_objective(hyper_params.get("objective"), hyper_params)
        sampling_config = SamplingConfig.from_request(
            get_setting(body, "data_sampling", {})
        )
        read_spec, sources, features = _resolve_input(request, target, sampling_config)
        require(
            len(features) <= limits.max_features,
            f"features: must be at most {limits.max_features}",
        )
        split_config = SplitConfig.from_request(get_setting(body, "data_split", {}))

        default_transform = get_setting(body, "feature_engineering", {})
        resource_limits = get_setting(body, "resource_limits", {})
        search_config = get_setting(body, "tuning", {}).get("auto_config")
        return cls(
            identity={
                name: body[name] for name in ("model_id", "version_id", "tenant_id")
            },
            read=read_spec,
            sources=sources,
            feature_ids={
                name: feature["feature_id"] for name, feature in features.items()
            },
            treatments={
                name: FeatureTransform.resolve(
                    default_transform, get_setting(feature, "treatment", {})
                )
                for name, feature in features.items()
            },
            task=task,
            class_labels=labels,
            positive_code=(
                resolve_positive_code(labels, target.get("positive_label_value"))
                if task.kind == BINARY
                else 1
            ),
            algorithm=algorithm,
            params=_parse_learner_params(body, algorithm, split_config),
            max_rounds=get_setting(resource_limits, "max_epochs", DEFAULT_MAX_ROUNDS),
            sampling=sampling_config,
            splitting=split_config,
            tuning=(
                TuningConfig.from_request(
                    search_config, algorithm in BOOSTED_ALGORITHMS
                )
                if search_config
                else None
            ),
            evaluation=EvaluationConfig.from_request(
                get_setting(body, "evaluation", {})
            ),
            storage=StorageLocation(
                body["storage_context"]["bucket"], body["storage_context"]["prefix"]
            ),
            limits=limits,
            time_limit_seconds=resource_limits.get("max_training_time_seconds"),
        )
