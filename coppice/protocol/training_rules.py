"""Validation rules for training requests: algorithm, target, sampling, class quotas and hyperparameter tuning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    forall,
    isnotnull,
    lit,
    lower,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract_all,
    sort_array,
    transform,
    try_element_at,
    when,
    zip_with,
)

from coppice.functions.columns import all_of, holds, translate
from coppice.functions.json_values import Json
from coppice.functions.parameters import PLACEHOLDER_PATTERN
from coppice.models.params import SEARCH_CATALOGUE
from coppice.protocol.rules import Rule, only_if, optional_count_rule
from coppice.protocol.source_rules import is_valid_column, result_columns, table_aliases

# The task types of each algorithm category, and the category of each known algorithm.
TASKS_BY_CATEGORY = {
    "CLASSIFICATION": ["BINARY_CLASSIFICATION", "MULTICLASS_CLASSIFICATION"],
    "REGRESSION": ["REGRESSION"],
    "TIMESERIES": ["TIMESERIES_FORECAST"],
    "CLUSTERING": ["CLUSTERING"],
}
ALGORITHM_CATEGORIES = {
    "boosted_trees": "CLASSIFICATION",
    "boosted_trees_reg": "REGRESSION",
    "random_forest": "CLASSIFICATION",
    "random_forest_reg": "REGRESSION",
    "logistic_regression": "CLASSIFICATION",
    "kmeans": "CLUSTERING",
}
BOOSTED_ALGORITHMS = ("boosted_trees", "boosted_trees_reg")
# Alternative algorithm keys accepted for boosted trees.
ALGORITHM_ALIASES = {"xgboost": "boosted_trees", "xgboost_reg": "boosted_trees_reg"}

# The values that the protocol allows for class balancing, splitting and tuning.
QUOTA_STRATEGIES = ("UNDERSAMPLE", "CUSTOM_AMOUNT")
BALANCE_STRATEGIES = ("NONE", *QUOTA_STRATEGIES, "OVERSAMPLE_SMOTE")
OVERSAMPLE_METHODS = ("SMOTE", "RANDOM_OVERSAMPLE", "ADASYN", "BORDERLINE_SMOTE")
DEFAULT_RATIOS = {"train_ratio": 0.7, "validation_ratio": 0.15, "test_ratio": 0.15}
SAMPLERS = ("GRID", "RANDOM", "BAYESIAN", "CMAES")
SCHEDULERS = ("NONE", "MEDIAN", "ASHA", "HYPERBAND")

_QUOTA_BRANCH_PATTERN = PLACEHOLDER_PATTERN + r"\s+(?i:LIMIT)\s+([0-9]+)"


def matches_category(task_type: Json, category: Json) -> Column:
    return array_contains(
        translate(category.string, TASKS_BY_CATEGORY), task_type.string
    )


def is_valid_label_mapping(mapping: Json) -> Column:
    """Check that the label mapping is absent or encodes its k labels as 0 to k-1."""
    codes = sort_array(
        transform(map_values(mapping.members), lambda code: Json(code).integer)
    )
    return mapping.absent | forall(
        transform(codes, lambda code, index: code == index), holds
    )


def algorithm_rules(request: Json) -> list[Rule]:
    category, key, hyperparams = (
        request["algorithm"][name]
        for name in ("category", "algorithm_key", "hyper_params")
    )
    return [
        Rule("algorithm", category.field, category.is_one_of(TASKS_BY_CATEGORY)),
        Rule("algorithm", key.field, key.is_text),
        Rule(
            "algorithm",
            category.field,
            ~holds(translate(key.string, ALGORITHM_CATEGORIES) != category.string),
        ),
        Rule("algorithm", hyperparams.field, hyperparams.is_object),
    ]


def target_rules(request: Json) -> list[Rule]:
    target = request["target"]
    category = request["algorithm.category"]
    mapping = target["label_mapping"]
    pos_label = target["positive_label_value"]
    is_feature = array_contains(
        result_columns(request["features"]), target["result_column"].string
    )
    is_known_label = map_contains_key(
        mapping.members, coalesce(pos_label.string, pos_label.integer.cast("string"))
    )
    has_labels = mapping.member_count > 0
    rules = [
        Rule("target", target.field, is_valid_column(target, table_aliases(request))),
        Rule("target", target["result_column"].field, ~is_feature),
        Rule(
            "task",
            target["task_type"].field,
            matches_category(target["task_type"], category),
        ),
        Rule("label_mapping", mapping.field, is_valid_label_mapping(mapping)),
        *only_if(
            has_labels,
            [
                Rule(
                    "positive_label", pos_label.field, pos_label.absent | is_known_label
                )
            ],
        ),
    ]
    return only_if(~category.string.eqNullSafe("CLUSTERING"), rules)


def _balance_rules(balance: Json, is_classifier: Column) -> list[Rule]:
    strategy = balance["strategy"]
    quotas = balance["class_amounts"]
    oversample_config = balance["oversample_config"]
    has_valid_quotas = (quotas.member_count > 0) & quotas.all_members(
        lambda _, quota: quota.integer >= 1
    )
    has_valid_method = oversample_config["method"].is_one_of(OVERSAMPLE_METHODS)
    return [
        Rule("balance", balance.field, is_classifier),
        Rule("balance", strategy.field, strategy.is_one_of(BALANCE_STRATEGIES)),
        Rule(
            "amounts",
            quotas.field,
            when(quotas.absent, strategy.string != "CUSTOM_AMOUNT").otherwise(
                has_valid_quotas
            ),
        ),
        Rule(
            "oversample",
            oversample_config.field,
            when(strategy.string == "OVERSAMPLE_SMOTE", has_valid_method).otherwise(
                oversample_config.absent
            ),
        ),
    ]


def sampling_rules(request: Json) -> list[Rule]:
    sampling = request["data_sampling"]
    split = request["data_split"]
    sample_percent = sampling["sample_ratio"]
    balance = sampling["class_balance"]
    strategy = split["strategy"]
    stratify = split["stratify"]
    is_classifier = request["algorithm.category"].string == "CLASSIFICATION"
    ratios = [
        when(split[name].absent, default).otherwise(split[name].number)
        for name, default in DEFAULT_RATIOS.items()
    ]
    is_random = strategy.absent | (strategy.string == "RANDOM")
    return [
        Rule(
            "sample",
            sample_percent.field,
            sample_percent.absent | sample_percent.integer.between(1, 99),
        ),
        optional_count_rule("sample", sampling["sample_limit"]),
        *only_if(~balance.absent, _balance_rules(balance, is_classifier)),
        Rule(
            "ratios",
            split.field,
            all_of(ratio.between(0, 1) for ratio in ratios)
            & (F.abs(sum(ratios) - 1) <= 1e-6),
        ),
        Rule("split", strategy.field, is_random | (strategy.string == "TIME_ORDERED")),
        Rule(
            "split",
            stratify.field,
            stratify.absent
            | ~stratify.boolean
            | (stratify.boolean & is_random & is_classifier),
        ),
    ]


def is_boosted_algorithm(request: Json) -> Column:
    """Check whether a job would resolve the algorithm key to boosted trees (case-insensitive, including aliases)."""
    return lower(request["algorithm.algorithm_key"].string).isin(
        *BOOSTED_ALGORITHMS, *ALGORITHM_ALIASES
    )


def tuning_rules(request: Json, is_boosted: Column | None = None) -> list[Rule]:
    """Build the validation rules for hyperparameter tuning.

    Search catalogue rules apply only where ``is_boosted`` is true. By default, this requires the algorithm key to
    exactly match one of ``BOOSTED_ALGORITHMS``.
    """
    is_boosted = (
        request["algorithm.algorithm_key"].is_one_of(BOOSTED_ALGORITHMS)
        if is_boosted is None
        else is_boosted
    )
    mode = request["tuning.mode"]
    config = request["tuning.auto_config"]
    sampler = config["sampler.type"]
    budget = config["budget"]
    search_space = config["search_space"]
    scheduler = config["scheduler.type"]

    def matches_catalogue(name: Column, domain: Json) -> Column:
        dtype = translate(
            name, {name: entry[0] for name, entry in SEARCH_CATALOGUE.items()}
        )
        bounds = translate(
            name,
            {
                name: [float(bound) for bound in entry[1:]]
                for name, entry in SEARCH_CATALOGUE.items()
            },
        )
        low = domain["min"].number
        high = domain["max"].number
        range_fits_type = (dtype != "INT") | ((low % 1 == 0) & (high % 1 == 0))
        return (
            (domain["type"].string == dtype)
            & low.between(bounds[0], high)
            & (high <= bounds[1])
            & range_fits_type
        )

    def has_valid_step(name: Column, domain: Json) -> Column:
        return when(domain["step"].absent, sampler.string != "GRID").otherwise(
            domain["step"].number > 0
        )

    boosting_rules = [
        Rule(
            "catalogue", search_space.field, search_space.all_members(matches_catalogue)
        ),
        Rule(
            "step",
            f"{search_space.field}.*.step",
            search_space.all_members(has_valid_step),
        ),
        Rule(
            "scheduler",
            scheduler.field,
            scheduler.absent | scheduler.is_one_of(SCHEDULERS),
        ),
    ]
    auto_tuning_rules = [
        Rule("sampler", sampler.field, sampler.is_one_of(SAMPLERS)),
        Rule("budget", budget["max_trials"].field, budget["max_trials"].integer >= 1),
        *(
            optional_count_rule("budget", budget[name])
            for name in ("patience", "parallelism")
        ),
        Rule("space", search_space.field, search_space.member_count > 0),
        *only_if(is_boosted, boosting_rules),
    ]
    return [
        Rule(
            "mode",
            mode.field,
            when(mode.string == "MANUAL", config.absent).when(
                mode.string == "AUTO", config.is_object
            ),
        ),
        *only_if(mode.string == "AUTO", auto_tuning_rules),
    ]


def has_quotas(request: Json) -> Column:
    balance = request["data_sampling.class_balance"]
    return (
        balance["strategy"].is_one_of(QUOTA_STRATEGIES)
        & balance["class_amounts"].is_object
    )


def class_amounts(request: Json) -> Column:
    return request["data_sampling.class_balance.class_amounts"].members


def extract_branch_parts(request: Json, group: int = 1) -> Column:
    """Extract the parameter name (group 1) or limit (group 3) from each ``{name:type} LIMIT n`` in the query."""
    return regexp_extract_all(
        coalesce(request["data_query.query.sql"].string, lit("")),
        lit(_QUOTA_BRANCH_PATTERN),
        group,
    )


def quota_rules(request: Json) -> list[Rule]:
    """Build rules requiring one query branch per class quota, with a matching class label and LIMIT."""
    quotas = class_amounts(request)
    query = request["data_query.query"]
    param_names = extract_branch_parts(request)
    params = query["params"].members
    class_labels = transform(
        param_names, lambda name: Json(try_element_at(params, name)).string
    )
    all_params_bound = forall(class_labels, isnotnull)
    limit_matches = zip_with(
        class_labels,
        extract_branch_parts(request, group=3),
        lambda label, limit: Json(try_element_at(quotas, label)).integer
        == limit.try_cast("bigint"),
    )
    param_names_match = sort_array(param_names) == sort_array(
        coalesce(map_keys(params), array())
    )
    return [
        Rule(
            "branches",
            query["sql"].field,
            array_size(param_names) == array_size(map_keys(quotas)),
        ),
        Rule("parameters", query["params"].field, param_names_match & all_params_bound),
        Rule(
            "classes",
            query["params"].field,
            sort_array(class_labels) == sort_array(map_keys(quotas)),
        ),
        Rule("limits", query["sql"].field, forall(limit_matches, holds)),
    ]
