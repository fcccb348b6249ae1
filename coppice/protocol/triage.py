"""Validate requests against all protocol rules, either in bulk for a queue or individually before execution."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    map_contains_key,
    parse_json,
    when,
)

from coppice.errors import JobError, require
from coppice.events.lifecycle import TRAINING, is_training
from coppice.functions.columns import holds
from coppice.functions.json_values import (
    DOCUMENT_COLUMN,
    Json,
    optimization_barrier,
    with_parsed_json,
)
from coppice.functions.parameters import decode_parameters
from coppice.operators.selection import FilterValue
from coppice.protocol import source_rules as sources
from coppice.protocol import training_rules as training
from coppice.protocol.admission import (
    PROTOCOL_VIOLATION_SUFFIX,
    SCORING_ID_FIELDS,
    TRAINING_ID_FIELDS,
    digest,
    envelope_rules,
    rejection_code,
)
from coppice.protocol.rules import Rule, first_violation, only_if, optional_count_rule

Parameters = Mapping[tuple[str, str], FilterValue]

# Request field names defined by the protocol.
_OPTIONAL_TRAINING_SECTIONS = (
    "data_sampling",
    "data_split",
    "resource_limits",
    "feature_engineering",
    "evaluation",
)
_MODEL_ID_FIELDS = ("model_id", "version_id", "algorithm_key")
_PIVOT_QUERIES = ("entity_sampling_query", "feature_query", "target_query")
_CREDENTIAL_FIELDS = ("username", "password", "credential_ref", "connection_string")
_FIDELITY_DIMENSIONS = ("n_estimators", "data_fraction")


def _optional_object_rules(parent: Json, *names: str) -> list[Rule]:
    return [
        Rule("shape", parent[name].field, parent[name].absent | parent[name].is_object)
        for name in names
    ]


def _credential_rules(datasource: Json) -> list[Rule]:
    def has_valid_credential_type(name: Column, value: Json) -> Column:
        return ~name.isin(*_CREDENTIAL_FIELDS) | value.absent | value.string.isNotNull()

    credential_rule = Rule(
        "datasource",
        datasource.field,
        datasource.all_members(has_valid_credential_type),
    )
    return [credential_rule, *_optional_object_rules(datasource, "properties")]


def _data_query_rules(request: Json) -> list[Rule]:
    data_query = request["data_query"]
    query = request["data_query.query"]
    mode = data_query["mode"]
    entity_key = data_query["entity_key"]
    pivot = data_query["timeseries_pivot"]
    is_direct = mode.string == "DIRECT_QUERY"
    skip_key_check = (
        entity_key.absent
        & is_direct
        & ~holds(array_size(request["relations"].items) > 0)
    )
    pivot_rules = [
        rule
        for name in _PIVOT_QUERIES
        for rule in sources.query_rules(data_query[name])
    ]
    return [
        Rule("query", mode.field, is_direct | (mode.string == "TIMESERIES_PIVOT")),
        *only_if(
            is_direct,
            [
                *sources.query_rules(query),
                sources.parameter_rule(query, col("parameters")),
            ],
        ),
        *only_if(
            ~is_direct,
            [*pivot_rules, Rule("query", pivot.field, pivot.member_count > 0)],
        ),
        Rule(
            "entity",
            entity_key.field,
            skip_key_check
            | sources.is_valid_column(entity_key, sources.table_aliases(request)),
        ),
    ]


def _search_config_rules(config: Json) -> list[Rule]:
    """Build the algorithm-independent search space and scheduler rules that supplement the parameter catalogue."""
    search_space = config["search_space"]
    scheduler = config["scheduler"]

    def is_valid_domain(name: Column, domain: Json) -> Column:
        has_valid_scale = domain["scale"].absent | domain["scale"].is_one_of(
            ["LINEAR", "LOG"]
        )
        is_range = domain["type"].is_one_of(["INT", "FLOAT"]) & (
            domain["min"].number <= domain["max"].number
        )
        is_categorical = domain["type"].is_one_of(["ENUM", "BOOL"]) & (
            array_size(domain["choices"].items) > 0
        )
        return (is_range & has_valid_scale) | is_categorical

    resource = scheduler["resource_param"]
    min_resource = scheduler["min_resource"].number
    is_valid_resource = resource.is_one_of(_FIDELITY_DIMENSIONS) & ~map_contains_key(
        search_space.members, resource.string
    )
    halving_rule = Rule(
        "scheduler",
        scheduler.field,
        is_valid_resource
        & (min_resource > 0)
        & (min_resource <= scheduler["max_resource"].number),
    )
    return [
        Rule("space", search_space.field, search_space.all_members(is_valid_domain)),
        *only_if(scheduler["type"].is_one_of(["ASHA", "HYPERBAND"]), [halving_rule]),
    ]


def _training_rules(request: Json) -> list[Rule]:
    requires_target = request["algorithm.category"].string != "CLUSTERING"
    return [
        *envelope_rules(TRAINING_ID_FIELDS),
        *training.algorithm_rules(request),
        *_optional_object_rules(request, *_OPTIONAL_TRAINING_SECTIONS),
        *sources.training_source_rules(request),
        *_credential_rules(request["datasource"]),
        *sources.topology_rules(request),
        *sources.feature_rules(request),
        *_data_query_rules(request),
        *training.target_rules(request),
        *only_if(
            requires_target,
            [
                Rule(
                    "target",
                    "target.display_name",
                    request["target.display_name"].is_text,
                )
            ],
        ),
        *training.sampling_rules(request),
        *only_if(training.has_quotas(request), training.quota_rules(request)),
        *only_if(
            ~request["tuning"].absent,
            training.tuning_rules(request, training.is_boosted_algorithm(request)),
        ),
        *only_if(
            request["tuning.mode"].string == "AUTO",
            _search_config_rules(request["tuning.auto_config"]),
        ),
    ]


def _scoring_rules(request: Json) -> list[Rule]:
    model = request["model"]
    input_spec = request["input"]
    query = request["input.query"]
    prefix = model["storage.prefix"]
    return [
        *envelope_rules(SCORING_ID_FIELDS),
        *(
            Rule("model", model[name].field, model[name].is_text)
            for name in _MODEL_ID_FIELDS
        ),
        Rule(
            "model",
            "model.task_type",
            training.matches_category(model["task_type"], model["algorithm_category"]),
        ),
        Rule(
            "model",
            "model.label_mapping",
            training.is_valid_label_mapping(model["label_mapping"]),
        ),
        Rule(
            "model",
            "model.storage",
            model["storage"].is_object
            & (prefix.absent | sources.is_safe_storage_prefix(prefix)),
        ),
        Rule(
            "model", "model.model_artifacts", model["model_artifacts"].member_count > 0
        ),
        *_optional_object_rules(request, "execution", "output.result_filter"),
        *sources.scoring_source_rules(request),
        *_credential_rules(input_spec["datasource"]),
        *_credential_rules(request["output.datasource"]),
        *sources.topology_rules(input_spec),
        *sources.feature_rules(input_spec),
        Rule(
            "entity",
            "input.entity_key",
            sources.is_valid_column(
                input_spec["entity_key"], sources.table_aliases(input_spec)
            ),
        ),
        *sources.query_rules(query),
        sources.parameter_rule(query, col("parameters")),
        optional_count_rule("limits", input_spec["expected_total_rows"], lowest=0),
    ]


@cache
def _build_validation_columns(for_training: bool) -> tuple[Column, Column]:
    """Build expressions for the decoded parameters and first invalid field of a training or scoring request."""
    request = Json()
    query_path, build_rules = (
        ("data_query.query", _training_rules)
        if for_training
        else ("input.query", _scoring_rules)
    )
    return decode_parameters(
        request[query_path], strict=lit(not for_training)
    ), first_violation(build_rules(request), "field")


def _apply_validation(
    entries_df: DataFrame, parameters: Column, invalid_field: Column
) -> DataFrame:
    parsed_df = with_parsed_json(entries_df, "payload").withColumn(
        "parameters", parameters
    )
    validated_df = parsed_df.withColumn("field", optimization_barrier(invalid_field))
    return validated_df.withColumns(
        {"code": rejection_code(), "digest": digest()}
    ).drop(DOCUMENT_COLUMN)


def validate_entries(entries_df: DataFrame) -> DataFrame:
    """Validate queue entries, adding ``digest``, decoded ``parameters``, and the rejection ``code`` and ``field``."""
    validation_cols = (
        when(is_training(), training_col).otherwise(scoring_col)
        for training_col, scoring_col in zip(
            _build_validation_columns(True), _build_validation_columns(False)
        )
    )
    return _apply_validation(entries_df, *validation_cols)


def to_parameter_values(decoded_params: Sequence[Mapping | Row]) -> Parameters:
    """Convert decoded parameters to Python values, keyed by name and declared type."""

    def get_value(param: Mapping | Row) -> FilterValue:
        if param["integer_value"] is not None:
            return int(param["integer_value"])
        return (
            param["float_value"] if param["text_value"] is None else param["text_value"]
        )

    return {
        (param["param_name"], param["param_type"]): get_value(param)
        for param in decoded_params
    }


@dataclass(frozen=True)
class Request:
    """A request and its validation result. ``refusal`` holds the error if the request was rejected."""

    op_type: str
    op_id: str
    digest: str | None
    body: dict | None = None
    parameters: Parameters | None = None
    refusal: JobError | None = None

    @classmethod
    def from_triage(cls, row: Mapping | Row) -> "Request":
        identifiers = row["op_type"], row["op_id"], row["digest"]
        if row["code"]:
            return cls(
                *identifiers,
                refusal=JobError(row["code"], row["field"] + PROTOCOL_VIOLATION_SUFFIX)
            )
        return cls(
            *identifiers,
            json.loads(row["payload"]),
            to_parameter_values(row["parameters"] or ())
        )


def validate_request(
    spark: SparkSession, op_type: str, op_id: str, payload: str | None
) -> Request:
    """Validate a single request using the same rules as ``validate_entries``."""
    sql_args = {"op_type": op_type, "op_id": op_id, "payload": payload}
    entry_df = spark.sql(
        "SELECT :op_type AS op_type, :op_id AS op_id, string(:payload) AS payload",
        sql_args,
    )
    return Request.from_triage(
        _apply_validation(
            entry_df, *_build_validation_columns(op_type == TRAINING)
        ).collect()[0]
    )


def bind_parameters(
    spark: SparkSession, sql: str, raw_params: Mapping[str, str], strict: bool = True
) -> Parameters:
    """Decode the placeholders of ``sql`` from ``texts``, refusing missing, unused and ill-typed values."""
    query = Json(parse_json(lit(json.dumps({"sql": sql, "params": dict(raw_params)}))))
    decoded_df = spark.sql("VALUES (0)").select(
        decode_parameters(query, lit(strict)).alias("parameters")
    )
    rule = sources.parameter_rule(query, col("parameters"))
    parameters, is_valid = decoded_df.select("parameters", rule.passes).first()
    require(
        is_valid, "query.params: a value is missing, unused or not of its declared type"
    )
    return to_parameter_values(parameters)
