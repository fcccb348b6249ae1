"""Input and output validation rules for training and scoring requests: data sources, tables, columns and queries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    concat,
    forall,
    map_keys,
    regexp_replace,
    transform,
    when,
)

from coppice.artifacts.stores import INVALID_SEGMENT_PATTERN
from coppice.functions.columns import holds, has_unique_elements
from coppice.functions.json_values import Json
from coppice.operators.joins import JOIN_TYPES
from coppice.protocol.rules import Rule, optional_count_rule

# Data source types, table roles and feature roles allowed by the protocol.
DATASOURCE_TYPES = ("CLICKHOUSE", "DORIS", "HIVE", "JDBC")
TABLE_ROLES = PRIMARY, JOINED = ("PRIMARY", "JOINED")
FEATURE_ROLES = ("REGULAR", "TEMPORAL_KEY", "KNOWN_FUTURE")

# Optional limits for training and scoring requests.
TRAINING_LIMITS = ("max_epochs", "early_stopping_patience", "max_training_time_seconds")
SCORING_LIMITS = (
    "batch_size",
    "max_execution_time_seconds",
    "progress_report_interval_rows",
)


def _datasource_rule(source: Json) -> Rule:
    has_address = source.has_texts("host", "database_name") & source[
        "port"
    ].integer.between(1, 65535)
    return Rule(
        "datasource",
        source.field,
        source["type"].is_one_of(DATASOURCE_TYPES) & has_address,
    )


def is_safe_storage_prefix(prefix: Json) -> Column:
    """Check that a storage prefix is a directory path within its bucket."""
    return prefix.string.endswith("/") & ~regexp_replace(
        prefix.string, r"/\z", ""
    ).rlike(INVALID_SEGMENT_PATTERN)


def training_source_rules(request: Json) -> list[Rule]:
    storage = request["storage_context"]
    return [
        _datasource_rule(request["datasource"]),
        *(
            optional_count_rule("limits", request["resource_limits"][name])
            for name in TRAINING_LIMITS
        ),
        Rule(
            "destination", storage.field, storage.has_texts("type", "bucket", "prefix")
        ),
        Rule(
            "destination",
            storage["prefix"].field,
            is_safe_storage_prefix(storage["prefix"]),
        ),
    ]


def scoring_source_rules(request: Json) -> list[Rule]:
    return [
        _datasource_rule(request["input.datasource"]),
        _datasource_rule(request["output.datasource"]),
        *(
            optional_count_rule("limits", request["execution"][name])
            for name in SCORING_LIMITS
        ),
        Rule("destination", "output.table_name", request["output.table_name"].is_text),
    ]


def table_aliases(scope: Json) -> Column:
    return scope["tables"].each(lambda table: table["table_alias"].string)


def topology_rules(scope: Json) -> list[Rule]:
    """Require the ``tables`` and ``relations`` in ``scope`` to form one join tree rooted at a single primary table."""
    tables = scope["tables"]
    relations = scope["relations"]
    aliases = table_aliases(scope)

    def map_relations(func) -> Column:
        return coalesce(relations.each(func), array())

    def is_valid_table(table: Json) -> Column:
        return table.has_texts("table_alias", "database_name", "table_name") & table[
            "role"
        ].is_one_of(TABLE_ROLES)

    def is_valid_join(relation: Json) -> Column:
        has_join_keys = relation["on"].is_list_of(
            lambda pair: pair.has_texts("left_column", "right_column")
        )
        return relation["join_type"].is_one_of(JOIN_TYPES) & has_join_keys

    primary_aliases = array_compact(
        tables.each(
            lambda table: when(
                table["role"].string == PRIMARY, table["table_alias"].string
            )
        )
    )
    join_order = concat(
        primary_aliases, map_relations(lambda relation: relation["right_alias"].string)
    )
    left_already_joined = transform(
        map_relations(lambda relation: relation["left_alias"].string),
        lambda left_alias, index: array_position(join_order, left_alias).between(
            1, index + 1
        ),
    )
    joins_declared_tables = has_unique_elements(join_order) & (
        array_size(array_except(join_order, aliases)) == 0
    )
    return [
        Rule("tables", tables.field, tables.is_list_of(is_valid_table)),
        Rule("alias", f"{tables.field}[].table_alias", has_unique_elements(aliases)),
        Rule("primary", f"{tables.field}[].role", array_size(primary_aliases) == 1),
        Rule(
            "expansion",
            relations.field,
            joins_declared_tables & forall(left_already_joined, holds),
        ),
        Rule(
            "join", f"{relations.field}[]", forall(map_relations(is_valid_join), holds)
        ),
        Rule(
            "unconnected",
            relations.field,
            array_size(join_order) == array_size(aliases),
        ),
    ]


def is_valid_column(column: Json, aliases: Column) -> Column:
    """Check that a declared column has a result name and a source column in one of the request's tables."""
    has_required_fields = column.has_texts(
        "result_column", "origin.column_name", "origin.column_type"
    )
    return has_required_fields & array_contains(
        aliases, column["origin.table_alias"].string
    )


def result_columns(features: Json) -> Column:
    return features.each(lambda feature: feature["result_column"].string)


def feature_rules(scope: Json) -> list[Rule]:
    features = scope["features"]
    aliases = table_aliases(scope)

    def is_valid_feature(feature: Json) -> Column:
        has_valid_role = feature["feature_role"].is_one_of(FEATURE_ROLES)
        return (
            is_valid_column(feature, aliases)
            & feature.has_texts("feature_id", "display_name")
            & has_valid_role
        )

    feature_ids = features.each(lambda feature: feature["feature_id"].string)
    return [
        Rule("features", features.field, features.is_list_of(is_valid_feature)),
        Rule(
            "repeated",
            f"{features.field}[].feature_id",
            has_unique_elements(feature_ids),
        ),
        Rule(
            "repeated",
            f"{features.field}[].result_column",
            has_unique_elements(result_columns(features)),
        ),
    ]


def query_rules(query: Json) -> list[Rule]:
    params = query["params"]
    return [
        Rule("query", query["sql"].field, query["sql"].is_text),
        Rule(
            "query",
            params.field,
            params.absent
            | params.all_members(lambda name, value: value.string.isNotNull()),
        ),
    ]


def parameter_rule(query: Json, decoded_params: Column) -> Rule:
    """Require a value of the declared type for every placeholder, and no unused parameters."""
    unused_params = array_except(
        coalesce(map_keys(query["params"].members), array()),
        decoded_params["param_name"],
    )
    all_decoded = forall(decoded_params["status"], lambda status: status == "OK")
    return Rule(
        "parameters",
        query["params"].field,
        all_decoded & (array_size(unused_params) == 0),
    )
