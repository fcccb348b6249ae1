"""DuckDB SQL that reproduces the results of the request jobs."""

from coppice.models.params import SEARCH_CATALOGUE
from coppice.queries.shared_sql import (
    MODELS_CTE,
    document,
    first_row_per_entity_sql,
    integer,
    number,
    string,
)

_ENTRIES_CTE = f"entries AS (SELECT *, {document('payload')} AS doc FROM (SELECT DISTINCT * FROM task_requests))"
_REQUESTS_CTE = f"""{_ENTRIES_CTE},
requests AS (SELECT * FROM entries WHERE json_type(doc) = 'OBJECT'),
training AS (SELECT * FROM requests WHERE op_type = 'training')"""
_CLASS_BALANCE_PATH = "data_sampling.class_balance"
_PLACEHOLDER_PATTERN = r"\{([A-Za-z_]\w*):([^{}]+)\}"


def _is_non_blank(path: str, doc: str = "doc") -> str:
    return rf"regexp_matches({string(path, doc)}, '[^\s\pZ]')"


def _is_absent(path: str, doc: str = "doc") -> str:
    return f"(coalesce(json_type({doc}, '$.{path}'), 'NULL') = 'NULL')"


def _is_optional_count(path: str) -> str:
    return f"({_is_absent(path)} OR {integer(path)} >= 1)"


def _array_items(path: str, doc: str = "doc") -> str:
    return f"coalesce(json_extract({doc}, '$.{path}[*]'), [])"


def _names(path: str) -> str:
    return f"coalesce(json_keys(doc, '$.{path}'), [])"


def _object_values(path: str) -> str:
    return f"json_extract(doc, '$.{path}.*')"


def _all_match(items: str, predicate: str, item: str = "item") -> str:
    return f"(len([{item} FOR {item} IN {items} IF ({predicate}) IS NOT TRUE]) = 0)"


def _first_failed_check(checks: dict[str, str]) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN ({check}) IS NOT TRUE THEN '{name}'"
            for name, check in checks.items()
        )
        + " END"
    )


def _has_valid_label_codes(mapping_path: str, num_classes: str) -> str:
    return f"list_sort([{integer('', 'item')} FOR item IN {_object_values(mapping_path)}]) = range({num_classes})"


def _has_valid_ids(*id_fields: str) -> str:
    length_checks = " AND ".join(
        f"length({string(field)}) BETWEEN 1 AND 256"
        for field in (*id_fields, "tenant_id")
    )
    return rf"{length_checks} AND {string(id_fields[0])} = op_id AND NOT regexp_matches(op_id, '^[\s\pZ]|[\s\pZ]$')"


INTAKE_OUTCOMES = rf"""
WITH {_ENTRIES_CTE},
checked AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'INVALID_PAYLOAD'
        WHEN regexp_full_match({string("protocol_version")}, '2\.\d+') IS NOT TRUE THEN 'UNSUPPORTED_PROTOCOL_VERSION'
        WHEN if(op_type = 'training', {_has_valid_ids("job_id", "model_id", "version_id")},
            {_has_valid_ids("execution_id", "task_id")}) IS NOT TRUE THEN 'INVALID_PAYLOAD' END AS code
    FROM entries)
SELECT entry_id, op_type, op_id, coalesce(code, if(entry_id = first_id, 'ADMITTED', 'DUPLICATE')) AS outcome,
    if(code IS NULL, first_id, NULL) AS admitted_entry_id
FROM (SELECT *, min(entry_id) FILTER (code IS NULL) OVER (PARTITION BY op_type, op_id) AS first_id FROM checked)"""


def _source_checks(
    source_paths: list[str], limit_paths: list[str], destination_check: str
) -> str:
    datasource_checks = (
        f"""{string(f"{source}.type")} IN ('CLICKHOUSE', 'DORIS', 'HIVE', 'JDBC') AND {_is_non_blank(f"{source}.host")}
        AND {_is_non_blank(f"{source}.database_name")} AND {integer(f"{source}.port")} BETWEEN 1 AND 65535"""
        for source in source_paths
    )
    limit_checks = " AND ".join(map(_is_optional_count, limit_paths))
    return _first_failed_check(
        {
            "datasource": " AND ".join(datasource_checks),
            "limits": limit_checks,
            "destination": destination_check,
        }
    )


_TRAINING_SOURCE_CHECKS = _source_checks(
    ["datasource"],
    [
        f"resource_limits.{name}"
        for name in (
            "max_epochs",
            "early_stopping_patience",
            "max_training_time_seconds",
        )
    ],
    f"""{_is_non_blank("storage_context.type")} AND {_is_non_blank("storage_context.bucket")}
    AND {string("storage_context.prefix")} LIKE '%/'
    AND NOT list_has_any(string_split({string("storage_context.prefix")}, '/')[:-2], ['', '.', '..'])""",
)
_SCORING_SOURCE_CHECKS = _source_checks(
    ["input.datasource", "output.datasource"],
    [
        f"execution.{name}"
        for name in (
            "batch_size",
            "max_execution_time_seconds",
            "progress_report_interval_rows",
        )
    ],
    _is_non_blank("output.table_name"),
)

SOURCE_VIOLATIONS = f"""
WITH {_REQUESTS_CTE}
SELECT entry_id, if(op_type = 'training', {_TRAINING_SOURCE_CHECKS}, {_SCORING_SOURCE_CHECKS}) AS problem FROM requests"""

_IS_VALID_TABLE = f"""{_is_non_blank("table_alias", "item")} AND {_is_non_blank("database_name", "item")} AND {_is_non_blank("table_name", "item")}
    AND {string("role", "item")} IN ('PRIMARY', 'JOINED')"""
_IS_VALID_JOIN_KEY_PAIR = f"{_is_non_blank('left_column', 'pair')} AND {_is_non_blank('right_column', 'pair')}"
_IS_VALID_JOIN = f"""{string("join_type", "item")} IN ('INNER', 'LEFT') AND len({_array_items("on", "item")}) > 0
    AND {_all_match(_array_items("on", "item"), _IS_VALID_JOIN_KEY_PAIR, "pair")}"""
_TOPOLOGY_CHECKS = {
    "tables": f"len(aliases) > 0 AND {_all_match(_array_items('tables'), _IS_VALID_TABLE)}",
    "alias": "list_unique(aliases) = len(aliases)",
    "primary": "len(primaries) = 1",
    "expansion": _all_match(
        "range(len(rights))",
        """list_contains(primaries || rights[:i], lefts[i + 1]) AND list_contains(aliases, rights[i + 1])
        AND NOT list_contains(primaries || rights[:i], rights[i + 1])""",
        "i",
    ),
    "join": _all_match(_array_items("relations"), _IS_VALID_JOIN),
    "unconnected": "list_has_all(primaries || rights, aliases)",
}

TOPOLOGY_VIOLATIONS = f"""
WITH {_REQUESTS_CTE},
trees AS (
    SELECT *, [{string("table_alias", "t")} FOR t IN {_array_items("tables")}] AS aliases,
        [{string("table_alias", "t")} FOR t IN {_array_items("tables")} IF {string("role", "t")} = 'PRIMARY'] AS primaries,
        [{string("left_alias", "r")} FOR r IN {_array_items("relations")}] AS lefts,
        [{string("right_alias", "r")} FOR r IN {_array_items("relations")}] AS rights
    FROM (SELECT entry_id, if(op_type = 'training', doc, json_extract(doc, '$.input')) AS doc FROM requests))
SELECT entry_id, {_first_failed_check(_TOPOLOGY_CHECKS)} AS problem FROM trees"""


def _is_valid_column(doc: str) -> str:
    return f"""{_is_non_blank("result_column", doc)} AND {_is_non_blank("origin.column_name", doc)}
        AND {_is_non_blank("origin.column_type", doc)}
    AND list_contains(aliases, {string("origin.table_alias", doc)})"""


_IS_VALID_FEATURE = f"""{_is_valid_column("item")} AND {_is_non_blank("feature_id", "item")} AND {_is_non_blank("display_name", "item")}
    AND {string("feature_role", "item")} IN ('REGULAR', 'TEMPORAL_KEY', 'KNOWN_FUTURE')"""
_FEATURE_CHECKS = {
    "features": f"len(ids) > 0 AND {_all_match(_array_items('features'), _IS_VALID_FEATURE)}",
    "repeated": "list_unique(ids) = len(ids) AND list_unique(results) = len(results)",
}
_TARGET_CHECKS = {
    "target": f"{_is_valid_column('target')} AND NOT list_contains(results, {string('target.result_column')})",
    "task": f"""category || ':' || {string("target.task_type")} IN ('CLASSIFICATION:BINARY_CLASSIFICATION',
        'CLASSIFICATION:MULTICLASS_CLASSIFICATION', 'REGRESSION:REGRESSION', 'TIMESERIES:TIMESERIES_FORECAST')""",
    "label_mapping": f"""{_is_absent("target.label_mapping")}
        OR json_type(target, '$.label_mapping') = 'OBJECT' AND {_has_valid_label_codes("target.label_mapping", "len(labels)")}""",
    "positive_label": f"""len(labels) = 0 OR {_is_absent("target.positive_label_value")} OR list_contains(labels,
        coalesce({string("target.positive_label_value")}, {integer("target.positive_label_value")}::VARCHAR))""",
}

FEATURE_VIOLATIONS = f"""
WITH {_REQUESTS_CTE}
SELECT entry_id,
    coalesce({_first_failed_check(_FEATURE_CHECKS)},
    if(category = 'CLUSTERING', NULL, {_first_failed_check(_TARGET_CHECKS)})) AS problem
FROM (
    SELECT *, json_extract(doc, '$.target') AS target, {string("algorithm.category")} AS category,
        {_names("target.label_mapping")} AS labels, [{string("table_alias", "t")} FOR t
            IN {_array_items("tables")}] AS aliases,
        [{string("feature_id", "f")} FOR f IN {_array_items("features")}] AS ids,
        [{string("result_column", "f")} FOR f IN {_array_items("features")}] AS results
    FROM training)"""

_SPLIT_RATIOS = ", ".join(
    f"if({_is_absent(f'data_split.{name}_ratio')}, {default}, {number(f'data_split.{name}_ratio')})"
    for name, default in (("train", 0.7), ("validation", 0.15), ("test", 0.15))
)
_SAMPLING_CHECKS = {
    "sample": f"""({_is_absent("data_sampling.sample_ratio")} OR {integer("data_sampling.sample_ratio")} BETWEEN 1 AND 99)
        AND {_is_optional_count("data_sampling.sample_limit")}""",
    "balance": f"""{_is_absent(_CLASS_BALANCE_PATH)}
        OR classifies AND balancing IN ('NONE', 'UNDERSAMPLE', 'CUSTOM_AMOUNT', 'OVERSAMPLE_SMOTE')""",
    "amounts": f"""if({_is_absent(f"{_CLASS_BALANCE_PATH}.class_amounts")}, balancing IS DISTINCT FROM 'CUSTOM_AMOUNT',
        len(amounts) > 0 AND {_all_match("amounts", integer("", "item") + " >= 1")})""",
    "oversample": f"""if(balancing = 'OVERSAMPLE_SMOTE',
        {string(f"{_CLASS_BALANCE_PATH}.oversample_config.method")}
            IN ('SMOTE', 'RANDOM_OVERSAMPLE', 'ADASYN', 'BORDERLINE_SMOTE'),
        {_is_absent(f"{_CLASS_BALANCE_PATH}.oversample_config")})""",
    "ratios": f"{_all_match('ratios', 'item BETWEEN 0 AND 1')} AND abs(list_sum(ratios) - 1) <= 1e-6",
    "split": f"""splitting IN ('RANDOM', 'TIME_ORDERED') AND ({_is_absent("data_split.stratify")} OR stratify = 'false'
        OR stratify = 'true' AND splitting = 'RANDOM' AND classifies)""",
}

SAMPLING_VIOLATIONS = f"""
WITH {_REQUESTS_CTE}
SELECT entry_id, {_first_failed_check(_SAMPLING_CHECKS)} AS problem
FROM (
    SELECT *, {string("algorithm.category")} = 'CLASSIFICATION' AS classifies, [{_SPLIT_RATIOS}] AS ratios,
        {string(f"{_CLASS_BALANCE_PATH}.strategy")} AS balancing, {_object_values(f"{_CLASS_BALANCE_PATH}.class_amounts")} AS amounts,
        if({_is_absent("data_split.strategy")}, 'RANDOM', {string("data_split.strategy")}) AS splitting,
        json_extract(doc, '$.data_split.stratify')::VARCHAR AS stratify
    FROM training)"""

_AUTO_CONFIG_PATH = "tuning.auto_config"
_IS_IN_CATALOGUE = " OR ".join(
    f"""item[1] = '{name}' AND {string("type", "item[2]")} = '{param_type}'
    AND {number("min", "item[2]")} BETWEEN {low} AND {number("max", "item[2]")} AND {number("max", "item[2]")} <= {high}
    AND ('{param_type}' = 'FLOAT' OR {number("min", "item[2]")} % 1 + {number("max", "item[2]")} % 1 = 0)"""
    for name, (param_type, low, high) in SEARCH_CATALOGUE.items()
)
_SEARCH_CHECKS = {
    "mode": f"{string('tuning.mode')} = 'AUTO' AND json_type(doc, '$.{_AUTO_CONFIG_PATH}') = 'OBJECT'",
    "sampler": "sampler IN ('GRID', 'RANDOM', 'BAYESIAN', 'CMAES')",
    "budget": f"""{integer(f"{_AUTO_CONFIG_PATH}.budget.max_trials")} >= 1 AND {_is_optional_count(f"{_AUTO_CONFIG_PATH}.budget.patience")}
        AND {_is_optional_count(f"{_AUTO_CONFIG_PATH}.budget.parallelism")}""",
    "space": "len(domains) > 0",
}
_BOOSTING_CHECKS = {
    "catalogue": _all_match("domains", _IS_IN_CATALOGUE),
    "step": _all_match(
        "domains",
        f"if({_is_absent('step', 'item[2]')}, sampler != 'GRID', {number('step', 'item[2]')} > 0)",
    ),
    "scheduler": f"""{_is_absent(f"{_AUTO_CONFIG_PATH}.scheduler.type")}
        OR {string(f"{_AUTO_CONFIG_PATH}.scheduler.type")} IN ('NONE', 'MEDIAN', 'ASHA', 'HYPERBAND')""",
}

TUNING_VIOLATIONS = f"""
WITH {_REQUESTS_CTE}
SELECT entry_id, if({string("tuning.mode")} = 'MANUAL' AND {_is_absent(_AUTO_CONFIG_PATH)}, NULL, coalesce(
    {_first_failed_check(_SEARCH_CHECKS)},
    if({string("algorithm.algorithm_key")} IN ('boosted_trees', 'boosted_trees_reg'),
        {_first_failed_check(_BOOSTING_CHECKS)}, NULL))) AS problem
FROM (
    SELECT *, {string(f"{_AUTO_CONFIG_PATH}.sampler.type")} AS sampler,
        list_zip({_names(f"{_AUTO_CONFIG_PATH}.search_space")}, {_object_values(f"{_AUTO_CONFIG_PATH}.search_space")}) AS domains
    FROM training WHERE json_type(doc, '$.tuning') = 'OBJECT')"""

_QUOTAS_CTE = f"""{_REQUESTS_CTE},
quotas AS (
    SELECT *, {_names(f"{_CLASS_BALANCE_PATH}.class_amounts")} AS labels,
        [{integer("", "item")} FOR item IN {_object_values(f"{_CLASS_BALANCE_PATH}.class_amounts")}] AS amounts
    FROM training WHERE {string(f"{_CLASS_BALANCE_PATH}.strategy")} IN ('UNDERSAMPLE', 'CUSTOM_AMOUNT')
        AND json_type(doc, '$.{_CLASS_BALANCE_PATH}.class_amounts') = 'OBJECT')"""


def _extract_branch_parts(capture_group: int) -> str:
    branch_pattern = rf"{_PLACEHOLDER_PATTERN}\s+(?i:LIMIT)\s+(\d+)"
    return f"regexp_extract_all(coalesce({string('data_query.query.sql')}, ''), '{branch_pattern}', {capture_group})"


_QUOTA_CHECKS = {
    "branches": "len(names) = len(labels)",
    "parameters": "list_unique(names) = len(names) AND list_count(classes) = len(names) AND list_has_all(names, given)",
    "classes": "list_sort(classes) = list_sort(labels)",
    "limits": _all_match(
        "list_zip(classes, limits)",
        "amounts[list_position(labels, item[1])] = try_cast(item[2] AS BIGINT)",
    ),
}

QUOTA_VIOLATIONS = f"""
WITH {_QUOTAS_CTE}
SELECT entry_id, len(labels)::INT AS class_count, len(names)::INT AS branch_count,
    {_first_failed_check(_QUOTA_CHECKS)} AS problem
FROM (
    SELECT *, [texts[list_position(given, name)] FOR name IN names] AS classes
    FROM (
        SELECT *, {_extract_branch_parts(1)} AS names, {_extract_branch_parts(3)} AS limits, {_names("data_query.query.params")} AS given,
            [{string("", "item")} FOR item IN {_object_values("data_query.query.params")}] AS texts
        FROM quotas))"""

QUOTA_SHORTFALLS = f"""
WITH {_QUOTAS_CTE},
wanted AS (
    SELECT entry_id, {string("target.origin.column_name")} AS target, unnest(labels) AS class_label,
        unnest(amounts) AS expected_rows
    FROM quotas),
sizes AS (
    SELECT 'churn' AS target, churn AS class_label, count(*) AS size FROM {first_row_per_entity_sql()} GROUP BY ALL
    UNION ALL SELECT 'tier', tier, count(*) FROM {first_row_per_entity_sql()} GROUP BY ALL)
SELECT entry_id, class_label, expected_rows, least(expected_rows, coalesce(size, 0)) AS actual_rows,
    (expected_rows - actual_rows)::HUGEINT * 20 > expected_rows AS drifted
FROM wanted LEFT JOIN sizes USING (target, class_label) WHERE target IN ('churn', 'tier') AND expected_rows >= 1"""

DECODED_PARAMETERS = rf"""
WITH RECURSIVE {_REQUESTS_CTE},
placeholders AS (
    SELECT DISTINCT entry_id, is_loose, doc,
        unnest(regexp_extract_all({string("sql")}, '{_PLACEHOLDER_PATTERN}', 1)) AS param_name,
        unnest(regexp_extract_all({string("sql")}, '{_PLACEHOLDER_PATTERN}', 2)) AS param_type
    FROM (
        SELECT entry_id, op_type = 'training' AS is_loose,
            json_extract(doc, if(is_loose, '$.data_query.query', '$.input.query')) AS doc
        FROM requests)),
unwrapped AS (
    SELECT *, param_type AS kind FROM placeholders
    UNION ALL
    SELECT * REPLACE (regexp_extract(kind, '\((.*)\)', 1) AS kind) FROM unwrapped
    WHERE is_loose AND regexp_full_match(kind, '(Nullable|LowCardinality)\(.*\)')),
bound AS (
    SELECT *, {string("", "json_extract(doc, '$.params.' || param_name)")} AS text,
        try_cast(regexp_extract(text, '^[+-]?\d{{1,38}}$') AS HUGEINT) AS whole,
        1::HUGEINT << try_cast(regexp_extract(kind, '^U?Int(8|16|32|64)$', 1) AS INT) AS span
    FROM unwrapped QUALIFY length(kind) = min(length(kind)) OVER (PARTITION BY entry_id, param_name, param_type)),
decoded AS (
    SELECT *, if(kind = 'String' OR is_loose AND kind LIKE 'FixedString(%)', text, NULL) AS text_value,
        CASE WHEN is_loose AND kind = 'Bool' THEN list_position(['1', '0', 'true', 'false'], lower(text)) % 2
            WHEN is_loose AND span > 0 OR whole + if(kind LIKE 'U%', 0, span // 2) BETWEEN 0 AND span - 1 THEN whole
        END::DECIMAL(38, 0) AS integer_value,
        if((kind = 'Float64' OR is_loose AND (kind = 'Float32' OR kind LIKE 'Decimal(%)'))
            AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL) AS float_value
    FROM bound)
SELECT entry_id, param_name, param_type,
    CASE WHEN text IS NULL THEN 'MISSING' WHEN text_value IS NULL AND integer_value IS NULL AND float_value IS NULL
        THEN 'INVALID' ELSE 'OK' END AS status,
    text_value, integer_value, float_value
FROM decoded"""

_MODEL_CHECKS = {
    "NO_MODEL": "model_ref IS NOT NULL",
    "TASK": f"{string('model.task_type')} = task_type",
    "CLASSES": f"""is_regression OR len({_names("model.label_mapping")}) = 0
        OR {_has_valid_label_codes("model.label_mapping", "len(labels)")}""",
    "FEATURES": "list_sort(results) = list_sort(feature_names)",
    "COLUMNS": _all_match(
        f"origins || [{string('input.entity_key.origin.column_name')}]",
        "list_contains(known, item)",
    ),
}

MODEL_COMPATIBILITY = f"""
WITH {_REQUESTS_CTE}, {MODELS_CTE}
SELECT entry_id, coalesce({_first_failed_check(_MODEL_CHECKS)}, 'OK') AS verdict,
    if(verdict = 'OK', [origins[list_position(results, name)] FOR name IN feature_names], NULL) AS source_columns
FROM (
    SELECT *, {string("model.model_id")} AS model_id, {string("model.version_id")} AS version_id,
        [{string("result_column", "f")} FOR f IN {_array_items("input.features")}] AS results,
        [{string("origin.column_name", "f")} FOR f IN {_array_items("input.features")}] AS origins,
        (SELECT list(column_name) FROM (DESCRIBE feature_rows)) AS known
    FROM requests WHERE op_type != 'training')
LEFT JOIN models USING (model_id, version_id)"""
