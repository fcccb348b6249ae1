"""DuckDB SQL fragments shared across jobs. They favour readability over performance."""

from coppice.sources.schemas import FEATURES


def document(json_text: str) -> str:
    return f"(CASE WHEN json_valid({json_text}) THEN {json_text} END)::JSON"


def _extract_typed_value(doc: str, path: str, json_types: str, sql_type: str) -> str:
    json_path = f"'$.{path}'" if path else "'$'"
    cast_expr = f"try_cast(json_extract_string({doc}, {json_path}) AS {sql_type})"
    return f"(CASE WHEN json_type({doc}, {json_path}) IN ({json_types}) THEN {cast_expr} END)"


def integer(path: str, doc: str = "doc") -> str:
    return _extract_typed_value(doc, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def number(path: str, doc: str = "doc") -> str:
    return _extract_typed_value(doc, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def string(path: str, doc: str = "doc") -> str:
    return _extract_typed_value(doc, path, "'VARCHAR'", "VARCHAR")


def first_row_per_entity_sql(condition: str = "true") -> str:
    """Build a subquery that filters the source by ``condition`` and keeps each entity's first loaded row."""
    return f"""(
        SELECT * FROM feature_rows WHERE entity_id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY row_id) = 1)"""


IS_TERMINAL = "event_type IN ('COMPLETED', 'FAILED', 'CANCELLED')"

EVENTS_CTE = f"""
distinct_events AS (SELECT *, {document("payload")} AS doc FROM (SELECT DISTINCT * FROM run_events)),
endings AS (
    SELECT *, count(*) OVER (PARTITION BY op_id) AS terminal_count FROM distinct_events WHERE {IS_TERMINAL}
    QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY event_id) = 1),
live AS (
    SELECT * FROM distinct_events WINDOW run AS (PARTITION BY op_id ORDER BY event_id)
    QUALIFY sum(({IS_TERMINAL})::INT) OVER run = ({IS_TERMINAL})::INT
        AND (event_type != 'ACCEPTED' OR row_number() OVER run = 1))"""

MODELS_CTE = """
models AS (
    SELECT *,
        CASE WHEN len(class_labels) = 0 AND task_type != 'REGRESSION' THEN ['0', '1'] ELSE class_labels END AS labels,
        coalesce(list_position(labels, positive_label) - 1, 1) AS positive_code,
        task_type = 'BINARY_CLASSIFICATION' AS is_binary,
        task_type = 'REGRESSION' AS is_regression
    FROM model_versions)"""

LOCAL_RUNS_CTE = """
local_runs AS (
    SELECT runs.*, models.* EXCLUDE (model_ref, tenant_id) FROM runs JOIN models USING (model_ref)
    WHERE op_type = 'batch_inference' AND account_id IS NOT NULL),
inputs AS (
    SELECT op_id, row_id, coalesce(entity_id::VARCHAR, '') AS entity_id
    FROM local_runs JOIN feature_rows USING (account_id, stat_month)),
stored AS MATERIALIZED (
    SELECT row_number() OVER () AS stored_no, local_runs.*, predictions.* EXCLUDE (model_id, version_id, tenant_id)
    FROM local_runs JOIN predictions ON execution_id = op_id)"""

FEATURE_VALUES_CTE = f"""
cells AS (
    SELECT DISTINCT row_id, unnest({list(FEATURES)}) AS feature_name, unnest([{", ".join(FEATURES)}]) AS value
    FROM feature_rows)"""


def scored(model_filter: str) -> str:
    """Build CTEs that score the source with every model matching ``model_filter``.

    ``scored`` has one row per source row ID and model; ``walk`` lists the tree nodes visited.
    """
    return f"""{MODELS_CTE}, {FEATURE_VALUES_CTE},
nodes AS (
    SELECT model_nodes.*, feature_names[feature_index + 1] AS feature_name
    FROM model_nodes JOIN models USING (model_ref) WHERE {model_filter}),
walk AS (
    SELECT row_id, model_ref, tree_no, node_no, NULL::INT AS parent_no
    FROM (SELECT DISTINCT row_id FROM feature_rows) JOIN nodes ON node_no = 0
    UNION ALL
    SELECT row_id, model_ref, tree_no,
        if(if(value IS NULL OR isnan(value), default_left, value < split_value), left_node, right_node), node_no
    FROM walk JOIN nodes USING (model_ref, tree_no, node_no) JOIN cells USING (row_id, feature_name)),
margins AS (
    SELECT row_id, model_ref, list(base_margins[class_no + 1] + leaves ORDER BY class_no) AS margins
    FROM (
        SELECT row_id, model_ref, class_no, sum(leaf_value::DOUBLE) AS leaves
        FROM walk JOIN nodes USING (model_ref, tree_no, node_no) WHERE feature_index < 0 GROUP BY ALL)
    JOIN models USING (model_ref) GROUP BY ALL),
scored AS (
    SELECT *, margins[1] AS margin,
        CASE WHEN is_binary THEN [1 - 1 / (1 + exp(-margin)), 1 / (1 + exp(-margin))]
            WHEN NOT is_regression THEN [exp(m) / list_sum([exp(o) FOR o IN margins]) FOR m IN margins]
        END AS probabilities,
        list_position(probabilities, list_max(probabilities)) - 1 AS pred_code,
        if(is_binary, probabilities[positive_code + 1], NULL) AS score
    FROM margins JOIN models USING (model_ref))"""


EXPECTED_ROWS_CTE = f"""{scored("model_ref IN (SELECT model_ref FROM runs)")}, {LOCAL_RUNS_CTE},
due AS (
    SELECT op_id, entity_id, r.model_ref, probabilities, score AS pred_probability,
        if(r.is_regression, margin, NULL) AS pred_value,
        r.labels[1 + if(
            r.is_binary AND threshold BETWEEN 0 AND 1,
            if(score >= threshold, r.positive_code, 1 - r.positive_code),
            pred_code)] AS pred_label
    FROM inputs JOIN local_runs r USING (op_id) JOIN scored USING (row_id, model_ref)
    WHERE r.is_regression OR CASE filter_mode
        WHEN 'INCLUDE' THEN coalesce(list_contains(filter_labels, pred_label), false)
        WHEN 'EXCLUDE' THEN NOT coalesce(list_contains(filter_labels, pred_label), false)
        ELSE true END)"""
