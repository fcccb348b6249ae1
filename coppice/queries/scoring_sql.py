"""DuckDB SQL that reproduces the results of the scoring jobs."""

from coppice.queries.shared_sql import (
    EXPECTED_ROWS_CTE,
    EVENTS_CTE,
    LOCAL_RUNS_CTE,
    MODELS_CTE,
    scored,
)

CHURN_SCORES = f"""
WITH RECURSIVE {scored("model_ref = 'churn-v3'")}
SELECT row_id, coalesce(entity_id::VARCHAR, '') AS entity_id,
    labels[1 + if(score >= 0.5, positive_code, 1 - positive_code)] AS pred_label, score AS pred_probability
FROM feature_rows JOIN scored USING (row_id)"""

PENDING_INPUT_SIZES = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE}
SELECT op_id, count(row_id) AS total_rows, if(count(row_id) = 0, 'EMPTY_INPUT', 'STARTED') AS outcome
FROM local_runs LEFT JOIN inputs USING (op_id) WHERE job_status = 'PENDING' GROUP BY op_id"""

REMAINING_EXPECTED_ROWS = f"""
WITH RECURSIVE {EXPECTED_ROWS_CTE}
SELECT op_id AS execution_id, entity_id, model_ref, pred_label, pred_probability, pred_value
FROM due ANTI JOIN stored USING (op_id, entity_id)
WHERE op_id IN (SELECT op_id FROM runs WHERE job_status IN ('PENDING', 'RUNNING') AND cancel_ms IS NULL)"""

GAIN_IMPORTANCE = """
WITH features AS (
    SELECT model_ref, unnest(feature_names) AS feature_name, unnest(range(len(feature_names)))::INT AS feature_index
    FROM model_versions),
shares AS (
    SELECT model_ref, feature_name, feature_index, count(gain) AS split_count,
        coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_ref), 0), 0) AS importance
    FROM features LEFT JOIN model_nodes USING (model_ref, feature_index)
    GROUP BY model_ref, feature_name, feature_index)
SELECT *, (row_number() OVER (PARTITION BY model_ref ORDER BY importance DESC, feature_index))::INT AS importance_rank
FROM shares"""

PATH_CONTRIBUTIONS = f"""
WITH RECURSIVE {scored("model_ref = 'loyal-v2'")},
leaves_below AS (
    SELECT tree_no, node_no, cover, leaf_value FROM nodes WHERE feature_index < 0
    UNION ALL
    SELECT n.tree_no, n.node_no, b.cover, b.leaf_value
    FROM leaves_below b JOIN nodes n ON n.tree_no = b.tree_no AND b.node_no IN (n.left_node, n.right_node)),
means AS (SELECT tree_no, node_no, sum(cover * leaf_value) / sum(cover) AS mean FROM leaves_below GROUP BY ALL),
credits AS (
    SELECT row_id, n.feature_name, sum(child.mean - parent.mean) AS credit
    FROM walk w JOIN means child USING (tree_no, node_no)
    JOIN means parent ON parent.tree_no = w.tree_no AND parent.node_no = w.parent_no
    JOIN nodes n ON n.tree_no = w.tree_no AND n.node_no = w.parent_no GROUP BY ALL)
SELECT row_id, feature_name, sign * coalesce(credit, 0) AS shap_value,
    sign * (base + (SELECT sum(mean) FROM means WHERE node_no = 0)) AS base_value
FROM (
    SELECT row_id, unnest(feature_names) AS feature_name, 2 * positive_code - 1 AS sign, base_margins[1] AS base
    FROM feature_rows JOIN scored USING (row_id))
LEFT JOIN credits USING (row_id, feature_name)"""

QUEUED_RUN_OUTCOMES = f"""
WITH RECURSIVE {EXPECTED_ROWS_CTE},
judged AS (
    SELECT op_id, least(deadline_ms, received_ms + 1000::BIGINT * limit_seconds) - received_ms AS due_after,
        coalesce(n, 0) AS counted,
        CASE WHEN cancel_ms - received_ms <= 300000 THEN 'cancelled early' WHEN due_after <= 300000 THEN 'late early'
            WHEN counted = 0 THEN 'empty' WHEN cancel_ms - received_ms <= 600000 THEN 'cancelled'
            WHEN due_after <= 600000 THEN 'late' ELSE 'done' END AS fate
    FROM local_runs LEFT JOIN (SELECT op_id, count(*) AS n FROM inputs GROUP BY op_id) USING (op_id))
SELECT op_id,
    ['ACCEPTED'] || if(fate IN ('cancelled', 'late', 'done'), ['STARTED', 'PROGRESS'], [])
        || [CASE WHEN fate = 'done' THEN 'COMPLETED' WHEN fate LIKE 'cancelled%' THEN 'CANCELLED' ELSE 'FAILED' END]
        AS event_types,
    CASE WHEN fate = 'empty' THEN 'EMPTY_INPUT' WHEN fate LIKE 'late%' THEN 'EXECUTION_TIMEOUT' END AS error_code,
    if(fate LIKE '%early', NULL, counted) AS total_rows,
    (SELECT count(*) FROM due WHERE due.op_id = judged.op_id AND fate = 'done') AS result_rows
FROM judged"""

LATEST_SCORES = f"""
WITH {EVENTS_CTE}
SELECT tenant_id, model_id, entity_id, version_id, execution_id, inferred_at, pred_label, pred_probability,
    pred_probabilities, pred_value
FROM predictions
WHERE entity_id != '' AND execution_id IN (SELECT op_id FROM endings WHERE event_type = 'COMPLETED')
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, model_id, entity_id
    ORDER BY inferred_at DESC, execution_id DESC, version_id DESC, pred_label DESC, pred_probability DESC,
        pred_probabilities DESC, pred_value DESC) = 1"""
