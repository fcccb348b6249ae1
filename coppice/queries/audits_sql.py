"""DuckDB reference queries for the audit jobs."""

from coppice.audits.run_records import LOG_MARKERS, SECRET_MARKERS
from coppice.queries.shared_sql import (
    FEATURE_VALUES_CTE,
    EXPECTED_ROWS_CTE,
    EVENTS_CTE,
    LOCAL_RUNS_CTE,
    MODELS_CTE,
    document,
    integer,
    number,
    string,
)


def _counts(*error_types: str) -> str:
    return ", ".join(
        f"count(*) FILTER (fault = '{status}') AS {status}_rows"
        for status in (*error_types, "good")
    )


_PARSED_PROBABILITIES = f"[{number('', 'item')} FOR item IN json_extract({document('pred_probabilities')}, '$[*]')]"
_VALID_PROBABILITIES = f"CASE WHEN len({_PARSED_PROBABILITIES}) = len(labels) AND list_count({_PARSED_PROBABILITIES}) = len(labels) THEN {_PARSED_PROBABILITIES} END"

RESULT_VALIDATION = f"""
WITH RECURSIVE {EXPECTED_ROWS_CTE},
assessed AS (
    SELECT op_id, entity_id, stored_no, NOT bool_or(coalesce(
        s.pred_label IS NOT DISTINCT FROM d.pred_label AND CASE
            WHEN is_binary THEN abs(s.pred_probability - d.pred_probability) <= 1e-5
            WHEN is_regression THEN abs(s.pred_value - d.pred_value) <= 1e-4
            ELSE list_max([abs(shares[i + 1] - probabilities[i + 1]) FOR i IN range(len(labels))]) <= 1e-5 END,
        false)) AS is_wrong
    FROM (SELECT *, {_VALID_PROBABILITIES} AS shares FROM stored) s JOIN due d USING (op_id, entity_id) GROUP BY ALL),
entities AS (
    SELECT op_id, sum(d) AS d, sum(s) AS s, sum(w) AS w
    FROM (
        SELECT op_id, entity_id, 1 AS d, 0 AS s, 0 AS w FROM due
        UNION ALL SELECT op_id, entity_id, 0, 1, 0 FROM stored
        UNION ALL SELECT op_id, entity_id, 0, 0, 1 FROM assessed WHERE is_wrong
        UNION ALL SELECT op_id, NULL, 0, 0, 0 FROM local_runs)
    GROUP BY op_id, entity_id)
SELECT op_id, sum(d)::BIGINT AS due_rows, sum(s)::BIGINT AS stored_rows,
    sum(greatest(d - s, 0))::BIGINT AS missing_rows,
    sum(greatest(s - d, 0))::BIGINT AS surplus_rows, sum(w)::BIGINT AS wrong_rows,
    missing_rows + surplus_rows + wrong_rows = 0 AS passed
FROM entities JOIN runs USING (op_id) WHERE job_status = 'SUCCEEDED' GROUP BY op_id"""

ECHO_ERRORS = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE}, {FEATURE_VALUES_CTE},
sources AS (
    SELECT op_id, entity_id, list(if(isfinite(value), value, NULL) ORDER BY position) AS source_values
    FROM (
        SELECT op_id, entity_id, row_id, unnest(feature_names) AS feature_name,
            unnest(range(len(feature_names))) AS position
        FROM (SELECT DISTINCT * FROM inputs) JOIN local_runs USING (op_id))
    JOIN cells USING (row_id, feature_name) GROUP BY op_id, entity_id, row_id),
echoes AS (
    SELECT *, json_extract({document("pred_extra")}, '$.inference_feature_values') AS echo,
        [{string("feature_name", "item")} FOR item IN json_extract(echo, '$[*]')] AS names,
        [if(json_type(item, '$.value') != 'NULL', coalesce({number("value", "item")}, 'nan')::FLOAT, NULL)
            FOR item IN json_extract(echo, '$[*]')] AS echoed
    FROM stored),
faults AS (
    SELECT op_id, CASE
        WHEN json_type(any_value(echo)) IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
        WHEN any_value(names) IS DISTINCT FROM any_value(feature_names) THEN 'misnamed'
        WHEN count(source_values) = 0 THEN 'unmatched'
        WHEN NOT bool_or(source_values IS NOT DISTINCT FROM echoed) THEN 'differing' ELSE 'good' END AS fault
    FROM echoes LEFT JOIN sources USING (op_id, entity_id) GROUP BY op_id, stored_no)
SELECT op_id, {_counts("unreadable", "misnamed", "unmatched", "differing")} FROM faults GROUP BY op_id"""

EXPLANATION_ERRORS = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE},
parsed AS (
    SELECT *, json_extract({document("pred_extra")}, '$.explanation') AS doc,
        [{string("feature_name", "item")} FOR item IN json_extract(doc, '$.feature_contributions[*]')] AS names,
        [{number("shap_value", "item")} FOR item IN json_extract(doc, '$.feature_contributions[*]')] AS parts,
        {number("base_value")} + list_sum(parts) AS total,
        if(is_binary, positive_code, list_position(labels, pred_label) - 1) AS code
    FROM stored WHERE explain_mode IN ('exact', 'approximate')),
faults AS (
    SELECT op_id, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'absent'
        WHEN ({string("method")} = 'TREE_SHAP' AND {string("exactness")} = explain_mode AND names = feature_names
            AND total IS NOT NULL AND list_count(parts) = len(parts)) IS NOT TRUE THEN 'malformed'
        WHEN if(is_regression,
            coalesce(doc ->> 'explained_class_index', doc ->> 'explained_class_label') IS NULL,
            {integer("explained_class_index")} = code AND {string("explained_class_label")} = labels[code + 1]
            ) IS NOT TRUE THEN 'wrong_class'
        WHEN is_binary AND (abs(1 / (1 + exp(-total)) - pred_probability) <= 1e-5) IS NOT TRUE THEN 'unbalanced'
        WHEN is_regression AND (abs(total - pred_value) <= 1e-4) IS NOT TRUE THEN 'unbalanced' ELSE 'good' END AS fault
    FROM parsed)
SELECT op_id, {_counts("absent", "malformed", "wrong_class", "unbalanced")} FROM faults GROUP BY op_id"""

ROW_SHAPE_CHECKS = f"""
WITH {MODELS_CTE},
faults AS (
    SELECT execution_id, {_VALID_PROBABILITIES} AS shares, CASE
        WHEN model_ref IS NULL THEN 'unknown_model'
        WHEN [pred_label IS NULL, pred_probability IS NULL, pred_probabilities IS NULL, pred_value IS NULL]
            != [is_regression, NOT is_binary, is_binary OR is_regression, NOT is_regression] THEN 'bad_pattern'
        WHEN NOT list_contains(labels, pred_label) THEN 'bad_label'
        WHEN CASE WHEN is_binary THEN pred_probability BETWEEN 0 AND 1 WHEN is_regression THEN isfinite(pred_value)
            ELSE list_min(shares) >= 0 AND list_max(shares) <= 1 AND abs(list_sum(shares) - 1) <= 1e-5
            END IS NOT TRUE THEN 'bad_number' ELSE 'good' END AS fault
    FROM predictions LEFT JOIN models USING (model_id, version_id))
SELECT execution_id, {_counts("unknown_model", "bad_pattern", "bad_label", "bad_number")} FROM faults GROUP BY ALL"""

LABEL_CONSISTENCY = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE},
implied AS (
    SELECT *, {_VALID_PROBABILITIES} AS shares, coalesce(list_contains(filter_labels, pred_label), false) AS is_listed,
        labels[1 + CASE
            WHEN NOT is_binary THEN list_position(shares, list_max(shares)) - 1
            WHEN NOT isnan(pred_probability) THEN
                if(pred_probability >= if(threshold BETWEEN 0 AND 1, threshold, 0.5), positive_code, 1 - positive_code)
        END] AS label
    FROM stored WHERE NOT is_regression)
SELECT op_id, count(*) AS stored_rows, count(*) - count(label) AS unchecked_rows,
    count(label) FILTER (label IS DISTINCT FROM pred_label) AS mislabelled_rows,
    count(*) FILTER (filter_mode = if(is_listed, 'EXCLUDE', 'INCLUDE')) AS filter_breaks
FROM implied GROUP BY op_id"""

COUNT_RECONCILIATION = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE}, {EVENTS_CTE}
SELECT *, CASE end_type WHEN 'FAILED' THEN stored_rows = 0 WHEN 'CANCELLED' THEN true
    ELSE (reported_processed = input_rows AND reported_total = input_rows AND reported_written = stored_rows) IS TRUE
    END AS counts_ok
FROM (
    SELECT op_id, event_type AS end_type, (SELECT count(*) FROM inputs i WHERE i.op_id = r.op_id) AS input_rows,
        (SELECT count(*) FROM stored s WHERE s.op_id = r.op_id) AS stored_rows,
        (SELECT count(DISTINCT entity_id) FROM stored s WHERE s.op_id = r.op_id) AS stored_entities,
        {integer("processed_rows")} AS reported_processed, {integer("total_rows")} AS reported_total,
        {integer("result_rows")} AS reported_written
    FROM local_runs r JOIN endings USING (op_id))"""

ENTITY_DIFFERENCES = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE}
SELECT op_id, entity_id,
    CASE WHEN input_rows = 0 THEN 'unexpected' WHEN stored_rows < input_rows
        THEN 'missing' ELSE 'duplicate' END AS kind,
    input_rows, stored_rows
FROM (
    SELECT op_id, entity_id, coalesce(i.n, 0) AS input_rows, coalesce(s.n, 0) AS stored_rows
    FROM (SELECT op_id, entity_id, count(*) AS n FROM inputs GROUP BY ALL) i
    FULL JOIN (SELECT op_id, entity_id, count(*) AS n FROM stored GROUP BY ALL) s USING (op_id, entity_id))
JOIN runs USING (op_id) WHERE job_status = 'SUCCEEDED' AND filter_mode IS NULL AND input_rows != stored_rows"""

THRESHOLD_MONOTONICITY = f"""
WITH {MODELS_CTE}, {LOCAL_RUNS_CTE},
counted AS (
    SELECT op_id, model_ref, account_id, stat_month, threshold,
        (SELECT count(*) FROM stored s WHERE s.op_id = r.op_id
            AND pred_label = labels[positive_code + 1]) AS positive_rows
    FROM local_runs r WHERE job_status = 'SUCCEEDED' AND is_binary AND filter_mode IS NULL AND threshold BETWEEN 0
        AND 1)
SELECT a.op_id, a.threshold, a.positive_rows,
    min(b.positive_rows) FILTER (b.threshold < a.threshold) AS lower_positive_rows,
    (a.positive_rows > lower_positive_rows) IS NOT TRUE AS monotone
FROM counted a JOIN counted b USING (model_ref, account_id, stat_month)
GROUP BY a.op_id, a.threshold, a.positive_rows HAVING count(DISTINCT b.threshold) > 1"""

_STATUS_MISMATCH = """(event_type = 'COMPLETED' AND job_status IS DISTINCT FROM 'SUCCEEDED'
    OR event_type = 'FAILED' AND job_status IS DISTINCT FROM 'FAILED') IS TRUE"""

TERMINAL_CHECKS = f"""
WITH {EVENTS_CTE}
SELECT op_id, coalesce(terminal_count, 0) AS terminal_count, event_type AS end_type,
    if(ts_ms < received_ms, 0, ts_ms - received_ms) / 1000 AS duration_seconds,
    terminal_count IS DISTINCT FROM 1 AS count_mismatch, {_STATUS_MISMATCH} AS status_mismatch
FROM runs LEFT JOIN endings USING (op_id)"""

_MARKER_LINES = ", ".join(
    f"[i::INT FOR i IN range(1, len(lines) + 1) IF contains(lines[i], '{marker}')] AS {name}"
    for name, marker in LOG_MARKERS.items()
)

LOG_EVIDENCE = rf"""
SELECT op_id, {_MARKER_LINES}, regexp_extract_all(log, '\binput_bytes=(\d{{1,18}})\b', 1)::BIGINT[] AS input_bytes,
    (job_status != 'PENDING') IS TRUE
        AND len(module_lines) * len(input_lines) * len(cluster_lines) = 0 AS evidence_missing
FROM (SELECT *, coalesce(driver_log, '') AS log, string_split(log, chr(10)) AS lines FROM runs)"""

SECRET_LEAKS = f"""
WITH texts AS (SELECT op_id, event_id, payload AS text FROM run_events UNION SELECT op_id, NULL, driver_log FROM runs),
markers AS (SELECT unnest({list(SECRET_MARKERS)}) AS marker, unnest([1, 2, 3]) AS marker_no)
SELECT op_id, marker_no, count(*) > count(event_id) AS in_log, count(event_id) AS event_hits
FROM texts JOIN markers ON contains(text, marker) GROUP BY ALL"""


def _sum_reported(field: str) -> str:
    return f"coalesce(sum({integer(field)}) FILTER (passes AND event_type = 'COMPLETED'), 0)::BIGINT"


ACCEPTANCE_TOTALS = f"""
WITH {EVENTS_CTE},
assessed AS (
    SELECT runs.*, event_type, doc,
        (terminal_count = 1 AND coalesce(planned_end, event_type) = event_type AND NOT ({_STATUS_MISMATCH})
            AND NOT contains(coalesce(driver_log, ''), 'canary-')
            AND op_id NOT IN (SELECT op_id FROM run_events WHERE contains(payload, 'canary-'))) IS TRUE AS passes
    FROM runs LEFT JOIN endings USING (op_id))
SELECT tenant_id, op_type, count(*) AS run_count, count(*) FILTER (passes) AS passed_runs,
    count(*) - count(job_status) AS unsubmitted_runs, {_sum_reported("sample_rows.total")} AS trained_rows,
    {_sum_reported("processed_rows")} AS processed_rows, {_sum_reported("result_rows")} AS written_rows,
    bool_and(passes) AS passed
FROM assessed GROUP BY ALL"""
