"""DuckDB reference queries for the event jobs.

For streaming jobs, each query returns the expected output table after all events have been processed.
"""

from collections.abc import Mapping

from coppice.events.vocabulary import (
    GENERIC_FAILURE_CODES,
    SCORING_VOCABULARY,
    TRAINING_VOCABULARY,
    Vocabulary,
)
from coppice.queries.shared_sql import EVENTS_CTE, IS_TERMINAL, integer, number, string


def _map_values_sql(expr: str, mapping: Mapping[str, str], otherwise: str) -> str:
    cases = " ".join(f"WHEN '{key}' THEN '{result}'" for key, result in mapping.items())
    return f"CASE {expr} {cases} ELSE {otherwise} END"


def _last(expr: str) -> str:
    return f"arg_max({expr}, event_id) FILTER ({expr} IS NOT NULL)"


_LAST_PHASE = _last("nullif(phase, '')")
_DUE_MS = "least(deadline_ms, received_ms + 1000 * limit_seconds::BIGINT)"
_LATEST_EVENT_MS = "(SELECT max(ts_ms) FROM run_events)"

_EVENT_PHASES_CTE = f"""{EVENTS_CTE},
phased AS (
    SELECT *, coalesce(
        last_value(CASE
            WHEN event_type = 'COMPLETED' THEN if(op_type = 'training', 'COMPLETED', 'CLEANUP')
            WHEN event_type = 'ACCEPTED' AND op_type = 'training' THEN 'QUEUED'
            WHEN phase = '' OR {IS_TERMINAL} AND phase IN ('FAILED', 'CANCELLED', 'EXECUTING') THEN NULL
            WHEN op_type = 'training' THEN {_map_values_sql("phase", TRAINING_VOCABULARY.phases, "phase")}
            ELSE {_map_values_sql("phase", SCORING_VOCABULARY.phases, "phase")}
        END IGNORE NULLS) OVER (PARTITION BY op_id ORDER BY event_id),
        if(op_type = 'training', 'QUEUED', 'INIT')) AS public_phase
    FROM live WHERE event_type != 'BATCH')"""

PUBLIC_LOG = f"""
WITH {EVENTS_CTE}
SELECT event_id, op_id, row_number() OVER (PARTITION BY op_id ORDER BY event_id) AS seq_no, ts_ms, CASE
    WHEN {IS_TERMINAL} OR event_type = if(op_type = 'training', 'METRICS', 'STARTED') THEN event_type
    WHEN op_type = 'training' AND event_type IN ('ACCEPTED', 'PHASE') THEN 'PHASE'
    WHEN op_type != 'training' AND event_type IN ('PHASE', 'PROGRESS') THEN 'PROGRESS' ELSE 'LOG' END AS public_type
FROM live WHERE event_type != 'BATCH'"""

PUBLIC_PHASES = (
    f"WITH {_EVENT_PHASES_CTE} SELECT event_id, op_id, public_phase FROM phased"
)


def _public_error_code_sql(vocab: Vocabulary) -> str:
    by_phase = _map_values_sql(
        "public_phase", vocab.code_by_phase, repr(vocab.other_failure)
    )
    return f"if(code IN {GENERIC_FAILURE_CODES}, {by_phase}, {_map_values_sql('code', vocab.codes, repr('UNKNOWN'))})"


PUBLIC_ERROR_CODES = f"""
WITH {_EVENT_PHASES_CTE}
SELECT op_id, if(op_type = 'training', {_public_error_code_sql(TRAINING_VOCABULARY)}, {_public_error_code_sql(SCORING_VOCABULARY)}) AS public_code
FROM (SELECT *, {string("error_code")} AS code FROM phased WHERE event_type = 'FAILED')"""

TRAINING_FAILURE_CLASSES = f"""
WITH {EVENTS_CTE},
failures AS (
    SELECT op_id, {string("origin")} AS origin, {string("error_kind")} AS kind,
        {_map_values_sql("before", TRAINING_VOCABULARY.phases, "coalesce(before, 'LOADING_DATA')")} AS during
    FROM endings
    LEFT JOIN (SELECT op_id, {_LAST_PHASE} AS before FROM live WHERE NOT {IS_TERMINAL} GROUP BY op_id) USING (op_id)
    WHERE event_type = 'FAILED' AND op_type = 'training')
SELECT op_id, CASE
        WHEN origin = 'export' THEN 'MODEL_EXPORT_FAILED'
        WHEN origin = 'ingestion' THEN 'DATA_QUERY_FAILED'
        WHEN during IN ('LOADING_DATA', 'DATA_SPLITTING')
            THEN if(kind IN ('connection', 'timeout'), 'DATA_SOURCE_UNREACHABLE', 'DATA_QUERY_FAILED')
        WHEN during = 'FEATURE_ENGINEERING' THEN 'FEATURE_ENGINEERING_FAILED'
        WHEN during = 'EVALUATING' THEN 'EVALUATION_FAILED' ELSE 'TRAINING_FAILED' END AS failure_code,
    CASE origin WHEN 'export' THEN 'EVALUATING' WHEN 'ingestion' THEN 'LOADING_DATA' ELSE during END AS failure_phase
FROM failures"""


def _event_integer_field(name: str, *event_types: str) -> str:
    return f"if(event_type IN {list(event_types)}, coalesce({integer(name)}, 0), NULL) AS {name}"


REPORTED_FIELDS = f"""
WITH {EVENTS_CTE}
SELECT event_id, op_id, event_type,
    if(event_type = 'LOG', coalesce(lower({string("level")}), 'info'), NULL) AS level,
    if(event_type = 'LOG', coalesce(left({string("message")}, 4096), ''), NULL) AS message,
    {_event_integer_field("current_round", "METRICS")}, {_event_integer_field("total_rounds", "METRICS")},
    {_event_integer_field("processed_rows", "PROGRESS")}, {_event_integer_field("result_rows", "PROGRESS")},
    {_event_integer_field("total_rows", "STARTED", "PROGRESS")},
    CASE event_type WHEN 'METRICS' THEN coalesce({number("progress_percent")}, 0)
        WHEN 'PROGRESS' THEN coalesce({number("percent")}, 0) END AS progress_percent
FROM distinct_events WHERE event_type IN ('LOG', 'METRICS', 'STARTED', 'PROGRESS')"""

_COUNTERS = (
    "processed_rows",
    "result_rows",
    "total_rows",
    "current_round",
    "total_rounds",
)

RUN_STATUS = f"""
WITH {EVENTS_CTE}
SELECT op_id, coalesce(max(event_type) FILTER ({IS_TERMINAL}), 'OPEN') AS state, max(event_id) AS last_event_id,
    {_LAST_PHASE} AS phase, {", ".join(f"{_last(integer(name))} AS {name}" for name in _COUNTERS)},
    {_last(number("percent"))} AS row_percent, {_last(number("progress_percent"))} AS round_percent
FROM live GROUP BY op_id"""

RECOVERY_ACTIONS = f"""
SELECT op_id, CASE WHEN cancel_ms <= {_LATEST_EVENT_MS} THEN 'CANCEL' WHEN {_DUE_MS} <= {_LATEST_EVENT_MS} THEN 'TIMEOUT'
    WHEN job_status IN ('FAILED', 'STOPPED', 'SUCCEEDED') THEN 'FAIL'
    WHEN job_status IS NULL THEN 'SUBMIT' ELSE 'WATCH' END AS action, phase, processed_rows, current_round
FROM runs LEFT JOIN ({RUN_STATUS}) USING (op_id) WHERE coalesce(state, 'OPEN') = 'OPEN'"""

ROUND_METRICS = f"""
WITH {EVENTS_CTE},
entries AS (
    SELECT op_id, event_id, {integer("current_round")} AS round_no, unnest(listed) AS entry,
        unnest(range(len(listed))) AS entry_no
    FROM (SELECT *, json_extract(doc, '$.metrics[*]') AS listed FROM live WHERE event_type = 'METRICS'))
SELECT op_id, round_no, lower({string("metric_name", "entry")}) AS metric_name,
    {number("train", "entry")} AS train_value, {number("eval", "entry")} AS eval_value
FROM entries WHERE round_no IS NOT NULL AND metric_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY op_id, round_no, metric_name ORDER BY event_id DESC, entry_no DESC) = 1"""

PROGRESS_REPORTS = f"""
WITH RECURSIVE {EVENTS_CTE},
sums AS (
    SELECT op_id, event_id,
        (sum(if(event_type = 'BATCH', greatest({integer("rows")}, 0), 0)) OVER run)::BIGINT AS processed_rows,
        coalesce(last_value(if(event_type = 'STARTED', {integer("total_rows")}, NULL) IGNORE NULLS) OVER run, 0)
            AS total_rows
    FROM live WINDOW run AS (PARTITION BY op_id ORDER BY event_id)),
reports AS (
    SELECT DISTINCT op_id, NULL::BIGINT AS event_id, 0::BIGINT AS reported FROM sums
    UNION ALL
    SELECT op_id, min(sums.event_id), min(processed_rows) FROM reports JOIN sums USING (op_id)
    WHERE processed_rows >= reported + 5000 GROUP BY op_id)
SELECT sums.*, least(round_even(1000 * processed_rows / greatest(total_rows, 1), 0) / 10, 99.9) AS row_percent
FROM sums SEMI JOIN reports USING (op_id, event_id)"""

TIMEOUTS = f"""
WITH {EVENTS_CTE}
SELECT op_id, {_DUE_MS} AS due_ms, ts_ms AS ended_ms,
    if(runs.op_type = 'training', 'TRAINING_TIMEOUT', 'EXECUTION_TIMEOUT') AS error_code
FROM runs LEFT JOIN endings USING (op_id) WHERE coalesce(ts_ms, {_LATEST_EVENT_MS}) >= due_ms"""

CANCELLATIONS = f"""
WITH {EVENTS_CTE},
marked AS (
    SELECT op_id, event_id, event_type, phase,
        min(event_id) FILTER (ts_ms >= cancel_ms) OVER (PARTITION BY op_id) AS stop_event_id
    FROM runs LEFT JOIN live USING (op_id) WHERE cancel_ms IS NOT NULL)
SELECT op_id,
    CASE WHEN stop_event_id IS NOT NULL THEN 'CANCELLED' WHEN bool_or({IS_TERMINAL}) THEN 'TOO_LATE' ELSE 'WAITING' END
        AS outcome,
    stop_event_id, {_last("if(event_id >= stop_event_id, NULL, nullif(phase, ''))")} AS phase
FROM marked GROUP BY op_id, stop_event_id"""

_SPLIT_SIZES = ", ".join(
    integer(f"sample_rows.{name}") for name in ("train", "validation", "test")
)

TRAINING_REPORTS = f"""
WITH {EVENTS_CTE},
completed AS (
    SELECT *, [{_SPLIT_SIZES}] AS sizes, list_sort([
        {{'name': lower(pair[1]), 'value': {number("", "pair[2]")}}}
        FOR pair IN list_zip(json_keys(doc, '$.evaluation'), json_extract(doc, '$.evaluation.*'))
        IF isfinite({number("", "pair[2]")})]) AS metrics
    FROM endings WHERE event_type = 'COMPLETED' AND op_type = 'training')
SELECT op_id, {integer("sample_rows.total")} AS total_rows,
    (list_count(sizes) = 3 AND list_min(sizes) >= 0 AND list_sum(sizes) = total_rows) IS TRUE AS counts_ok,
    [m.name FOR m IN metrics] AS metric_names, [m.value FOR m IN metrics] AS metric_values,
    [m.value FOR m IN metrics IF m.name = lower({string("primary_metric")})][1] AS primary_value
FROM completed"""

STAGE_COUNTS = """
SELECT op_id, coalesce(phase, '') AS phase, event_type, count(DISTINCT event_id) AS event_count,
    min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM run_events GROUP BY ALL"""
