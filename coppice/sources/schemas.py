"""Explicit schemas for tables that are read as streams or written for downstream systems."""

FEATURES = tuple(f"f{i}" for i in range(1, 117))

FEATURE_ROWS_SCHEMA = ", ".join(
    [
        "row_id bigint, entity_id bigint, account_id bigint, stat_month string, observed_at timestamp_ntz",
        "joined_on date, tariff string, balance decimal(18,4)",
        *(f"{name} float" for name in FEATURES),
        "churn string, tier string, fraud int, next_spend double",
    ]
)

TASK_REQUESTS_SCHEMA = (
    "entry_id bigint, op_type string, op_id string, received_ms bigint, payload string"
)

RUN_EVENTS_SCHEMA = "event_id bigint, op_id string, op_type string, ts_ms bigint, event_type string, phase string, payload string"

RESULTS_SCHEMA = (
    "entity_id string, pred_label string, pred_probability double, pred_probabilities string, pred_value double, "
    "pred_extra string, execution_id string, model_id string, version_id string, tenant_id string, "
    "inferred_at timestamp_ntz"
)
