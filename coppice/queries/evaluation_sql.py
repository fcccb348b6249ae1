"""DuckDB reference queries for the evaluation jobs."""

from coppice.queries.shared_sql import scored


def _labelled_cte(model_filter: str, label_col: str) -> str:
    return f"""{scored(model_filter)},
labelled AS (
    SELECT scored.*, list_position(labels, {label_col}) - 1 AS label_code, label_code = positive_code AS is_positive
    FROM feature_rows JOIN scored USING (row_id) WHERE list_contains(labels, {label_col}))"""


_CONFUSION_COUNTS = """
    count(*) FILTER (is_positive AND says_positive) AS tp, count(*) FILTER (NOT is_positive AND says_positive) AS fp,
    count(*) FILTER (NOT is_positive AND NOT says_positive) AS tn,
    count(*) FILTER (is_positive AND NOT says_positive) AS fn"""
_CLASS_METRICS = """
    tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score"""
_RANK_SUM_AUC = """
    (sum(mid_rank) FILTER (is_positive) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)"""
_LOG_LOSS = "avg(-ln(greatest(probabilities[label_code + 1], 1e-15)))"


def _mid_rank(keys: str) -> str:
    return f"rank() OVER (PARTITION BY {keys} ORDER BY score) + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2"


BINARY_METRICS = f"""
WITH RECURSIVE {_labelled_cte("class_labels = ['stay', 'leave']", "churn")}
SELECT model_ref, count(*) AS sample_rows, {_CONFUSION_COUNTS}, (tp + tn) / sample_rows AS accuracy,
    1 - accuracy AS error_rate, {_CLASS_METRICS}, {_RANK_SUM_AUC} AS auc, {_LOG_LOSS} AS log_loss
FROM (SELECT *, pred_code = positive_code AS says_positive, {_mid_rank("model_ref")} AS mid_rank FROM labelled)
GROUP BY model_ref"""

MULTICLASS_METRICS = f"""
WITH RECURSIVE {_labelled_cte("model_id = 'tier'", "tier")},
against_rest AS (
    SELECT model_ref, label_code, pred_code, probabilities, unnest(probabilities) AS score,
        unnest(range(len(labels))) AS code
    FROM labelled),
classes AS (
    SELECT model_ref, count(*) AS n, {_CONFUSION_COUNTS}, {_CLASS_METRICS}, {_RANK_SUM_AUC} AS auc, {_LOG_LOSS} AS loss
    FROM (
        SELECT *, label_code = code AS is_positive, pred_code = code AS says_positive,
            {_mid_rank("model_ref, code")} AS mid_rank
        FROM against_rest)
    GROUP BY model_ref, code)
SELECT model_ref, max(n) AS sample_rows, sum(tp) / max(n) AS accuracy, 1 - accuracy AS error_rate,
    avg(coalesce(f1_score, 0)) AS macro_f1, avg(auc) AS macro_auc, max(loss) AS log_loss
FROM classes GROUP BY model_ref"""

REGRESSION_METRICS = f"""
WITH RECURSIVE {scored("model_id = 'spend'")}
SELECT model_ref, count(*) AS sample_rows, count(nullif(next_spend, 0)) AS mape_rows, sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae, avg(abs(e / nullif(next_spend, 0))) AS mape,
    1 - avg(e * e) / nullif(var_pop(next_spend), 0) AS r2
FROM (SELECT *, margin - next_spend AS e FROM feature_rows JOIN scored USING (row_id) WHERE isfinite(next_spend))
GROUP BY model_ref"""

CONFUSION_MATRIX = f"""
WITH RECURSIVE {_labelled_cte("model_ref = 'tier-v2'", "tier")},
pairs AS (
    SELECT *, unnest(range(len(labels)))::INT AS pred_code
    FROM (SELECT labels, unnest(range(len(labels)))::INT AS label_code FROM models WHERE model_ref = 'tier-v2'))
SELECT label_code AS true_code, pred_code, p.labels[label_code + 1] AS true_label,
    p.labels[pred_code + 1] AS pred_label, count(row_id) AS row_count
FROM pairs p LEFT JOIN labelled USING (label_code, pred_code) GROUP BY ALL"""

ROC_CURVE = f"""
WITH RECURSIVE {_labelled_cte("model_ref = 'churn-v3'", "churn")},
points AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score AS threshold,
        count(*) FILTER (is_positive) OVER falling AS tp, count(*) FILTER (NOT is_positive) OVER falling AS fp
    FROM labelled WINDOW falling AS (ORDER BY margin DESC)
    UNION ALL SELECT 0, NULL, 0, 0)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM points"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {_labelled_cte("model_ref = 'loyal-v2'", "churn")}
SELECT step_no, step_no / 20 AS threshold, {_CONFUSION_COUNTS}, {_CLASS_METRICS}
FROM (SELECT *, score >= step_no / 20 AS says_positive
    FROM (SELECT *, unnest(range(1, 20))::INT AS step_no FROM labelled))
GROUP BY step_no"""
