"""DuckDB reference queries for the data preparation jobs."""

from coppice.queries.preparation import HISTORY_MONTHS, TARGET_MONTH
from coppice.queries.shared_sql import first_row_per_entity_sql

TRAINING_SET = f"""
SELECT entity_id, f1 AS t0__f1, f2 AS t0__f2, f10 AS t0__f10, f11 AS t0__f11,
    list_position(['basic', 'plus', 'élite', '星级'], tier) - 1 AS t0__tier,
    CASE WHEN tier IS NULL THEN 'NULL_LABEL' WHEN t0__tier IS NULL THEN 'UNKNOWN_LABEL' END AS problem
FROM {first_row_per_entity_sql("stat_month >= '202502' AND tariff != 'legacy' AND f9 < 10000")}"""

LIMITED_EXTRACT = """
SELECT row_id, entity_id, f2 AS t0__f2, f3 AS t0__f3 FROM feature_rows
WHERE stat_month = '202503' AND tariff != 'legacy' AND f1 > -2.5 AND NOT isnan(f1) AND f9 <= 500
    AND f18 >= 1 AND NOT isnan(f18) AND fraud < 2
ORDER BY row_id LIMIT 500"""

JOINED_RELATIONS = """
SELECT row_id, entity_id, f1 AS t0__f1, region AS t1__region, seats AS t1__seats, unit_price AS t2__unit_price
FROM feature_rows JOIN accounts USING (account_id) LEFT JOIN price_bands USING (region, segment)"""


def _monthly_total(metric: str, month: str) -> str:
    return f"coalesce(sum(amount) FILTER (metric = '{metric}' AND strftime(read_at, '%Y%m') = '{month}'), 0)"


_HISTORY_COLUMNS = ", ".join(
    f"{_monthly_total(metric, month)} AS {metric}_{month}"
    for metric in ("data", "calls")
    for month in HISTORY_MONTHS
)

MONTHLY_USAGE = f"""
SELECT account_id, {_HISTORY_COLUMNS}, {_monthly_total("data", TARGET_MONTH)} AS target
FROM (SELECT DISTINCT account_id FROM accounts)
LEFT JOIN (SELECT DISTINCT * FROM meter_readings WHERE isfinite(amount) AND amount >= 0) USING (account_id)
GROUP BY account_id"""

FIRST_ROW_PER_ENTITY = f"""
SELECT entity_id, row_id, account_id, stat_month, f10, churn, source_rows
FROM {first_row_per_entity_sql()} JOIN (SELECT entity_id, count(*) AS source_rows FROM feature_rows GROUP BY ALL) USING (entity_id)"""

LOAD_TABLE = """
SELECT n AS entity_id, [((n * (2 * i + 1)) % (31 + i) / (31 + i))::FLOAT FOR i IN range(1, 117)] AS features,
    (n % 2)::INT AS binary_label, (n % 3)::INT AS class_label, (n % 97) / 11 - 3 AS value_label, '202601' AS stat_month
FROM (SELECT row_number() OVER () - 1 AS n FROM feature_rows)"""
