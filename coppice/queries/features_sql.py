"""DuckDB reference queries for the feature jobs."""

from coppice.queries.tables import MEASURE_COLUMNS


def _statistic_sql(agg_func: str, name: str, table: str) -> str:
    return f"(SELECT {agg_func}({name}::DOUBLE) FROM {table} WHERE isfinite({name}))"


def _impute_mean_sql(name: str, table: str = "feature_rows") -> str:
    return f"if(isfinite({name}), {name}::DOUBLE, {_statistic_sql('avg', name, table)}) AS {name}"


def _standardise_sql(
    name: str, table: str = "feature_rows", missing: str = "NULL"
) -> str:
    mean = _statistic_sql("avg", name, table)
    stddev = _statistic_sql("stddev_pop", name, table)
    return f"if(isfinite({name}), coalesce(({name} - {mean}) / nullif({stddev}, 0), 0), {missing}) AS {name}"


def _distinct_tariffs_sql(table: str) -> str:
    return f"(SELECT list(DISTINCT tariff ORDER BY tariff) FROM {table} WHERE tariff IS NOT NULL)"


_ONE_HOT = "[(category IS NOT DISTINCT FROM tariff)::INT FOR category IN categories]"

MEAN_IMPUTED = f"SELECT row_id, {', '.join(map(_impute_mean_sql, MEASURE_COLUMNS))} FROM feature_rows"

STANDARDISED = f"SELECT row_id, {', '.join(map(_standardise_sql, MEASURE_COLUMNS))} FROM feature_rows"

ONE_HOT_TARIFFS = f"""
SELECT row_id, list_position(categories, tariff) - 1 AS category_index, {_ONE_HOT} AS one_hot
FROM (SELECT *, {_distinct_tariffs_sql("feature_rows")} AS categories FROM feature_rows)"""

PREPROCESSED_NEW_MONTH = f"""
WITH past AS (SELECT * FROM feature_rows WHERE stat_month < '202506')
SELECT row_id, {_standardise_sql("f9", "past", "0")}, {_standardise_sql("f10", "past", "0")}, {_impute_mean_sql("f12", "past")},
    {_standardise_sql("f13", "past", "0")}, {_ONE_HOT} AS tariff_one_hot
FROM (SELECT *, {_distinct_tariffs_sql("past")} AS categories FROM feature_rows WHERE stat_month = '202506')"""
