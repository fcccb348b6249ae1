"""DuckDB SQL that reproduces the results of the non-random sampling jobs."""

from coppice.queries.shared_sql import first_row_per_entity_sql

TIME_ORDERED_SPLIT = f"""
SELECT entity_id, observed_at,
    CASE WHEN position <= n * 70 // 100 THEN 'train'
        WHEN position <= n * 70 // 100 + n * 15 // 100 THEN 'validation' ELSE 'test' END AS split_name
FROM (
    SELECT *, row_number() OVER (ORDER BY observed_at NULLS FIRST, entity_id) AS position, count(*) OVER () AS n
    FROM {first_row_per_entity_sql()})"""
