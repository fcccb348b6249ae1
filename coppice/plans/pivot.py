"""Read time-series input as one wide row per entity, using three queries and a ``timeseries_pivot`` config.

Entities come from the primary table. The time series comes from the same table, or from a single table joined to it
on the entity key. ``timeseries_pivot`` has these fields:

- ``time_column`` and, if the table holds several series, ``series_column`` with the ``series_values`` to use;
- ``start`` (the window's first day), ``granularity`` (DAY, WEEK or MONTH) and the number of ``periods``;
- ``aggregation`` (SUM, COUNT, AVG, MIN or MAX), which reduces each feature's observations to one value per cell;
- for training, ``target_periods`` after the window and their ``target_aggregation``, which may also be ANY: 1 if the
  target query has an observation in those periods, otherwise 0.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from coppice.errors import INVALID_PAYLOAD, JobError, require
from coppice.operators.selection import project
from coppice.operators.timeseries import SERIES, TIME, PivotLayout, pivot_window
from coppice.plans.query_text import parse_read_specs
from coppice.plans.reading import LOAD_ORDER, DeclaredColumn, ReadSpec, SourceTable
from coppice.plans.settings import ENTITY, LABEL, parse_declared_features, get_setting
from coppice.protocol.triage import bind_parameters
from coppice.sources.catalog import Catalog


@dataclass(frozen=True)
class _Query:
    """A query from the request and the columns it must select, each paired with its internal name."""

    table: SourceTable
    sql: str
    params: tuple[tuple[str, str], ...]
    columns: tuple[tuple[str, DeclaredColumn], ...]

    @classmethod
    def of(
        cls, query: Mapping, table: SourceTable, columns: Mapping[str, DeclaredColumn]
    ) -> _Query:
        params = tuple(sorted(get_setting(query, "params", {}).items()))
        require(
            all(isinstance(value, str) for _, value in params),
            "query.params: values must be text",
        )
        return cls(table, get_setting(query, "sql", ""), params, tuple(columns.items()))

    def rows(self, catalog: Catalog) -> DataFrame:
        """Read the query's rows, deduplicating them if the table has a load order column to identify duplicates."""
        parameters = bind_parameters(
            catalog.spark, self.sql, dict(self.params), strict=False
        )
        read_spec, *extra_specs = parse_read_specs(
            self.sql,
            ReadSpec((self.table,)),
            [column for _, column in self.columns],
            parameters,
        )
        require(not extra_specs, "query.sql: a time-series query is a single SELECT")
        df = read_spec.rows(
            catalog, {name: column.source for name, column in self.columns}
        )
        return (
            df.distinct() if catalog.order(self.table.name).load_order else df
        ).drop(LOAD_ORDER)


def _parse_column(pivot_config: Mapping, name: str) -> DeclaredColumn:
    match pivot_config.get(name):
        case {
            "result_column": str(),
            "origin": {"table_alias": str(), "column_name": str()},
        } as column:
            return DeclaredColumn.from_request(column)
    raise JobError(INVALID_PAYLOAD, f"timeseries_pivot.{name}: must be a column")


def _parse_start_date(pivot_config: Mapping) -> date:
    try:
        return date.fromisoformat(get_setting(pivot_config, "start", ""))
    except ValueError:
        raise JobError(
            INVALID_PAYLOAD, "timeseries_pivot.start: must be a date"
        ) from None


def _series_key(read_spec: ReadSpec, entity_key: DeclaredColumn) -> DeclaredColumn:
    if not read_spec.relations:
        return entity_key
    joins_on_entity_key = [
        relation.left_columns for relation in read_spec.relations
    ] == [[entity_key.source]]
    require(
        joins_on_entity_key, "relations: a series is joined on the entity key alone"
    )
    return DeclaredColumn(entity_key.result, read_spec.relations[0].right_columns[0])


@dataclass(frozen=True)
class PivotReadSpec:
    """Pivoted counterpart of ``ReadSpec``. Exposes the entity, the layout's columns and, for training, the label."""

    layout: PivotLayout
    start: date
    entities: _Query
    readings: _Query
    target: tuple[PivotLayout, _Query] | None = None

    @classmethod
    def from_request(
        cls,
        scope: Mapping,
        queries: Mapping,
        feature_query_key: str,
        target: Mapping | None = None,
    ) -> PivotReadSpec:
        """Build a spec from ``scope`` (tables and features) and ``queries`` (entity key, queries and pivot config)."""
        pivot_config = get_setting(queries, "timeseries_pivot", {})
        base_spec = ReadSpec.of_tables(scope)
        entity_key = DeclaredColumn.from_request(queries["entity_key"])
        key_columns = {
            ENTITY: _series_key(base_spec, entity_key),
            TIME: _parse_column(pivot_config, "time_column"),
        }
        series_columns = (
            {SERIES: _parse_column(pivot_config, "series_column")}
            if pivot_config.get("series_column")
            else {}
        )
        value_features = [
            feature
            for feature in scope["features"]
            if feature["feature_role"] != "TEMPORAL_KEY"
        ]
        value_columns = {
            column.result: column for column in parse_declared_features(value_features)
        }
        has_valid_names = all(
            re.fullmatch(r"\w+", name) and name.lower() not in (TIME, SERIES)
            for name in value_columns
        )
        require(
            has_valid_names,
            "features[].result_column: must be an identifier that isn't reserved",
        )
        layout = PivotLayout(
            tuple(sorted(value_columns)),
            tuple(get_setting(pivot_config, "series_values", [])),
            get_setting(pivot_config, "granularity", ""),
            get_setting(pivot_config, "periods", 0),
            get_setting(pivot_config, "aggregation", "SUM"),
        )
        require(
            bool(series_columns) == bool(layout.series),
            "timeseries_pivot: series_column and series_values go together",
        )
        pivot_spec = cls(
            layout,
            _parse_start_date(pivot_config),
            _Query.of(
                get_setting(queries, "entity_sampling_query", {}),
                base_spec.tables[0],
                {ENTITY: entity_key},
            ),
            _Query.of(
                queries[feature_query_key],
                base_spec.tables[-1],
                key_columns | series_columns | value_columns,
            ),
        )
        if not target:
            return pivot_spec
        target_layout = replace(
            layout,
            values=(LABEL,),
            series=(),
            periods=1,
            aggregation=get_setting(
                pivot_config, "target_aggregation", layout.aggregation
            ),
            period_length=get_setting(pivot_config, "target_periods", 1),
        )
        target_columns = key_columns | {LABEL: DeclaredColumn.from_request(target)}
        return replace(
            pivot_spec,
            target=(
                target_layout,
                _Query.of(
                    queries["target_query"], base_spec.tables[-1], target_columns
                ),
            ),
        )

    def rows(
        self,
        catalog: Catalog,
        column_mapping: Mapping[str, str],
        with_time: bool = False,
    ) -> DataFrame:
        require(not with_time, "data_split.strategy: pivoted rows have no time")
        entities_df = self.entities.rows(catalog).dropna()
        wide_df = pivot_window(
            entities_df, self.readings.rows(catalog), ENTITY, self.layout, self.start
        )
        if self.target and LABEL in column_mapping:
            target_layout, target_query = self.target
            labels_df = pivot_window(
                entities_df,
                target_query.rows(catalog),
                ENTITY,
                target_layout,
                self.layout.end(self.start),
            )
            wide_df = wide_df.join(labels_df.toDF(ENTITY, LABEL), ENTITY)
        return project(wide_df, {**column_mapping, LOAD_ORDER: ENTITY})
