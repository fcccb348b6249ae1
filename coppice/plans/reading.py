"""Read specifications for a request: source tables, joins, declared columns, filters and limit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import md5, struct, to_json

from coppice.errors import require
from coppice.operators.joins import (
    Relation,
    validate_relations,
    join_tree,
    qualify_column,
)
from coppice.operators.selection import Filter, apply_filters, take_ordered, project
from coppice.protocol.source_rules import PRIMARY
from coppice.sources.catalog import Catalog

LOAD_ORDER = "load_order"
EVENT_TIME = "event_time"


@dataclass(frozen=True)
class SourceTable:
    alias: str
    database: str
    name: str


@dataclass(frozen=True, order=True)
class DeclaredColumn:
    """A column's output name in the request and its qualified source name, ``<alias>__<column>``."""

    result: str
    source: str

    @classmethod
    def from_request(cls, column: Mapping) -> DeclaredColumn:
        return cls(
            column["result_column"],
            qualify_column(
                column["origin"]["table_alias"], column["origin"]["column_name"]
            ),
        )


def _parse_relation(declared: Mapping) -> Relation:
    join_keys = tuple(
        (pair["left_column"], pair["right_column"]) for pair in declared["on"]
    )
    return Relation(
        declared["left_alias"],
        declared["right_alias"],
        declared["join_type"],
        join_keys,
    )


@dataclass(frozen=True)
class ReadSpec:
    """Describes a source read. The primary table is first in ``tables``; filters use ``<alias>__<column>`` names."""

    tables: tuple[SourceTable, ...]
    relations: tuple[Relation, ...] = ()
    filters: tuple[Filter, ...] = ()
    limit: int | None = None

    @classmethod
    def of_tables(cls, scope: Mapping) -> ReadSpec:
        """Build an unfiltered spec for the join tree declared by a request's ``tables`` and ``relations``."""
        tables = tuple(
            SourceTable(
                table["table_alias"], table["database_name"], table["table_name"]
            )
            for table in sorted(
                scope["tables"], key=lambda table: table["role"] != PRIMARY
            )
        )
        relations = (
            tuple(map(_parse_relation, scope["relations"]))
            if isinstance(scope.get("relations"), list)
            else ()
        )
        validate_relations(
            [table.alias for table in tables], tables[0].alias, relations
        )
        return cls(tables, relations)

    def joined(self, catalog: Catalog, columns: Sequence[str]) -> DataFrame:
        """Join the tables without applying filters, reading only ``columns``, filter columns and join keys."""
        required_columns = {*columns, *(predicate.column for predicate in self.filters)}
        for relation in self.relations:
            required_columns.update(relation.left_columns, relation.right_columns)
        dfs_by_alias = {}
        for table in self.tables:
            df = catalog.table(table.database, table.name)
            selected_columns = [
                name
                for name in df.columns
                if qualify_column(table.alias, name) in required_columns
            ]
            dfs_by_alias[table.alias] = project(
                df, dict(zip(selected_columns, selected_columns))
            )
        return join_tree(dfs_by_alias, self.tables[0].alias, self.relations)

    def rows(
        self,
        catalog: Catalog,
        column_mapping: Mapping[str, str],
        with_time: bool = False,
    ) -> DataFrame:
        """Filter, project and limit the joined tables. ``column_mapping`` maps output names to source columns.

        The result also includes ``load_order``, a sort key on which only duplicate rows tie, and ``event_time`` if
        ``with_time`` is set.
        """
        primary_table = self.tables[0]
        ordering = catalog.order(primary_table.name)
        column_mapping = dict(column_mapping)
        if ordering.load_order:
            column_mapping[LOAD_ORDER] = qualify_column(
                primary_table.alias, ordering.load_order
            )
        if with_time:
            require(
                ordering.event_time,
                "data_split.strategy: the source has no known time column",
            )
            column_mapping[EVENT_TIME] = qualify_column(
                primary_table.alias, ordering.event_time
            )
        df = project(
            apply_filters(
                self.joined(catalog, list(column_mapping.values())), self.filters
            ),
            column_mapping,
        )
        if self.relations or not ordering.load_order:
            # The primary table doesn't fully order these rows, so break ties by row hash to keep reads deterministic.
            row_hash = md5(to_json(struct("*")))
            df = df.withColumn(
                LOAD_ORDER,
                struct(LOAD_ORDER, row_hash) if ordering.load_order else row_hash,
            )
        return df if self.limit is None else take_ordered(df, self.limit, LOAD_ORDER)
