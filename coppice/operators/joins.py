"""Join tables along a declared join tree, starting from the primary table."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from coppice.errors import require
from coppice.functions.columns import named
from coppice.operators.selection import require_columns
from coppice.operators.skew import salted_join

JOIN_TYPES = ("INNER", "LEFT")


def qualify_column(alias: str, column: str) -> str:
    """Return the alias-prefixed column name used in the join output."""
    return f"{alias}__{column}"


@dataclass(frozen=True)
class Relation:
    """An edge in a join tree. ``on`` holds the join keys as (left column, right column) pairs."""

    left: str
    right: str
    join_type: str
    on: tuple[tuple[str, str], ...]

    @property
    def left_columns(self) -> list[str]:
        return [qualify_column(self.left, column) for column, _ in self.on]

    @property
    def right_columns(self) -> list[str]:
        return [qualify_column(self.right, column) for _, column in self.on]


def validate_relations(
    aliases: Collection[str], primary_alias: str, relations: Sequence[Relation]
) -> None:
    """Validate that the relations connect every table to the primary table exactly once."""
    join_order = [primary_alias, *(relation.right for relation in relations)]
    require(
        sorted(join_order) == sorted(aliases),
        "relations: every table must be connected exactly once",
    )
    for step, relation in enumerate(relations, start=1):
        require(
            relation.left in join_order[:step],
            "relations: a left table isn't connected yet",
        )
        require(
            relation.join_type in JOIN_TYPES and relation.on,
            "relations: a join needs a known type and columns",
        )


def _with_join_keys(
    df: DataFrame, join_keys: Sequence[str], source_cols: Sequence[str]
) -> DataFrame:
    require_columns(df, source_cols)
    return df.withColumns(dict(zip(join_keys, map(named, source_cols))))


def join_tree(
    tables: Mapping[str, DataFrame], primary_alias: str, relations: Sequence[Relation]
) -> DataFrame:
    """Join ``tables``, keyed by alias, according to ``relations``. Output columns are named ``<alias>__<column>``.

    As in SQL, null keys never match and duplicate keys produce one row per matching pair.
    """
    validate_relations(tables, primary_alias, relations)
    qualified_dfs = {
        alias: df.toDF(*(qualify_column(alias, name) for name in df.columns))
        for alias, df in tables.items()
    }
    joined_df = qualified_dfs[primary_alias]
    salt_cols = [
        field.name
        for field in joined_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    for relation in relations:
        join_keys = [f"_key{i}" for i in range(len(relation.on))]
        left_df = _with_join_keys(joined_df, join_keys, relation.left_columns)
        right_df = _with_join_keys(
            qualified_dfs[relation.right], join_keys, relation.right_columns
        )
        joined_df = salted_join(
            left_df,
            right_df,
            join_keys,
            relation.join_type.lower(),
            F.hash(*map(named, salt_cols)),
        ).drop(*join_keys)
    return joined_df
