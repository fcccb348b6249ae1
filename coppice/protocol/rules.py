"""Request validation primitives. Each rule is a predicate on the parsed payload in the ``document`` column."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from coppice.functions.columns import holds
from coppice.functions.json_values import Json, with_parsed_json
from coppice.operators.skew import spread


class Rule(NamedTuple):
    """A validation rule, violated unless ``passes`` is true. ``problem`` is the check type, ``field`` the field path."""

    problem: str
    field: str
    passes: Column


def only_if(condition: Column, rules: Iterable[Rule]) -> list[Rule]:
    """Make ``rules`` conditional: they always pass when ``condition`` is false or null."""
    is_exempt = ~holds(condition)
    return [rule._replace(passes=is_exempt | rule.passes) for rule in rules]


def optional_count_rule(violation_type: str, value: Json, lowest: int = 1) -> Rule:
    return Rule(violation_type, value.field, value.absent | (value.integer >= lowest))


def first_violation(rules: Iterable[Rule], attribute: str = "problem") -> Column:
    """Return the ``problem`` or ``field`` of the first violated rule, or null if all rules pass."""
    return coalesce(
        *(when(rule.passes, None).otherwise(getattr(rule, attribute)) for rule in rules)
    )


def parse_requests(entries_df: DataFrame) -> DataFrame:
    """Parse each queue entry's payload into ``document``, keeping only JSON objects."""
    return with_parsed_json(spread(entries_df), "payload").filter(Json().is_object)


def get_violations_by_entry(
    requests_df: DataFrame, violation: Column, *extra_columns: Column
) -> DataFrame:
    """Return one row per entry. Redelivered entries are deduplicated after validation to avoid shuffling payloads."""
    return requests_df.select(
        "entry_id", *extra_columns, violation.alias("problem")
    ).distinct()
