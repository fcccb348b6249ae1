"""Parse the filters and limit from a request's SQL.

The SQL is untrusted input and is never executed. It must match one of the following forms; anything else is rejected
rather than partially applied::

    SELECT <declared columns> FROM <declared tables> [WHERE <predicate> AND ...] [LIMIT n]
    SELECT * FROM (<query as above>) alias
    (<query as above, for one class>) UNION ALL ...

A predicate is ``column <comparison> {name:Type}``, ``column IN ({name:Type}, ...)`` or ``column IS NOT NULL``.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from coppice.errors import require
from coppice.functions.parameters import PLACEHOLDER_PATTERN
from coppice.operators.joins import Relation, qualify_column
from coppice.operators.selection import COMPARISONS, Filter
from coppice.plans.reading import DeclaredColumn, ReadSpec, SourceTable
from coppice.protocol.triage import Parameters

_UNSUPPORTED_QUERY_MESSAGE = "query.sql: has an unsupported shape"

# These patterns assume whitespace is collapsed to single spaces and predicate placeholders are replaced with "?".
_COLUMN_PATTERN = r"(?:(?P<alias>\w+)\.)?(?P<column>\w+)"
_SELECT_ITEM_PATTERN = rf"(?i){_COLUMN_PATTERN}(?: (?:AS )?(?P<result>\w+))?"
_TABLE_PATTERN = (
    r"(?i)(?:(?P<database>\w+)\.)?(?P<name>\w+)(?: (?:AS )?(?P<alias>\w+))?"
)
_SUBQUERY_PATTERN = r"(?i)(?:SELECT \* FROM )?\( ?(?P<query>.+?) ?\)(?: (?:AS )?\w+)?"
_PREDICATE_PATTERNS = (
    rf" ?(?P<operator>{'|'.join(COMPARISONS)}) ?\?",
    r" (?P<operator>IN) ?\( ?\?(?: ?, ?\?)* ?\)",
    r" (?P<operator>IS NOT NULL)",
)


def _split_clauses(query: str) -> dict[str, str]:
    """Split a query into its SELECT, FROM, WHERE and LIMIT clauses, which must appear in that order."""
    prefix, *parts = re.split(r"(?i)(?:^| )(SELECT|FROM|WHERE|LIMIT) ", query)
    keywords = [keyword.upper() for keyword in parts[::2]]
    require(
        not prefix
        and re.fullmatch("SELECT FROM( WHERE)?( LIMIT)?", " ".join(keywords)),
        _UNSUPPORTED_QUERY_MESSAGE,
    )
    return dict(zip(keywords, parts[1::2]))


def _resolve_source_column(match: re.Match, read_spec: ReadSpec) -> str:
    return qualify_column(match["alias"] or read_spec.tables[0].alias, match["column"])


def _parse_filter(
    predicate: str, read_spec: ReadSpec, parameters: Parameters
) -> Filter:
    template = re.sub(PLACEHOLDER_PATTERN, "?", predicate)
    matches = [
        match
        for pattern in _PREDICATE_PATTERNS
        if (
            match := re.fullmatch(
                rf"(?i)[( ]*{_COLUMN_PATTERN}{pattern}[ )]*", template
            )
        )
    ]
    require(matches and "?" not in predicate, _UNSUPPORTED_QUERY_MESSAGE)
    values = tuple(
        parameters[placeholder]
        for placeholder in re.findall(PLACEHOLDER_PATTERN, predicate)
    )
    return Filter(
        _resolve_source_column(matches[0], read_spec),
        matches[0]["operator"].upper(),
        values,
    )


def _validate_select_list(
    select_list: str, read_spec: ReadSpec, declared: Sequence[DeclaredColumn]
) -> None:
    """Validate that the select list contains exactly the declared columns with their declared names, in any order."""
    matches = [
        re.fullmatch(_SELECT_ITEM_PATTERN, item.strip())
        for item in select_list.split(",")
    ]
    require(all(matches), _UNSUPPORTED_QUERY_MESSAGE)
    selected = [
        DeclaredColumn(
            match["result"] or match["column"], _resolve_source_column(match, read_spec)
        )
        for match in matches
    ]
    has_unique_names = len({column.result for column in selected}) == len(selected)
    require(
        has_unique_names and set(selected) == set(declared),
        "query.sql: its columns differ from the declared ones",
    )


def _matches_table(table_ref: str, table: SourceTable) -> bool:
    match = re.fullmatch(_TABLE_PATTERN, table_ref)
    return bool(match) and all(
        value in (None, getattr(table, field))
        for field, value in match.groupdict().items()
    )


def _matches_relation(
    join_type: str, join_clause: str, relation: Relation, read_spec: ReadSpec
) -> bool:
    table_ref, *conditions = re.split(r"(?i) (?:ON|AND) ", join_clause)
    right_table = next(
        table for table in read_spec.tables if table.alias == relation.right
    )
    parsed_keys = {
        frozenset(condition.replace(" ", "").split("=")) for condition in conditions
    }
    declared_keys = {
        frozenset([f"{relation.left}.{left_key}", f"{relation.right}.{right_key}"])
        for left_key, right_key in relation.on
    }
    is_same_join_type = (join_type.strip().upper() or "INNER") == relation.join_type
    return (
        is_same_join_type
        and _matches_table(table_ref, right_table)
        and parsed_keys == declared_keys
    )


def _validate_from_clause(from_clause: str, read_spec: ReadSpec) -> None:
    """Validate that the FROM clause is the primary table, either alone or with exactly the declared joins."""
    message = "query.sql: its tables or joins differ from the declared ones"
    primary_ref, *join_parts = re.split(r"(?i) (INNER |LEFT |)JOIN ", from_clause)
    require(
        _matches_table(primary_ref, read_spec.tables[0])
        and len(join_parts) in (0, 2 * len(read_spec.relations)),
        message,
    )
    for join_type, join_clause, relation in zip(
        join_parts[::2], join_parts[1::2], read_spec.relations
    ):
        require(_matches_relation(join_type, join_clause, relation, read_spec), message)


def _parse_select(
    query: str,
    base_spec: ReadSpec,
    columns: Sequence[DeclaredColumn],
    parameters: Parameters,
) -> ReadSpec:
    subquery_match = re.fullmatch(_SUBQUERY_PATTERN, query)
    clauses = _split_clauses(subquery_match["query"] if subquery_match else query)
    require(
        re.fullmatch("[0-9]{1,18}", clauses.get("LIMIT", "1")),
        _UNSUPPORTED_QUERY_MESSAGE,
    )
    _validate_from_clause(clauses["FROM"], base_spec)
    _validate_select_list(clauses["SELECT"], base_spec, columns)
    predicates = re.split("(?i) AND ", clauses["WHERE"]) if "WHERE" in clauses else ()
    filters = tuple(
        _parse_filter(predicate, base_spec, parameters) for predicate in predicates
    )
    return replace(
        base_spec,
        filters=filters,
        limit=int(clauses["LIMIT"]) if "LIMIT" in clauses else None,
    )


def parse_read_specs(
    sql: str,
    base_spec: ReadSpec,
    columns: Sequence[DeclaredColumn],
    parameters: Parameters,
) -> list[ReadSpec]:
    """Return a copy of ``base_spec`` (the request's tables) for each SELECT in ``sql``, with its filters and limit."""

    def normalize(text: str) -> str:
        return re.sub(r"\s+", " ", text.replace("`", ""))

    parameters = {
        (name, normalize(declared_type)): value
        for (name, declared_type), value in parameters.items()
    }
    queries = re.split(
        "(?i) UNION ALL ", normalize(sql).strip().removesuffix(";").strip()
    )
    return [_parse_select(query, base_spec, columns, parameters) for query in queries]
