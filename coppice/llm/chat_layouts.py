"""Normalise chat records in various JSON layouts to canonical turns, using only Spark SQL functions and no shuffle.

A record's schema fingerprint is a hash of its nested field paths, excluding paths that no layout declares. Each
layout matches the fingerprints of its required paths combined with any subset of its optional paths, and declares
which fields contain the turns.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from coppice.functions.columns import named, string_array_literal, translate
from coppice.llm.columns import bind_once

_FINGERPRINT_DIGITS = 16


def _get_field(value: Column, path: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _extract_text(value: Column, path: str) -> Column:
    """Extract text stored either as a plain string or as an array of parts with a ``text`` field."""
    parts = transform(
        _get_field(value, path, "array<variant>"),
        lambda part: _get_field(part, "text", "string"),
    )
    return coalesce(array_join(parts, ""), _get_field(value, path, "string"))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class Turn:
    """A single turn read from ``path``. Non-empty text at ``addition`` is appended after a blank line.

    Optional turns are dropped when their text is missing, null or empty.
    """

    role: str
    path: str
    addition: str | None = None
    is_optional: bool = False

    @property
    def required_paths(self) -> tuple[str, ...]:
        return () if self.is_optional else (self.path,)

    @property
    def paths(self) -> tuple[str, ...]:
        return (self.path, self.addition) if self.addition else (self.path,)

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            array_remove(
                array(*(_extract_text(record, path) for path in self.paths)), ""
            ),
        )
        turns = array(_build_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.is_optional
            else turns
        )


@dataclass(frozen=True)
class TurnList:
    """Turns read from the array at ``path``, one per object. Roles not mapped in ``roles`` are left unchanged."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role_field}", f"{self.path}[].{self.text_field}"

    required_paths = paths

    def turns(self, record: Column) -> Column:
        def parse_turn(item: Column) -> Column:
            role = _get_field(item, self.role_field, "string")
            return _build_turn(
                coalesce(translate(role, self.roles), role),
                _extract_text(item, self.text_field),
            )

        return transform(_get_field(record, self.path, "array<variant>"), parse_turn)


@dataclass(frozen=True)
class Layout:
    """A chat record layout. ``parts`` defines its turns in order; ``ignored`` lists allowed paths from other layouts."""

    name: str
    parts: tuple[Turn | TurnList, ...]
    ignored: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return set(chain(self.ignored, *(part.paths for part in self.parts)))

    def fingerprints(self) -> Iterator[str]:
        required = set(chain(*(part.required_paths for part in self.parts)))
        optional = self.paths - required
        for subset_size in range(len(optional) + 1):
            for subset in combinations(optional, subset_size):
                joined_paths = "\n".join(sorted(required.union(subset)))
                yield hashlib.sha256(joined_paths.encode()).hexdigest()[
                    :_FINGERPRINT_DIGITS
                ]


_SYSTEM_TURN = Turn("system", "system", is_optional=True)

# Field names commonly used in public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnList("messages", "role", "content")),
        ignored=("prompt",),
    ),
    Layout(
        "from_value",
        (
            _SYSTEM_TURN,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "content_parts",
        (TurnList("contents", "role", "parts", {"model": "assistant"}),),
    ),
    Layout("dialogue", (TurnList("dialogue.turns", "speaker", "utterance.text"),)),
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ),
    ),
    Layout(
        "instruction_context",
        (Turn("user", "instruction", "context"), Turn("assistant", "response")),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM_TURN,
            Turn("user", "question", "context"),
            Turn("assistant", "answer"),
        ),
    ),
)


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's distinct field paths up to ``max_depth`` levels deep; ``[]`` denotes an array level."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        entries = map_entries(parent["value"].try_cast("map<string, variant>"))
        items = parent["value"].try_cast("array<variant>")
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(
                items,
                lambda item: make_node(concat_ws("", parent["path"], lit("[]")), item),
            ),
            array(),
        )

    def collect_paths(parents: Column, remaining_depth: int) -> Column:
        children = flatten(transform(parents, get_children))
        if remaining_depth == 1:
            return children["path"]
        return bind_once(
            children,
            lambda nodes: concat(
                nodes["path"], collect_paths(nodes, remaining_depth - 1)
            ),
        )

    return array_distinct(
        collect_paths(array(make_node(lit(None).cast("string"), record)), max_depth)
    )


def _layout_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, str]:
    layout_names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {layout_names[fingerprint]} and {layout.name} can't be told apart"
                )
    return layout_names


def to_turns(
    df: DataFrame, record_column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (``role`` and ``text`` structs) to every row, including duplicates.

    ``record_column`` may be a JSON string, variant, map or struct; null struct fields count as missing. Null roles and
    text become empty strings. Text is never truncated, up to the size limit of Spark's JSON parser. Records matching
    no layout get a null layout and null turns; null or malformed records also get a null fingerprint.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    layout_names = _layout_by_fingerprint(layouts)

    def apply_layout(record: Column, fingerprint: Column) -> Column:
        def extract_turns(name: Column) -> Column:
            turns_per_layout = (
                concat(*(part.turns(record) for part in layout.parts))
                for layout in layouts
            )
            return coalesce(
                *(
                    when(name == layout.name, turns)
                    for layout, turns in zip(layouts, turns_per_layout)
                )
            )

        name = translate(fingerprint, layout_names)
        return struct(
            fingerprint.alias("fingerprint"),
            name.alias("layout"),
            bind_once(name, extract_turns).alias("turns"),
        )

    def convert_record(record: Column) -> Column:
        paths = array_sort(
            array_intersect(
                field_paths(record, max_depth), string_array_literal(known_paths)
            )
        )
        digest = substring(sha2(array_join(paths, "\n"), 256), 1, _FINGERPRINT_DIGITS)
        return bind_once(
            when(record.isNotNull(), digest),
            lambda fingerprint: apply_layout(record, fingerprint),
        )

    is_string = isinstance(
        df.select(named(record_column)).schema[0].dataType, StringType
    )
    parsed_record = try_parse_json(
        named(record_column) if is_string else to_json(named(record_column))
    )
    converted_df = df.withColumn(
        "fingerprint", bind_once(parsed_record, convert_record)
    )
    return converted_df.withColumns(
        {name: col("fingerprint")[name] for name in ("fingerprint", "layout", "turns")}
    )
