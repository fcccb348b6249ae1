"""Strict, typed accessors for untrusted JSON, built on Spark's variant type.

Spark's casts coerce ``"5"`` and ``true`` to numbers, and its parser ignores trailing content after the first value.
These accessors instead return null for type mismatches, missing fields and malformed documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from coppice.functions.columns import all_of, holds

DOCUMENT_COLUMN = "document"


class Json:
    """Accessor for a JSON path in a variant column. Index it by field name or dotted path."""

    def __init__(self, root: Column | str = DOCUMENT_COLUMN, path: str = "$"):
        self._root = col(root) if isinstance(root, str) else root
        self._path = path

    def __getitem__(self, key: str) -> Json:
        return Json(self._root, f"{self._path}.{key}")

    def _get(self, data_type: str) -> Column:
        return try_variant_get(self._root, self._path, data_type)

    @property
    def field(self) -> str:
        """The dotted field path used in error messages."""
        return self._path.removeprefix("$.")

    @cached_property
    def value(self) -> Column:
        return self._root if self._path == "$" else self._get("variant")

    @cached_property
    def _kind(self) -> Column:
        return schema_of_variant(self.value)

    @cached_property
    def absent(self) -> Column:
        """Whether the field is missing or JSON null."""
        return self.value.isNull() | is_variant_null(self.value)

    @cached_property
    def string(self) -> Column:
        return when(self._kind == "STRING", self._get("string"))

    @cached_property
    def integer(self) -> Column:
        """The value as a bigint, if it is a number that fits in 64 bits and has no fraction or exponent."""
        return when(self._kind == "BIGINT", self._get("bigint"))

    @cached_property
    def number(self) -> Column:
        return when(~self._kind.isin("STRING", "BOOLEAN"), self._get("double"))

    @cached_property
    def boolean(self) -> Column:
        return when(self._kind == "BOOLEAN", self._get("boolean"))

    @cached_property
    def items(self) -> Column:
        """The elements of a JSON array, as variants."""
        return self._get("array<variant>")

    @cached_property
    def members(self) -> Column:
        """The members of a JSON object, as a map of variants."""
        return self._get("map<string,variant>")

    @cached_property
    def member_count(self) -> Column:
        return array_size(map_keys(self.members))

    @cached_property
    def is_object(self) -> Column:
        return self._get("struct<>").isNotNull()

    @cached_property
    def is_text(self) -> Column:
        """Whether the value is a non-blank string."""
        return self.string.rlike(r"(?U)\S")

    def has_texts(self, *keys: str) -> Column:
        return all_of(self[key].is_text for key in keys)

    def is_one_of(self, allowed_values: Iterable[str]) -> Column:
        return self.string.isin(*allowed_values)

    def each(self, func: Callable[[Json], Column]) -> Column:
        """Apply ``func`` to each element of a JSON array."""
        return transform(self.items, lambda item: func(Json(item)))

    def is_list_of(self, predicate: Callable[[Json], Column]) -> Column:
        """Check that the value is a non-empty array whose elements all satisfy ``predicate``."""
        return (array_size(self.items) > 0) & forall(
            self.items, lambda item: holds(predicate(Json(item)))
        )

    def all_members(self, predicate: Callable[[Column, Json], Column]) -> Column:
        """Check that the value is an object whose members all satisfy ``predicate(key, value)``."""
        return forall(
            map_entries(self.members),
            lambda entry: holds(predicate(entry["key"], Json(entry["value"]))),
        )


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer can't inline it into every filter that uses it."""
    return explode(array(value))


def _wrap_with_checksum(raw_json: Column) -> Column:
    """Build ``[raw_json, {"seal": checksum}]``. The checksum parses at index 1 only if the input is exactly one value."""
    return concat(
        lit("["),
        raw_json,
        lit(',{"seal":'),
        xxhash64(raw_json).cast("string"),
        lit("}]"),
    )


def with_parsed_json(
    df: DataFrame, json_column: str, output_column: str = DOCUMENT_COLUMN
) -> DataFrame:
    """Parse ``json_column`` into the variant ``output_column``, which is null unless the input is exactly one JSON value."""
    raw_json = col(json_column)
    parsed_df = df.withColumn(
        output_column,
        optimization_barrier(try_parse_json(_wrap_with_checksum(raw_json))),
    )
    is_valid = try_variant_get(output_column, "$[1].seal", "bigint") == xxhash64(
        raw_json
    )
    return parsed_df.withColumn(
        output_column,
        optimization_barrier(
            when(is_valid, try_variant_get(output_column, "$[0]", "variant"))
        ),
    )


def json_object_entries(raw_json: Column) -> Column:
    """Return a JSON object's (key, value) entries in source order, keeping duplicate keys, or null for other input."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = from_json(
        _wrap_with_checksum(raw_json), "array<map<string,variant>>", strict_options
    )
    is_valid = Json(get(objects, 1)["seal"]).integer == xxhash64(raw_json)
    return when(is_valid, map_entries(get(objects, 0)))
