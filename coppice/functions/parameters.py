"""Decode named query parameters: ``{name:Type}`` placeholders whose values are passed as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    expr,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from coppice.functions.columns import finite, translate
from coppice.functions.json_values import Json

PLACEHOLDER_PATTERN = r"\{([A-Za-z_][A-Za-z0-9_]*):([^{}]+)\}"

_INTEGER_TYPE_PATTERN = r"\AU?Int(8|16|32|64)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,38}\z"
_FLOAT_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN_LITERALS = {"1": "1", "true": "1", "0": "0", "false": "0"}


def _normalise_type(declared_type: Column) -> Column:
    """Strip Nullable and LowCardinality wrappers from a type name and resolve aliases."""
    wrappers = regexp_extract(
        declared_type, r"\A(?:(?:Nullable|LowCardinality)\()*+", 0
    )
    depth = regexp_count(wrappers, lit(r"\("))
    inner_type = substring(
        declared_type,
        length(wrappers) + 1,
        length(declared_type) - length(wrappers) - depth,
    )
    base_type = when(declared_type.endswith(repeat(lit(")"), depth)), inner_type)
    base_type = regexp_replace(base_type, r"(?s)\A(Float32|Decimal\(.*\))\z", "Float64")
    return regexp_replace(base_type, r"(?s)\AFixedString\(.*\)\z", "String")


def _is_in_type_range(value: Column, type_name: Column) -> Column:
    ranges = {
        f"Int{bits}": (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
        for bits in (8, 16, 32, 64)
    }
    ranges |= {f"UInt{bits}": (0, 2**bits - 1) for bits in (8, 16, 32, 64)}
    entries = ", ".join(
        f"'{name}', array({low}BD, {high}BD)" for name, (low, high) in ranges.items()
    )
    bounds = try_element_at(expr(f"map({entries})"), type_name)
    return value.between(bounds[0], bounds[1])


def _decode_parameter(parameter: Column, strict: Column) -> Column:
    text = parameter["text"]
    type_name = parameter["kind"]
    int_value = when(
        type_name.rlike(_INTEGER_TYPE_PATTERN) & text.rlike(_INTEGER_PATTERN), text
    )
    int_value = int_value.when(
        ~strict & (type_name == "Bool"), translate(lower(text), _BOOLEAN_LITERALS)
    )
    int_value = int_value.try_cast("decimal(38,0)")
    typed_values = {
        "text_value": when(type_name == "String", text),
        "integer_value": when(
            ~strict | _is_in_type_range(int_value, type_name), int_value
        ),
        "float_value": when(
            (type_name == "Float64") & text.rlike(_FLOAT_PATTERN),
            finite(text.try_cast("double")),
        ),
    }
    has_value = coalesce(
        *(value.cast("string") for value in typed_values.values())
    ).isNotNull()
    return struct(
        parameter["name"].alias("param_name"),
        parameter["declared"].alias("param_type"),
        when(text.isNull(), "MISSING")
        .when(has_value, "OK")
        .otherwise("INVALID")
        .alias("status"),
        *(value.alias(name) for name, value in typed_values.items()),
    )


def decode_parameters(query: Json, strict: Column) -> Column:
    """Return a struct with the status and typed value of each distinct placeholder in a ``{sql, params}`` object.

    Strict mode accepts only String, Float64 and integer types, and validates integer ranges. Non-strict mode also
    accepts wrapped types, Float32, Decimal, FixedString and Bool.
    """

    def bind_placeholder(placeholder: Column) -> Column:
        name, declared_type = (
            regexp_extract(placeholder, PLACEHOLDER_PATTERN, group) for group in (1, 2)
        )
        return struct(
            name.alias("name"),
            declared_type.alias("declared"),
            when(strict, declared_type)
            .otherwise(_normalise_type(declared_type))
            .alias("kind"),
            Json(try_element_at(query["params"].members, name)).string.alias("text"),
        )

    placeholders = array_distinct(
        regexp_extract_all(query["sql"].string, lit(PLACEHOLDER_PATTERN), 0)
    )
    return transform(
        transform(placeholders, bind_placeholder),
        lambda parameter: _decode_parameter(parameter, strict),
    )
