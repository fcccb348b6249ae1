"""Tests for strict JSON parsing, typed query parameters and JSON serialisation of source values."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from coppice.errors import JobError
from coppice.functions.echo import echo_json
from coppice.functions.json_values import Json, with_parsed_json
from coppice.protocol.triage import bind_parameters
from coppice.queries.preparation import echo_values_json
from tests.helpers import read_rows, records


def evaluate_on_json_texts(spark, texts, column):
    df = spark.createDataFrame(list(enumerate(texts)), "position int, text string")
    return [
        value
        for _, value in sorted(
            with_parsed_json(df, "text").select("position", column).collect()
        )
    ]


def test_fields_are_null_unless_input_is_single_valid_json_object(spark):
    # Synthetic invalid payloads.
    invalid = [
        None,
        "",
        "{",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ['{"a":1,}', '{"a":01}', '[{"a":1}]', '"a"', '{"a":1},{"seal":0}]']
    assert evaluate_on_json_texts(
        spark, [*invalid, ' {"a" : 1}\n'], Json()["a"].integer
    ) == [None] * len(invalid) + [1]


def test_type_mismatches_return_null(spark):
    values = [
        "7",
        "7.0",
        "7e0",
        '"7"',
        "true",
        "null",
        "[7]",
        "{}",
        "9223372036854775808",
    ]
    texts = [f'{{"a":{value}}}' for value in values]
    assert evaluate_on_json_texts(spark, texts, Json()["a"].integer) == [7, *[None] * 8]
    assert evaluate_on_json_texts(spark, texts, Json()["a"].number) == [
        7,
        7,
        7,
        *[None] * 5,
        2.0**63,
    ]
    assert evaluate_on_json_texts(spark, texts, Json()["a"].string) == [
        None,
        None,
        None,
        "7",
        *[None] * 5,
    ]
    assert evaluate_on_json_texts(spark, texts, Json()["a"].is_object) == [
        False
    ] * 7 + [True, False]
    assert (
        evaluate_on_json_texts(spark, texts, Json()["a"].absent)
        == [False] * 5 + [True] + [False] * 3
    )


@pytest.mark.parametrize(
    ("declared", "text", "strict_value", "loose_value"),
    [
        ("String", " a ", " a ", " a "),
        ("Int8", "-128", -128, -128),
        ("Int8", "+128", None, 128),
        ("UInt64", "18446744073709551615", 2**64 - 1, 2**64 - 1),
        ("UInt8", "-1", None, -1),
        ("Int32", "1\n", None, None),
        ("Int32", "١", None, None),
        ("Float64", "-.5e1", -5.0, -5.0),
        ("Float64", "1e999", None, None),
        ("Float64", "1d", None, None),
        ("LowCardinality(Nullable(Decimal(18, 4)))", "2.5", None, 2.5),
        ("Nullable(String", "a", None, None),
        ("FixedString(4)", "día", None, "día"),
        ("Bool", "TRUE", None, 1),
        ("Date", "2025-01-01", None, None),
    ],
)
def test_parameters_decode_in_strict_and_lenient_modes(
    spark, declared, text, strict_value, loose_value
):
    for strict, expected in ((True, strict_value), (False, loose_value)):
        args = (spark, f"x = {{p:{declared}}}", {"p": text}, strict)
        if expected is None:
            with pytest.raises(JobError):
                bind_parameters(*args)
        else:
            assert bind_parameters(*args) == {("p", declared): expected}


@pytest.mark.parametrize("texts", [{}, {"p": "1", "unused": "2"}])
def test_rejects_missing_and_unused_parameters(spark, texts):
    with pytest.raises(JobError, match="missing, unused"):
        bind_parameters(spark, "x = {p:Int8}", texts)


def test_echo_emits_strict_json_at_any_depth(spark):
    schema = 'money decimal(38,10), day date, at timestamp_ntz, `it\'s "a.b"` double, nested map<string,array<float>>'
    values = (
        Decimal("0.0000000001"),
        date(2025, 1, 2),
        datetime(2025, 1, 2, 3, 4, 5),
        math.inf,
        {"a": [0.5, math.nan]},
    )
    df = spark.createDataFrame([values, (None,) * 5], schema)
    populated_entries, null_entries = (
        json.loads(text) for (text,) in df.select(echo_json(df.schema)).collect()
    )
    assert [entry["feature_name"] for entry in populated_entries] == df.columns
    assert [entry["value"] for entry in populated_entries] == [
        "0.0000000001",
        "2025-01-02",
        "2025-01-02T03:04:05",
        None,
        {"a": [0.5, None]},
    ]
    assert [entry["value"] for entry in null_entries] == [None] * 5


def test_rejects_column_names_that_trigger_variable_substitution(spark):
    with pytest.raises(JobError):
        echo_json(spark.range(1).toDF("${env:HOME}").schema)


def test_echo_preserves_source_values(spark, data_dir):
    columns = ["balance", "joined_on", "observed_at", "f12", "tariff"]
    source_rows = read_rows(data_dir, "feature_rows", ["row_id", *columns])
    source_by_id = {row["row_id"]: row for row in source_rows}
    result_rows = records(echo_values_json(spark, data_dir))
    assert len(result_rows) == len(source_rows)
    for row in result_rows:
        balance, joined_on, observed_at, f12, tariff = (
            source_by_id[row["row_id"]][column] for column in columns
        )
        expected_texts = [
            None if balance is None else f"{balance:f}",
            joined_on and joined_on.isoformat(),
            observed_at and observed_at.isoformat(),
        ]
        expected_values = [
            *expected_texts,
            f12 if f12 is not None and math.isfinite(f12) else None,
        ]
        assert [
            row["balance_text"],
            row["joined_text"],
            row["observed_text"],
            row["f12_value"],
        ] == expected_values
        assert json.loads(row["echo_json"]) == [
            {"feature_name": name, "value": value}
            for name, value in zip(columns, [*expected_values, tariff])
        ]
