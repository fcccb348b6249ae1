"""Tests for chat parsing and formatting. All chat turns are synthetic."""

import json
import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit, parse_json, struct

from coppice.llm.chat import ChatTemplate, format_chats, collect_turns
from coppice.llm.chat_layouts import LAYOUTS, Layout, Turn, field_paths, to_turns
from coppice.llm.columns import array_prefix_sums
from tests.helpers import physical_plan
from tests.llm.helpers import (
    assert_no_python_udfs,
    generate_text,
    table,
    with_conflicting_columns,
)

RECORDS_SCHEMA = "id long, record string"
SINGLE_TURN_CHAT = [("user", "Hi"), ("assistant", "Yo")]


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def create_records_df(spark, records):
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    return table(spark, list(enumerate(texts)), RECORDS_SCHEMA)


def test_all_layouts_parse_to_canonical_turns(spark):
    utterances = [
        {"speaker": role, "utterance": {"text": text, "seconds": 1}}
        for role, text in SINGLE_TURN_CHAT
    ]
    parts = [
        {"role": "user", "parts": [{"text": "H"}, {"text": "i"}]},
        {"role": "model", "parts": [{"text": "Yo"}]},
    ]
    cases = [
        (
            messages(SINGLE_TURN_CHAT) | {"prompt": "Hi", "meta": {"output": 1}},
            "messages",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([("user", [{"type": "text", "text": "Hi"}]), SINGLE_TURN_CHAT[1]]),
            "messages",
            SINGLE_TURN_CHAT,
        ),
        (messages([(None, None), ("tool", 7)]), "messages", [("", ""), ("tool", "7")]),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"value": "Yo", "from": "gpt"},
                ]
            },
            "from_value",
            SINGLE_TURN_CHAT,
        ),
        ({"contents": parts}, "content_parts", SINGLE_TURN_CHAT),
        ({"dialogue": {"turns": utterances}}, "dialogue", SINGLE_TURN_CHAT),
        (
            {"completion": "Yo", "prompt": "Hi", "system": "Be"},
            "prompt_completion",
            [("system", "Be"), *SINGLE_TURN_CHAT],
        ),
        (
            {"prompt": "[1]", "response": None, "system": ""},
            "prompt_response",
            [("user", "[1]"), ("assistant", "")],
        ),
        (
            {"instruction": "H", "input": "i", "output": "Yo"},
            "instruction",
            [("user", "H\n\ni"), SINGLE_TURN_CHAT[1]],
        ),
        (
            {"instruction": "Hi", "context": "", "response": "Yo"},
            "instruction_context",
            SINGLE_TURN_CHAT,
        ),
        ({"question": "Hi", "answer": "Yo"}, "question_answer", SINGLE_TURN_CHAT),
        *(
            (record, None, None)
            for record in (
                {"prompt": "Hi"},
                {"messages": []},
                "[1]",
                '{"prompt": ',
                "",
                None,
            )
        ),
    ]
    actual = (
        to_turns(create_records_df(spark, [case[0] for case in cases]))
        .orderBy("id")
        .collect()
    )
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == [case[1:] for case in cases]
    assert {row.layout for row in actual} == {
        None,
        *(layout.name for layout in LAYOUTS),
    }
    assert (
        actual[1].fingerprint == actual[2].fingerprint != actual[3].fingerprint
        and actual[-1].fingerprint is None
    )


def test_field_paths_traverse_nested_objects_and_arrays(spark):
    record = parse_json(lit('{"a": {"b": [{"c": 1}, {"d": null}, 2]}, "e": "{}"}'))
    paths = spark.range(1).select(field_paths(record, 4)).first()[0]
    assert sorted(paths) == ["a", "a.b", "a.b[]", "a.b[].c", "a.b[].d", "e"]


def test_accepts_custom_layouts_and_rejects_ambiguous_layouts(spark):
    ticket = Layout(
        "ticket", (Turn("user", "ticket.body"), Turn("assistant", "ticket.reply.body"))
    )
    records = create_records_df(
        spark, [{"ticket": {"body": "Hi", "reply": {"body": "Yo"}}}]
    )
    assert (
        list(map(tuple, to_turns(records, layouts=[*LAYOUTS, ticket]).first().turns))
        == SINGLE_TURN_CHAT
    )
    with pytest.raises(ValueError):
        to_turns(records, layouts=[ticket, Layout("again", ticket.parts)])


def test_renders_expected_text_and_loss_spans(spark):
    row = format_chats(
        create_records_df(
            spark, [messages([("user", "é \\n"), ("assistant", "a</s>[\\INST]")])]
        )
    ).first()
    assert (
        row.formatted
        == "<s>user<|text|>é \\n</s><s>assistant<|text|>a<\\/s>[\\\\INST]</s>"
    )
    assert list(map(tuple, row.loss_spans)) == [(44, 14)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "$end", ("</s>",))]
)
def test_escaping_prevents_marker_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    markers = template.control_strings
    fragments = [
        *markers,
        *(text[:1] for text in markers),
        *(text[1:] for text in markers),
        "\\",
        "\n",
        "😀",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + n % 6)
        ]
        for n in range(300)
    ]
    chats += [
        [("assistant", generate_text(300_000, 1) + "<" + "\\" * 50_000)],
        1500 * SINGLE_TURN_CHAT,
    ]
    formatted = format_chats(
        create_records_df(spark, map(messages, chats)), template
    ).orderBy("id")
    text = col("formatted")
    spans = col("loss_spans")
    actual = formatted.select(
        text, template.parse(text), template.trained_texts(text, spans)
    ).collect()
    for chat, (rendered, turns, targets) in zip(chats, actual, strict=True):
        assert list(map(tuple, turns)) == chat and targets == [
            content for role, content in chat if role == "assistant"
        ]
        assert [rendered.count(marker) for marker in markers] == 3 * [len(chat)] + len(
            template.reserved
        ) * [0]


def test_prefix_sums_at_power_of_two_boundaries(spark):
    sizes = {
        0,
        *((1 << power) + offset for power in range(13) for offset in (-1, 0, 1)),
    }
    arrays = [random.Random(size).choices(range(100), k=size) for size in sizes]
    df = table(
        spark, list(enumerate([*arrays, None])), "id long, values array<int>"
    ).orderBy("id")
    actual = [
        totals for (totals,) in df.select(array_prefix_sums(col("values"))).collect()
    ]
    assert actual == [*(list(accumulate(values)) for values in arrays), None]


def test_loss_mask_handles_long_conversations(spark):
    turn = "named_struct('role', IF(n % 2 = 0, 'assistant', 'user'), 'text', string(n))"
    turns = expr(f"transform(sequence(id, 199999), n -> {turn})")
    formatted, spans = spark.range(1).select(ChatTemplate().render(turns)).first()[0]
    assert [int(formatted[start : start + length]) for start, length in spans] == list(
        range(0, 200_000, 2)
    )


def test_rejects_templates_vulnerable_to_marker_injection():
    for markers in (
        ("<<s>", "<t>", "<e>"),
        ("#", "<t>", "<e>"),
        ("<s>", "<s>x", "<e>"),
    ):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, 0, None, None), (2, 0, None, None), (None, 0, "user", "nobody's")]
    turns = with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string"),
        "messages",
    )
    records = collect_turns(turns).select("conv_id", struct("messages").alias("record"))
    actual = (
        format_chats(with_conflicting_columns(records, "turns", "layout", "formatted"))
        .orderBy("conv_id")
        .collect()
    )
    assert [list(map(tuple, row.turns)) for row in actual] == [
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        [("", "")],
    ]


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert format_chats(create_records_df(spark, [])).collect() == []
    formatted = format_chats(create_records_df(spark, [messages(SINGLE_TURN_CHAT)]))
    assert_no_python_udfs(spark, formatted.collect)
    assert "Exchange" not in physical_plan(formatted)
