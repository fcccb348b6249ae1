"""Render canonical turns as training text with a loss mask, and read them back, with SQL functions alone."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from coppice.functions.columns import named
from coppice.llm.chat_layouts import LAYOUTS, Layout, to_turns
from coppice.llm.columns import bind_once, array_prefix_sums


@dataclass(frozen=True)
class ChatTemplate:
    """Each turn is ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    These markers and the ``reserved`` strings are control strings, which a role or text must not be able to forge. One
    found there gets a backslash after its first character, and one that already has backslashes there gets one more.
    That can be undone exactly, and leaves all other text as it is.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<unk>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        openers = {text[:1] for text in controls}
        rests = "".join(text[1:] for text in controls)
        if (
            min(map(len, controls)) < 2
            or openers.intersection(rests)
            or "\\" in "".join(controls)
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and a first one that is inside none"
            )
        if sum(
            first.startswith(second) for first in controls for second in controls
        ) > len(controls):
            raise ValueError("no control string may begin with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _opener_before(self, backslashes: str) -> str:
        """A pattern that captures the first character of a control string with such backslashes after it."""
        choices = (
            f"{re.escape(text[0])}(?={backslashes}{re.escape(text[1:])})"
            for text in self.control_strings
        )
        openers = re.escape("".join(sorted({text[0] for text in self.control_strings})))
        return f"(?=[{openers}])({'|'.join(choices)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener_before(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener_before(r"\\++") + r"\\", "$1")

    def render(self, turns: Column) -> Column:
        """The ``formatted`` text with its ``loss_spans``, each a ``start`` from 0 and a ``length`` in UTF-8 bytes."""

        def escaped(turn: Column) -> Column:
            head = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.text_start)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                head.alias("head"),
                self.escape(turn["text"]).alias("text"),
                is_trained.alias("is_trained"),
            )

        def whole(turn: Column) -> Column:
            return concat(turn["head"], turn["text"], lit(self.turn_end))

        def loss_span(turn: Column, end: Column) -> Column:
            length = octet_length(turn["text"])
            start = end - len(self.turn_end.encode()) - length
            return when(
                turn["is_trained"], struct(start.alias("start"), length.alias("length"))
            )

        def rendered(parts: Column) -> Column:
            texts = transform(parts, whole)
            spans = array_compact(
                zip_with(
                    parts, array_prefix_sums(transform(texts, octet_length)), loss_span
                )
            )
            return struct(
                array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
            )

        return bind_once(transform(turns, escaped), rendered)

    def parse(self, formatted: Column) -> Column:
        """The turns that ``formatted`` was rendered from."""

        def turn(halves: Column) -> Column:
            role = substr(halves[0], lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(halves[1]).alias("text"),
            )

        blocks = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(
            transform(
                blocks, lambda block: split(block, re.escape(self.text_start), 2)
            ),
            turn,
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text under each span of the loss mask."""

        def cut(data: Column) -> Column:
            spans = transform(
                loss_spans,
                lambda span: substring(data, span["start"] + 1, span["length"]),
            )
            return transform(spans, lambda span: self.unescape(span.cast("string")))

        return bind_once(formatted.cast("binary"), cut)


def collect_turns(
    rows: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """From one row per turn to one per conversation: ``conv_id`` and its ``messages``, of ``role`` and ``content``.

    Every row is a turn, repeated ones too, and null roles and texts are empty. A null position comes last, and ties are
    ordered by role and text. A conversation is one value and must fit into memory like any text; rows without an id
    belong to none and are left out.
    """
    position = named(order_column)
    role, text = (
        coalesce(named(column), lit("")) for column in (role_column, text_column)
    )
    message = struct(role.alias("role"), text.alias("content")).alias("message")
    ordered = sort_array(collect_list(struct(position.isNull(), position, message)))
    with_id = rows.filter(named(id_column).isNotNull())
    return with_id.groupBy(named(id_column).alias("conv_id")).agg(
        ordered["message"].alias("messages")
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    record_column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the columns of ``to_turns``, then ``formatted`` and ``loss_spans``, to every row, repeated ones too.

    The spans cover the texts of the trained roles, without markers. Both columns are null where there are no turns,
    and an empty table gives an empty result.
    """
    packed = to_turns(records, record_column, layouts).withColumn(
        "formatted", template.render(col("turns"))
    )
    return packed.withColumns(
        {name: col("formatted")[name] for name in ("formatted", "loss_spans")}
    )
