"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is ``<start>role\\ntext<end>\\n``. Special tokens inside roles and texts are escaped, so no text can inject a
turn, and unescaping restores every text exactly. Only built-in DataFrame functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.frames import let

# Unicode "Symbol for Escape". It is rare enough that ordinary text, code and formulas pass through unchanged.
ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers of a turn, plus other special tokens that must be escaped inside one."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(rf"[^\d;\n{ESCAPE}][^\n{ESCAPE}]*", token)
            for token in self._escaped[1:-1]
        ):
            raise ValueError(
                "A control string is one line without the escape symbol, and starts with no digit or ';'."
            )
        for left, right in product((self.start, self.end), repeat=2):
            if self.start == self.end or any(
                left.endswith(right[:length]) for length in range(1, len(right))
            ):
                raise ValueError(
                    "The markers must differ, and neither may end as one of them begins."
                )

    @property
    def _escaped(self) -> tuple[str, ...]:
        """The tokens to escape. Token ``i`` is encoded as ``<ESCAPE>i;``. The newline is escaped only in roles."""
        return ESCAPE, self.start, self.end, *self.reserved, "\n"

    def escape(self, text: Column, *, one_line: bool = False) -> Column:
        """Escape the special tokens in ``text``, and also its newlines if ``one_line`` is set."""
        for code, token in enumerate(self._escaped[: None if one_line else -1]):
            text = F.replace(text, F.lit(token), F.lit(f"{ESCAPE}{code};"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text encoded by :meth:`escape`."""
        for code, token in reversed(list(enumerate(self._escaped))):
            text = F.replace(text, F.lit(f"{ESCAPE}{code};"), F.lit(token))
        return text


def render_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render each canonical turn separately, without a shuffle, for conversations too long to fit in a single value.

    Returns ``conv_id``, ``turn``, the three parts ``opening``, ``body`` and ``closing``, and ``in_loss``, which
    flags whether the body counts toward the training loss. A row with a null role is a placeholder and has null parts.
    """
    role = template.escape(F.col("role"), one_line=True)
    return turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("opening"),
        F.when(
            F.isnotnull("role"), template.escape(F.coalesce("text", F.lit("")))
        ).alias("body"),
        F.when(F.isnotnull("role"), F.lit(f"{template.end}\n")).alias("closing"),
        F.col("role").isin(list(loss_roles)).alias("in_loss"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one row per ``conv_id``, with its ``formatted`` text and the ``loss_spans`` of ``loss_roles`` texts.

    A span has a zero-based ``start`` and a ``length`` in code points, and ``byte_start`` and ``byte_length`` in UTF-8.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows produce duplicate turns.
    A null text is treated as empty, and rows with a null ``conv_id`` form one conversation. A conversation without
    turns has an empty text, and empty input returns no rows. Other columns are ignored. Each conversation is collected
    into a single value, so it must fit in one task's memory; :func:`render_turns` has no such limit.
    """
    order = F.asc_nulls_last("turn"), "opening", "body"
    window = (
        Window.partitionBy("conv_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        tail_len = length_fn("body") + length_fn("closing")
        span_fields.append(
            (F.sum(length_fn("opening") + tail_len).over(window) - tail_len).alias(
                f"{prefix}start"
            )
        )
        span_fields.append(length_fn("body").cast("long").alias(f"{prefix}length"))
    with_spans = render_turns(turns, template, loss_roles).withColumn(
        "span", F.struct(*span_fields)
    )

    segments = F.collect_list(
        F.struct("span.start", F.concat("opening", "body", "closing").alias("piece"))
    )
    return with_spans.groupBy("conv_id").agg(
        F.array_join(F.sort_array(segments)["piece"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("in_loss"), F.col("span")))).alias(
            "loss_spans"
        ),
    )


def parse_turns(
    formatted: Column | str = "formatted", template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substring_index(segment, template.end, 1)
        text = F.substr(text, F.length(role) + 2)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.start)), ""), parse_turn
    )


def extract_loss_texts(
    formatted: Column | str = "formatted",
    spans: Column | str = "loss_spans",
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Extract the original text covered by each span of the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                text_bytes,
                (span["byte_start"] + 1).cast("int"),
                span["byte_length"].cast("int"),
            )
            return template.unescape(span_bytes.cast("string"))

        return F.transform(spans, extract_span)

    return let(F.concat(formatted).cast("binary"), extract_spans)
