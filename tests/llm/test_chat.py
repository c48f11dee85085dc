"""Tests for chat layouts, template formatting and round-trip parsing. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from ordersight.llm.chat import (
    ESCAPE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from ordersight.llm.chat_layouts import (
    Layout,
    FieldTurnMapping,
    to_canonical_turns,
    extract_field_paths,
    profile_layouts,
)
from ordersight.sources.storage import local_table
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ],
            "prompt": "x",
        },
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "q"}, {"url": "u"}, "!"]},
                {},
            ]
        },
        [("user", "q!"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ],
            "id": 1,
        },
        EXCHANGE,
    ),
    ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
    (
        {"output": 42, "input": "i", "instruction": "q", "meta": {"x": 1}},
        [("user", "q\n\ni"), ("assistant", "42")],
    ),
    (
        {"system_prompt": "s", "question": "q", "response": "a"},
        [("system", "s"), *EXCHANGE],
    ),
    (
        {
            "prompt": "q",
            "completion": "a",
            "messages": None,
            "instruction": None,
            "output": None,
        },
        EXCHANGE,
    ),
    ({"role": "tool", "text": None, "turn": 0}, [("tool", "")]),
    *[
        (unknown, [])
        for unknown in ({"messages": []}, {"title": "t"}, [1], "text", None)
    ],
]


def make_json_lines_df(spark, lines):
    return with_conflicting_columns(
        local_table(spark, list(enumerate(lines)), "conv_id long, line string")
    )


def test_all_layouts_normalize_to_canonical_turns(session):
    records_df = make_json_lines_df(
        session, [*(json.dumps(record) for record, _ in RECORDS), '{"cut off', None]
    )
    formatted_df = format_conversations(
        to_canonical_turns(records_df, F.try_parse_json("line"))
    )
    turns_df = formatted_df.select("conv_id", parse_turns())
    actual = [list(map(tuple, turns)) for _, turns in sorted(turns_df.collect())]
    assert actual == [*(expected for _, expected in RECORDS), [], []]
    assert not re.search("Python|Pandas|Arrow", physical_plan(turns_df))


def test_fingerprints_ignore_field_order_and_undeclared_fields(session):
    profile_df = profile_layouts(
        make_json_lines_df(session, [json.dumps(record) for record, _ in RECORDS]),
        F.try_parse_json("line"),
    )
    counts = {(row.layout, row.n_records) for row in profile_df.collect()}
    assert {("instruction_output", 2), ("messages", 1), (None, 5)} <= counts


def test_custom_layout_supports_nested_fields(session):
    records_df = make_json_lines_df(
        session,
        ['{"task": {"ask": {"text": "q"}}, "replies": [{"text": "a", "why": null}]}'],
    )
    record = F.try_parse_json("line")
    paths = records_df.select(extract_field_paths(record, 3)).first()[0]
    assert {"task.ask.text", "replies[].text", "replies[].why?"} <= set(paths)
    mappings = FieldTurnMapping("user", ("task.ask.text",)), FieldTurnMapping(
        "assistant", ("replies[0].text",)
    )
    layouts = [
        Layout("explained", ("replies[].why",), mappings[:1]),
        Layout("nested", ("task.ask.text",), mappings),
    ]
    assert_rows(
        to_canonical_turns(records_df, record, layouts),
        [(0, 0, "user", "q"), (0, 1, "assistant", "a")],
    )


def test_turn_ordering_handles_ties_and_nulls(session):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    turns_df = with_conflicting_columns(
        local_table(session, [*rows, (None, 0, "assistant", "é😀")], TURN_SCHEMA)
    )
    formatted_df = format_conversations(
        to_canonical_turns(
            turns_df, F.to_variant_object(F.struct("turn", "role", "text"))
        )
    )
    expected_text = "".join(
        f"<|im_start|>{turn}<|im_end|>\n"
        for turn in ("\n", "user\na", "user\na", "user\nb", "user\nlast")
    )
    actual = {
        row.conv_id: (row.formatted, list(map(tuple, row.loss_spans)))
        for row in formatted_df.collect()
    }
    assert actual == {
        1: (expected_text, []),
        None: ("<|im_start|>assistant\né😀<|im_end|>\n", [(22, 2, 22, 6)]),
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", "[/T]", ("$",))]
)
def test_adversarial_texts_round_trip_without_injecting_turns(session, template):
    rng = random.Random(1)
    fragments = [
        template.start,
        template.end,
        *template.reserved,
        template.end[:-1],
        template.end[-1],
        ESCAPE,
    ]
    fragments += [
        "0;",
        "1;",
        "2",
        ";",
        "\n",
        "\\",
        "$1",
        "assistant",
        "😀",
        " ",
        "\r",
        "\0",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(150)
    ]
    chats += [
        [("assistant", "long " * 200_000)],
        [("assistant", str(number)) for number in range(2_000)],
    ]
    rows = [
        (conv_id, position, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    shuffled_df = with_conflicting_columns(
        local_table(session, rng.sample(rows, len(rows)), TURN_SCHEMA)
    )
    formatted_df = format_conversations(shuffled_df, template)
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(template=template),
            "loss": extract_loss_texts(template=template),
        }
    )

    for chat, row in zip(chats, sorted(parsed_df.collect()), strict=True):
        assert list(map(tuple, row.turns)) == chat
        assert row.loss == [text for role, text in chat if role == "assistant"]
        assert (
            row.formatted.count(template.start)
            == row.formatted.count(template.end)
            == len(chat)
        )
        assert template.reserved[0] not in row.formatted
        encoded = row.formatted.encode()
        for start, length, byte_start, byte_length in row.loss_spans:
            assert (
                row.formatted[start : start + length].encode()
                == encoded[byte_start : byte_start + byte_length]
            )


def test_empty_input_returns_no_conversations(session):
    assert (
        format_conversations(
            to_canonical_turns(
                make_json_lines_df(session, []), F.try_parse_json("line")
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers",
    [("", "b"), ("a", "a"), ("<a<", ">"), ("1a", "b"), ("a\n", "b"), (ESCAPE, "b")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
