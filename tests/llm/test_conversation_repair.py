"""Tests for conversation repair. All chat turns and their defects are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordersight.llm import conversation_repair
from ordersight.llm.conversation_repair import (
    repair_conversations,
    compute_transcript_digests,
)
from ordersight.llm.repair_automaton import EditCosts, SuffixAutomaton
from ordersight.sources.storage import local_table
from tests.comparison import assert_rows, assert_scalable
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.repair_by_search import (
    find_min_cost_repair,
    transcript_digest,
    build_repair_report,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def test_automaton_matches_reference_on_all_short_signatures_and_reuses_nodes():
    signatures = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoSUAOx", repeat=length)
    ]
    automaton = SuffixAutomaton(EditCosts())
    for reversed_signature in sorted(signatures):
        texts = [
            "" if symbol == "x" else f"{n}{'.' * symbol.islower()}"
            for n, symbol in enumerate(reversed_signature)
        ]
        assert (
            automaton.solve(reversed_signature)
            == find_min_cost_repair(list(zip(reversed_signature.lower(), texts))[::-1])[
                :2
            ]
        ), reversed_signature
    assert automaton.n_nodes == len(signatures) - 1


@pytest.mark.parametrize(
    "signature, costs, solution",
    [
        ("suaua", EditCosts(), (0, "KKKKK")),
        ("uu", EditCosts(), (2, "KR")),
        ("a", EditCosts(), (2, "IK")),
        ("A", EditCosts(), (3, "D")),
        ("s", EditCosts(), (3, "D")),
        ("s", EditCosts(delete=5), (4, "IR")),
        ("s", EditCosts(delete=5, rerole=3), (4, "KII")),
        ("uxu", EditCosts(rerole=9), (7, "KDIKI")),
    ],
)
def test_solve_returns_expected_cost_and_edit_script(signature, costs, solution):
    assert SuffixAutomaton(costs).solve(signature[::-1]) == solution


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_chunked_repair_of_malformed_conversations_matches_reference(
    finely_sliced, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "_PIECE_ROWS", 3)
    rng = random.Random(3)
    roles = [*["user", "assistant"] * 5, "system", "tool", "User", "agent", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Hi.",
        "Hi. \n",
        "Why?",
        "No!",
        "cut of",
        "é. ",
        *(f"Point {n}." for n in range(12)),
    ]
    conversations = {
        conv_id: [
            (rng.choice([None, *range(-2, 14)]), rng.choice(roles), rng.choice(texts))
            for _ in range(n_rows)
        ]
        for conv_id, n_rows in zip(
            [None, *range(200)], rng.choices(range(1, 11), k=201)
        )
    }
    conversations[0] *= 3
    conversations[1] = [
        (0, "user", "long " * 200_000 + "one."),
        (1, "user", "long " * 200_000 + "two"),
    ]
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    rng.shuffle(rows)
    extra_columns = dict.fromkeys(
        ["conversation", "content", "position", "edit", "cost"], F.lit("extra")
    )
    repair = repair_conversations(
        with_conflicting_columns(local_table(finely_sliced, rows, SCHEMA)).withColumns(
            extra_columns
        )
    )

    expected = {
        conv_id: build_repair_report(
            [(turn, role or "", text or "") for turn, role, text in turns]
        )
        for conv_id, turns in conversations.items()
    }
    assert_rows(
        repair.report, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    expected_turns = [
        (conv_id, turn, *row)
        for conv_id, (_, turns) in expected.items()
        for turn, row in enumerate(turns)
    ]
    assert_rows(repair.turns.drop("edit"), expected_turns)
    expected_digests = [
        (conv_id, transcript_digest(turns))
        for conv_id, (_, turns) in expected.items()
        if turns
    ]
    assert_rows(compute_transcript_digests(repair.turns), expected_digests)
    assert_scalable(repair.turns)


def test_repairs_large_conversation_with_many_duplicate_rows(session):
    role = F.when(F.col("turn") % 2 == 0, "user").otherwise("assistant").alias("role")
    turns_df = session.range(50_000).select(
        F.lit(1).alias("conv_id"), F.least("id", F.lit(30_000)).alias("turn")
    )
    repair = repair_conversations(
        turns_df.select("*", role, F.concat("turn", F.lit(".")).alias("text"))
    )
    assert_rows(
        repair.report,
        [
            (
                1,
                0,
                0,
                19_999,
                0,
                19_999,
                3 * 19_999 + 2,
                "K" * 30_001 + "D" * 19_999 + "I",
            )
        ],
    )
    transcript = [
        (("user", "assistant")[turn % 2], f"{turn}.") for turn in range(30_001)
    ] + [("assistant", "")]
    assert_rows(
        compute_transcript_digests(repair.turns), [(1, transcript_digest(transcript))]
    )


def test_empty_input_returns_empty_report_and_digests(session):
    repair = repair_conversations(local_table(session, [], SCHEMA))
    assert (
        repair.report.collect()
        == compute_transcript_digests(repair.turns).collect()
        == []
    )
