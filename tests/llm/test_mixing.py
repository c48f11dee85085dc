"""Test source mixing targets, document sampling and shard assignment by the splitting tree."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from ordersight.llm import mixing, splitting_tree
from ordersight.llm.mixing import (
    round_robin_weights,
    apply_mix,
    weights_by_name,
    plan_mix,
)
from ordersight.llm.splitting_tree import assign_slots_to_shards, sample_hypergeometric
from ordersight.sources.storage import local_table
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.llm.mix_by_hand import reference_mix

SMALL_SHARDS = {"block_size": 40, "blocks_per_shard": 50}


def test_samples_follow_hypergeometric_distribution(session):
    successes, population, draws = (F.lit(value).cast("long") for value in (7, 20, 12))
    observed = dict(
        session.range(20_000)
        .groupBy(sample_hypergeometric(successes, population, draws, F.col("id")))
        .count()
        .collect()
    )
    for outcome in range(8):
        expected = (
            20_000
            * math.comb(7, outcome)
            * math.comb(13, 12 - outcome)
            / math.comb(20, 12)
        )
        assert abs(observed.pop(outcome, 0) - expected) < 4 * math.sqrt(expected) + 1
    assert not observed


def test_each_slot_is_assigned_once_to_balanced_well_mixed_shards(session, monkeypatch):
    monkeypatch.setattr(splitting_tree, "_SOURCES_PER_RUN", 2)
    quotas = [(0, 4_000), (1, 2_000), (2, 0), (3, 5)]
    slots = assign_slots_to_shards(
        local_table(session, quotas, "source_index int, quota long"), 6_005, 100, seed=1
    ).collect()
    assert sorted(row[1:] for row in slots) == [
        (source, slot) for source, quota in quotas for slot in range(quota)
    ]
    assert Counter(Counter(row.shard for row in slots).values()) == {60: 95, 61: 5}
    second_source_counts = Counter(row.shard for row in slots if row.source_index == 1)
    assert pvariance(second_source_counts.values()) == pytest.approx(
        60 * 1 / 3 * 2 / 3, rel=0.4
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(session):
    sizes = {"B": 10, "a": 70, "é": 620, None: 300}
    docs = documents(
        session,
        [(1, "w " * size, source) for source, size in sizes.items()],
        ", source string",
    )
    # Weights 5:2:1:5 exceed B's cap. Splitting the other 970 by 2:1:5 exceeds a's cap, leaving 760 to split by 1:5.
    expected = [
        ("B", 5.0, 30.0),
        ("a", 2.0, 210.0),
        ("é", 1.0, 760 / 6),
        (None, 5.0, 3_800 / 6),
    ]
    assert_rows(
        plan_mix(docs, round_robin_weights(5, 2, 1)).sources.select(
            "source", "weight", "target"
        ),
        expected,
    )

    capped_mix = plan_mix(
        docs,
        weights_by_name({"B": 1, None: 2, "a": -1, "é": math.nan}),
        total_share=2.0,
    )
    assert_rows(
        capped_mix.draws.groupBy("source", "target").count(),
        [("B", 30.0, 3), (None, 900.0, 3)],
    )


@pytest.fixture(scope="module")
def docs(session):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["b", "c", None]
    rows = [
        (i, generate_text(rng, rng.randint(1, 30)), rng.choice(sources))
        for i in range(600)
    ]
    rows += [
        *[(None, "a repeated row", "twins")] * 200,
        (5, generate_text(rng, 900), "hot"),
        (6, " ", "silent"),
    ]
    return documents(
        session,
        [*rows, *((None, text, "b") for text in EDGE_CASE_TEXTS)],
        ", source string",
    )


def test_whole_document_sampling_approximates_source_targets(docs):
    mix = plan_mix(docs, round_robin_weights(5, 2, 1), **SMALL_SHARDS)
    draws = mix.draws.collect()
    by_source = defaultdict(list)
    draw_counts = Counter((bytes(row.row_key), row.copy) for row in draws)
    for row in mix.documents.collect():
        by_source[row.source, row.target].append(
            (row.size, draw_counts[bytes(row.row_key), row.copy])
        )

    assert sum(map(len, by_source.values())) == docs.count()
    total_words = sum(len(split_words(row.text)) for row in docs.collect())
    assert sum(target for _, target in by_source) == pytest.approx(total_words)
    for (_, target), source_docs in by_source.items():
        counts = {n for size, n in source_docs if size} or {0}
        assert (
            abs(sum(size * n for size, n in source_docs) - target)
            <= max(size for size, _ in source_docs) / 2
        )
        assert max(counts) <= min(3, min(counts) + 1) and not any(
            n for size, n in source_docs if not size
        )
    assert_rows(
        plan_mix(
            docs.repartition(5), round_robin_weights(5, 2, 1), **SMALL_SHARDS
        ).draws,
        draws,
    )


def test_shards_and_positions_match_reference_mix(docs):
    mix = plan_mix(docs, round_robin_weights(5, 2, 1), seed=7, **SMALL_SHARDS)
    expected = list(
        reference_mix(
            [row.asDict() for row in docs.collect()], (5, 2, 1), seed=7, **SMALL_SHARDS
        )
    )
    assert mix.n_shards > 4
    assert_rows(
        mix.draws.select("doc_id", "source", "size", "epoch", "shard", "position"),
        expected,
    )


def test_apply_mix_returns_sampled_documents_in_shard_order(docs):
    mix = plan_mix(docs, F.pow("source_size", 0.5), **SMALL_SHARDS)
    mixed = apply_mix(docs, mix)
    rows, shards = mixed.collect(), defaultdict(list)
    assert mixed.columns == [*docs.drop("shard").columns, "shard", "position", "epoch"]
    assert not re.search("Python|Pandas|Arrow", physical_plan(mixed))
    sampled = [
        (row.doc_id, row.source, len(split_words(row.text)), row.shard, row.position)
        for row in rows
    ]
    assert_rows(
        mix.draws.select("doc_id", "source", "size", "shard", "position"), sampled
    )
    for row in rows:
        shards[row.shard].append(row)
    assert len(shards) > 4
    for shard in shards.values():
        assert [row.position for row in shard] == list(range(len(shard)))
        assert len({row.source for row in shard[:30]}) > 2


def test_mixing_empty_table_returns_no_rows(docs):
    assert apply_mix(docs.limit(0), plan_mix(docs.limit(0), F.lit(1))).collect() == []


def test_too_many_sources_raises_value_error(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 values"):
        plan_mix(docs, F.lit(1))
