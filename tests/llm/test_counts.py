"""Tests for distributed key counting: routing, fan-out limits, and totals compared with a Python ``Counter``."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from ordersight.llm import counts
from ordersight.llm.counts import (
    DEFAULT_MAX_FAN_OUT,
    KeySpace,
    count_keys,
    assign_shard_keys,
    map_with_counts,
)
from ordersight.llm.text_arrays import hash_words
from ordersight.sources.storage import local_table
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, tokens_of


def collect_delivered_counts(
    key_space: KeySpace, sender: int, partial_counts: tuple, hop: int = 1
):
    """Route partial counts through all remaining hops and yield ``(bucket, key, count)`` tuples."""
    messages = counts._messages_to_table(key_space.deal(sender, hop, *partial_counts))
    for receiver, (keys, key_counts) in zip(
        messages["teller"].to_pylist(), counts._decode_messages(messages), strict=True
    ):
        assert 0 <= receiver < key_space.n_parts
        if hop < key_space.n_hops:
            yield from collect_delivered_counts(
                key_space, receiver, (keys, key_counts), hop + 1
            )
        else:
            yield from (
                (receiver, *pair)
                for pair in zip(keys.tolist(), key_counts.tolist(), strict=True)
            )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 2**63 - 1), st.integers(0, 2**62)),
    st.integers(1, 200),
    st.integers(2, 9),
)
def test_every_key_is_routed_to_its_bucket_with_its_count(
    counts_by_key, min_parts, max_fan_out
):
    key_space = KeySpace.of_parts(63, min_parts, max_fan_out)
    keys = sorted(counts_by_key)
    arrays = np.array(keys, np.uint64), np.array(
        [counts_by_key[key] for key in keys], np.int64
    )
    expected = [
        (key // key_space.bucket_width, key, counts_by_key[key]) for key in keys
    ]
    assert (
        list(collect_delivered_counts(key_space, 0, arrays))
        == list(collect_delivered_counts(key_space, min_parts - 1, arrays))
        == expected
    )


@pytest.mark.parametrize(
    "min_parts, n_hops",
    [(51, 1), (1_800, 2), (60_000, 2), (600_000, 2), (6_000_000, 3)],
)
def test_fan_out_stays_bounded_as_partition_count_grows(min_parts, n_hops):
    key_space = KeySpace.of_parts(63, min_parts)
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 200_000, np.uint64))
    assert (
        len(list(key_space.deal(7, 1, keys, np.ones_like(keys))))
        == key_space.fan_out
        <= DEFAULT_MAX_FAN_OUT
    )
    assert (
        key_space.n_hops == n_hops and min_parts <= key_space.n_parts < 1.05 * min_parts
    )


def test_fan_in_stays_bounded_for_hot_key():
    key_space = KeySpace.of_parts(20, 125, 5)
    partial_counts = (np.array([777_777], np.uint64), np.array([1]))
    senders = range(key_space.n_parts)
    for hop in range(1, key_space.n_hops + 1):
        senders = Counter(
            message["teller"]
            for sender in senders
            for message in key_space.deal(sender, hop, *partial_counts)
        )
        assert set(senders.values()) == {5}
    assert list(senders) == [777_777 // key_space.bucket_width]


def test_merge_responses_deduplicates_totals_by_key():
    responses = [
        counts._encode_message(0, 0, np.array(keys, np.uint64), np.array(keys) * 10)
        for keys in ([1, 2], [2, 3])
    ]
    assert [
        array.tolist()
        for array in counts._merge_responses(counts._messages_to_table(responses))
    ] == [[1, 2, 3], [10, 20, 30]]


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        KeySpace.of_parts(63, 8, 1)


@pytest.mark.parametrize(
    "max_fan_out, from_table, min_count", [(8, False, 1), (2, False, 2), (3, True, 1)]
)
def test_every_word_gets_its_corpus_count(session, max_fan_out, from_table, min_count):
    def extract_keys(batch):
        return hash_words(batch["text"]).values >> 1

    def attach_counts(batch, lookup_counts):
        word_counts = pa.ListArray.from_arrays(
            hash_words(batch["text"]).offsets, lookup_counts(extract_keys(batch))
        )
        return pa.record_batch({"id": batch["id"], "found": word_counts})

    rng = random.Random(2)
    rows = list(
        enumerate(
            [
                *(f"the {generate_text(rng, 9)} own{n}" for n in range(150)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = local_table(session, rows, "id long, text string")
    counted_rows = rows[:70] if from_table else rows
    count_table = (
        count_keys(
            local_table(session, counted_rows, "id long, text string"), extract_keys
        )
        if from_table
        else None
    )
    key_space = KeySpace.of_parts(63, 8, max_fan_out)
    schema = StructType.fromDDL("id long, found array<long>")
    result_df = map_with_counts(
        assign_shard_keys(docs_df)[0],
        extract_keys,
        key_space,
        attach_counts,
        schema,
        table=count_table,
        min_count=min_count,
    )

    totals = Counter(word for _, text in counted_rows for word in tokens_of(text))
    expected = defaultdict(
        int, {word: n for word, n in totals.items() if n >= min_count}
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, [expected[word] for word in tokens_of(text)]) for n, text in rows
    ]


def test_shard_keys_are_unchanged_when_hot_keys_exceed_broadcast_limit(
    small_blocks, monkeypatch
):
    rows = [
        *[(1, "said very often")] * 500,
        *[(None, None)] * 300,
        *[(2, "said twice")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = local_table(small_blocks, rows, "id long, text string")
    columns = ["id", "text", "lot", "n_copies"]
    broadcast_df, n_bytes = assign_shard_keys(docs_df)
    expected = broadcast_df.select(columns).collect()
    assert Counter(row[:2] for row in expected for _ in range(row.n_copies)) == Counter(
        rows
    )
    assert 1 < max(row.n_copies for row in expected) < 50
    assert n_bytes == sum(len((text or "").encode()) for _, text in rows)

    monkeypatch.setattr(counts, "_MAX_BROADCAST_LOTS", 1)
    fallback_df, _ = assign_shard_keys(docs_df)
    assert "Broadcast" not in physical_plan(fallback_df)
    assert_rows(fallback_df.select(columns), expected)
