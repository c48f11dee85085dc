"""Test sequence packing against a reference best-fit and check that all words survive a round trip."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersight.llm.packing import pack_best_fit, pack_documents, assemble_sequences
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words

# Capacity 16 has the lowest cost per token.
COSTS = {8: 12.0, 16: 17.0, 32: 40.0}


def test_bins_open_at_cheapest_capacity_and_are_downsized():
    assert pack_best_fit([20, 12, 10, 9, 6, 6, 3], COSTS) == [
        *((0, 0, 32), (0, 20, 32)),
        *((1, 0, 16), (2, 0, 16), (1, 10, 16), (2, 9, 16)),
        (3, 0, 8),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_each_piece_is_assigned_to_tightest_fitting_bin(lengths):
    free_space = []
    for length, (bin_index, _, _) in zip(
        lengths, pack_best_fit(lengths, COSTS), strict=True
    ):
        if candidates := [space for space in free_space if space >= length]:
            assert free_space[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_space)
            free_space.append(16 if length <= 16 else 32)
        free_space[bin_index] -= length


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 32),
        generate_text(rng, 33),
        generate_text(rng, 5_000),
    ]
    texts += [generate_text(rng, n % 23 + 1) for n in range(300)]
    return [
        *enumerate(texts),
        *[(7, "the same row")] * 150,
        (None, "one two"),
        (None, "three four"),
    ]


def test_sequences_contain_every_word_once_with_little_padding(session, rows):
    docs = documents(session, rows)
    placements = pack_documents(docs, list(COSTS), COSTS.get, pieces_per_shard=200)
    pieces = placements.collect()
    sequences = assemble_sequences(docs, placements).collect()

    tokenized_texts = [split_words(text) for _, text in rows]
    expected = Counter(
        " ".join(words[i : i + 32])
        for words in tokenized_texts
        for i in range(0, len(words), 32)
    )
    assert Counter(piece for row in sequences for piece in row.pieces) == expected
    assert all(
        row.capacity == min(size for size in COSTS if size >= row.n_tokens)
        for row in sequences
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * sum(
        row.capacity for row in sequences
    )

    by_sequence = defaultdict(list)
    for piece in pieces:
        by_sequence[piece.sequence_id].append((piece.offset, piece.n_tokens))
    assert by_sequence.pop(None) == [(None, 0)] * 3
    for spans in map(sorted, by_sequence.values()):
        assert [offset for offset, _ in spans] == [
            sum(n for _, n in spans[:i]) for i in range(len(spans))
        ]
    assert_rows(
        pack_documents(
            docs.repartition(5), list(COSTS), COSTS.get, pieces_per_shard=200
        ),
        pieces,
    )


def test_accepts_custom_length_column(session):
    docs = documents(
        session, [(1, "", 9_000), (2, "x", None), (3, "x", -4)], ", n_tokens int"
    )
    placements = pack_documents(docs, length=F.col("n_tokens")).select(
        "doc_id", "start", "n_tokens", "capacity"
    )
    assert_rows(
        placements,
        [(1, 0, 8192, 8192), (1, 8192, 808, 1024), (2, 0, 0, None), (3, 0, 0, None)],
    )


def test_accepts_empty_table_and_rejects_empty_capacities(session):
    assert pack_documents(documents(session, [])).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(session, []), capacities=())
