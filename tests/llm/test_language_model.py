"""Test the unigram baseline against reference counts, and the network's normalization and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordersight.llm import language_model
from ordersight.llm.language_model import fit_language_model, score_texts
from ordersight.llm.log_bilinear import (
    Architecture,
    compute_branch_priors,
    compute_nce_gradient,
    compute_log_probabilities,
)
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokens_of

SMALL_ARCHITECTURE = Architecture(context=2, dimensions=8, n_classes=4)


def reference_probabilities(
    weights: np.ndarray, code_counts: np.ndarray, context: list[int]
) -> np.ndarray:
    """Return the probability of each code given the context stems, ordered most recent first."""
    inputs, classes, stems, endings, projection = SMALL_ARCHITECTURE.split(
        weights.astype(float)
    )
    predicted = np.concatenate(inputs[context]) @ projection
    counts = code_counts.reshape(4, 4, 4) + 1e-200
    levels = [
        np.exp(classes @ predicted) * counts.sum((1, 2)),
        np.exp(stems @ predicted).reshape(4, 4) * counts.sum(2),
        np.exp(endings @ predicted) * counts,
    ]
    class_probs, stem_probs, ending_probs = (
        level / level.sum(-1, keepdims=True) for level in levels
    )
    return (class_probs[:, None, None] * stem_probs[:, :, None] * ending_probs).ravel()


def test_probabilities_match_reference_softmax_and_sum_to_one():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, SMALL_ARCHITECTURE.initial_state(0)[0].shape).astype(
        np.float32
    )
    codes = np.array([0, 4, 8, 20, 33, 34, 35, 37, 50, 63])
    frequencies = np.zeros((16, 4))
    frequencies.flat[codes] = rng.dirichlet(np.ones(10))
    actual = np.exp(
        compute_log_probabilities(
            SMALL_ARCHITECTURE,
            weights,
            compute_branch_priors(frequencies),
            np.tile([7, 3], (10, 1)),
            codes,
        )
    )
    assert actual == pytest.approx(
        reference_probabilities(weights, frequencies, [7, 3])[codes], rel=1e-4
    )
    assert actual.sum() == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.4, SMALL_ARCHITECTURE.initial_state(0)[0].shape).astype(
        np.float32
    )
    contexts = rng.integers(16, size=(6, 2))
    codes = rng.integers(64, size=6)
    noise = rng.integers(64, size=(2, 3))

    def log_likelihood(params: np.ndarray) -> float:
        (inputs, *output_tables, projection), total = (
            SMALL_ARCHITECTURE.split(params),
            0.0,
        )
        for i, (context, true_code) in enumerate(zip(contexts, codes)):
            predicted = np.concatenate(inputs[context]) @ projection
            for sign, code in [
                (1, true_code),
                *((-1, noise_code) for noise_code in noise[i // 3]),
            ]:
                for table, branch in zip(
                    output_tables, (code // 16, code // 4, code % 4)
                ):
                    total -= math.log1p(
                        math.exp(-sign * (table[branch] @ predicted - math.log(3)))
                    )
        return total

    perturbations = 1e-5 * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = [
        (log_likelihood(weights + delta) - log_likelihood(weights - delta)) / 2e-5
        for delta in perturbations
    ]
    assert compute_nce_gradient(
        SMALL_ARCHITECTURE, weights, contexts, codes, noise
    ).ravel() == pytest.approx(expected, abs=1e-4)


def test_training_is_partition_invariant_and_scores_match_reference(session):
    rng = random.Random(5)
    rows = [
        (i, generate_text(rng, 60, rng.choice(["north", "south"]))) for i in range(300)
    ] + [(0, "lo lo")] * 40
    model, repartitioned_model = (
        fit_language_model(
            documents(session, train_rows).repartition(n),
            SMALL_ARCHITECTURE,
            syncs=2,
            bytes_per_shard=50_000,
        )
        for train_rows, n in [(rows, 1), (rows[::-1], 16)]
    )
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and SMALL_ARCHITECTURE.split(model.weights)[3].any()
    )
    counts = Counter(word for _, text in rows for word in tokens_of(text))

    def reference_score(text: str | None) -> float:
        keys, spelling_codes = language_model._extract_keys_and_spelling_codes(
            pa.record_batch({"text": [text or ""]}), SMALL_ARCHITECTURE
        )
        common_keys = model.common_words.tolist()
        context = [0, 0]
        score = 0.0
        for word, key, spelling_code in zip(
            tokens_of(text), keys.values.tolist(), spelling_codes, strict=True
        ):
            code = (
                4 * (2 + common_keys.index(key))
                if key in common_keys
                else spelling_code
            )
            target = code if word in counts else 4
            word_prob = (counts[word] + 1) / model.code_counts.flat[target]
            score += math.log10(
                reference_probabilities(model.weights, model.code_counts, context)[
                    target
                ]
                * word_prob
            )
            context = [code // 4, context[0]]
        return score + math.log10(
            reference_probabilities(model.weights, model.code_counts, context)[0]
        )

    texts = [None, rows[0][1], f"{generate_text(rng, 30)} NEVER seen Lo"]
    scores = sorted(
        score_texts(documents(session, list(enumerate(texts))), model).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


def test_rare_words_use_spelling_codes_as_context_and_target(session):
    # Two synthetic dialects. Words rarely repeat, but share a prefix within each dialect.
    rng = random.Random(6)

    def generate_dialect_text(*dialects: str) -> str:
        return " ".join(f"{dialect}{rng.randrange(20_000)}" for dialect in dialects)

    train_texts = [
        generate_dialect_text(*[dialect] * 200) for dialect in ["aaa", "zzz"] * 400
    ]
    model = fit_language_model(
        documents(session, list(enumerate(train_texts))),
        Architecture(n_classes=16),
        syncs=1,
    )
    first = train_texts[0].split()[:50]
    second = train_texts[1].split()[:50]
    texts = [
        (0, " ".join(first + second)),
        (1, " ".join(word for pair in zip(first, second) for word in pair)),
    ]
    concatenated, interleaved = sorted(
        score_texts(documents(session, texts), model).collect()
    )
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert concatenated.score - 20 > max(interleaved.score, concatenated.base_score)


def test_token_counts_and_baseline_scores_are_exact(session):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "The the THE",
        "The the THE",
        generate_text(rng, 70_000),
        "x" * 300_000,
    ]
    rows = [
        *enumerate(train_texts),
        (None, "never seen the"),
        (1, "</s> <unk>"),
        (1, "</s> <unk>"),
        (99, "x" * 299_999),
    ]
    counts = Counter(
        token for text in train_texts for token in [*tokens_of(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1

    def expected_row(doc_id, text):
        tokens = [*tokens_of(text), None]
        base_score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        return doc_id, len(tokens), sum(token in counts for token in tokens), base_score

    untrained_model = fit_language_model(
        documents(session, list(enumerate(train_texts))), SMALL_ARCHITECTURE, epochs=0
    )
    scores = score_texts(documents(session, rows), untrained_model)
    assert (untrained_model.n_tokens, untrained_model.n_distinct) == (
        counts.total(),
        len(counts),
    )
    assert_rows(scores.drop("score"), [expected_row(*row) for row in rows])
    # The untrained model matches the baseline only if probability mass is distributed correctly among rare words.
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5) for row in scores.collect()
    )


def test_network_learns_word_order(session):
    # A synthetic Markov chain in which each of 40 words has only two possible successors.
    rng = random.Random(3)

    def random_walk() -> list[str]:
        states = [rng.randrange(40)]
        while len(states) < 300:
            states.append((7 * states[-1] + rng.choice([1, 18])) % 40)
        return [f"w{state}" for state in states]

    train_docs = documents(
        session, [(i, " ".join(random_walk())) for i in range(2_000)]
    ).coalesce(2)
    held_out = random_walk()
    texts = [
        (0, " ".join(held_out)),
        (1, " ".join(rng.sample(held_out, len(held_out)))),
    ]
    ordered, shuffled = sorted(
        score_texts(documents(session, texts), fit_language_model(train_docs)).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert 2 < 10 ** (-ordered.score / ordered.n_tokens) < 4
    assert shuffled.score < shuffled.base_score


@pytest.mark.parametrize(
    "doc_id, text", [(7, "one row said over and over " * 4), (None, None)]
)
def test_scoring_spreads_heavily_duplicated_row_across_tasks(
    small_blocks, doc_id, text
):
    rng = random.Random(4)
    unique_rows = [(i, generate_text(rng, 15)) for i in range(10, 1_510)]
    model = fit_language_model(
        documents(small_blocks, unique_rows), SMALL_ARCHITECTURE, epochs=0
    )
    (expected,) = score_texts(
        documents(small_blocks, [(doc_id, text)]), model
    ).collect()
    scores = score_texts(
        documents(small_blocks, [*unique_rows, *[(doc_id, text)] * 1_501]), model
    )
    actual = scores.select(
        F.struct("*").alias("scores"), F.spark_partition_id().alias("task")
    ).collect()
    duplicates_per_task = Counter(
        row.task for row in actual if row.scores == pytest.approx(expected)
    )
    assert len(actual) == 3_001 and duplicates_per_task.total() == 1_501
    assert max(duplicates_per_task.values()) < 500


def test_empty_tables(session):
    model = fit_language_model(documents(session, []), SMALL_ARCHITECTURE)
    assert score_texts(documents(session, []), model).collect() == []
    (row,) = score_texts(documents(session, [(1, "a b")]), model).collect()
    assert row == (1, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5)))
