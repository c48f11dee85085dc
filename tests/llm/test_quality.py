"""Test the quality classifier's held-out accuracy and calibration. The low-quality texts are synthetic."""

import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ordersight.llm import quality
from ordersight.llm.network import fit_network, fit_temperature, sigmoid
from ordersight.llm.quality import (
    fit_quality_model,
    fit_word_vectors,
    filter_by_quality,
    score_quality,
)
from ordersight.sources.storage import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words

LABEL_SCHEMA = "doc_id long, quality int, label string"


def make_synthetic_text(rng: random.Random, kind: int) -> str:
    """Generate clean prose (kinds 0-2), repeated words (3), word=number pairs (4) or reversed words (5)."""
    words = generate_text(rng, rng.randint(30, 200)).split()
    key_value_pairs = [f"{word}={rng.randrange(999)};" for word in words]
    low_quality_variants = {
        3: words[:4] * 20,
        4: key_value_pairs,
        5: [word[::-1] for word in words],
    }
    return " ".join(low_quality_variants.get(kind, words))


def test_words_with_same_context_get_same_vector(session):
    texts = ["the cat sleeps", "the dog sleeps", "BUY 777 NOW!", "alone", None]
    frequent_terms, embeddings = fit_word_vectors(
        documents(session, list(enumerate(texts)))
    )
    cat, dog, number, alone = embeddings[
        quality._extract_terms(
            pa.array(["cat dog 777 alone"]), frequent_terms, len(embeddings)
        )[1][0].values
    ]
    assert cat @ dog == pytest.approx(1) and cat @ number < 0.5 and not alone.any()


def test_vectors_pooling_and_scores_match_reference(session):
    rng = random.Random(4)
    texts = [make_synthetic_text(rng, i % 6) for i in range(24)] + EDGE_CASE_TEXTS
    docs = documents(session, list(enumerate(texts)))
    labels = [(n, int(n % 6 < 3), "x") for n in range(24)]
    frequent_terms, embeddings = fit_word_vectors(docs, own_rows=5, shared_rows=3)
    model = fit_quality_model(
        docs,
        local_table(session, labels, LABEL_SCHEMA),
        vectors=(frequent_terms, embeddings),
    )

    counts = Counter(word for text in texts for word in split_words(text))
    row_ids = {}
    index_vectors = {}
    for word in counts:
        hashes, term_ids = quality._extract_terms(
            pa.array([word]), frequent_terms, len(embeddings)
        )
        entries = [
            int(term_hashes[0]) >> shift & 63
            for term_hashes in hashes
            for shift in (56, 48)
        ]
        row_ids[word] = [int(ids.values[0]) for ids in term_ids]
        index_vectors[word] = sum(
            np.eye(32)[entry % 32] * (1 if entry < 32 else -1) for entry in entries
        )
    frequent_word_counts = sorted(
        counts[word] for word in counts if row_ids[word][0] < 5
    )
    assert frequent_word_counts == sorted(counts.values())[-5:]

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / (np.linalg.norm(vector) or 1)

    context_sums = np.zeros(embeddings.shape)
    for left, right in (pair for text in texts for pair in pairwise(split_words(text))):
        context_sums[row_ids[left]] += index_vectors[right]
        context_sums[row_ids[right]] += index_vectors[left]
    mean_direction = normalize(context_sums.sum(0))
    np.testing.assert_allclose(
        embeddings,
        [
            normalize(normalize(vec) - mean_direction) if vec.any() else vec
            for vec in context_sums
        ],
        atol=1e-6,
    )

    def reference_score(text: str | None) -> float:
        features = []
        network = model.network
        size = len(split_words(text)) or 1
        for ids in (
            [row_ids[word][kind] for word in split_words(text)] for kind in (0, 1)
        ):
            mean = embeddings[ids].sum(0) / size
            n_repeats = sum(left == right for left, right in pairwise(ids))
            features += [
                *mean,
                np.linalg.norm(mean),
                len(set(ids)) / size,
                n_repeats / size,
            ]
        inputs = (
            np.append(features, np.log1p(len(split_words(text)))) - network.centre
        ) / network.spread
        hidden = np.maximum(
            inputs.clip(-8, 8) @ network.hidden_weights + network.hidden_bias, 0
        )
        return 1 / (
            1
            + np.exp(
                -(hidden @ network.output_weights + network.output_bias[0])
                / network.temperature
            )
        )

    scored = score_quality(docs, model).collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(row.text) for row in scored], abs=1e-4
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, 1.0 * (rng.random(20_000) < sigmoid(logits))
    ) == pytest.approx(3, rel=0.06)


def test_network_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(6_000, 2))
    true_probs = sigmoid(4 * features[:, 0] * features[:, 1])
    network = fit_network(
        features[:5_000],
        1.0 * (rng.random(6_000) < true_probs)[:5_000],
        hidden_units=16,
        seed=0,
    )
    assert (
        np.abs(network.probabilities(features[5_000:]) - true_probs[5_000:]).mean()
        < 0.05
    )


def test_rejects_held_out_low_quality_texts_and_scores_edge_cases(session):
    rng = random.Random(3)
    rows = [(doc_id, make_synthetic_text(rng, doc_id % 6)) for doc_id in range(600)]
    rows += [
        *((None, text) for text in EDGE_CASE_TEXTS),
        rows[500],
        (1_000, f"{generate_text(rng, 2_000)} {'a=1; ' * 90_000}"),
    ]
    labels = [(doc_id, int(doc_id % 6 < 3), "x") for doc_id in range(360)]
    labels += [(0, 1, "x"), (1, None, "x"), (None, 0, "x"), (9_999, 0, "x")]
    docs = documents(session, rows)
    model = fit_quality_model(
        docs, local_table(session, labels, LABEL_SCHEMA), max_examples=300
    )

    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    predictions = {row.doc_id: row.predicted for row in scored}
    assert (
        sum(predictions[doc_id] == (doc_id % 6 < 3) for doc_id in range(360, 600))
        >= 236
    )
    assert predictions[1_000] == 0
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1

    filtered = filter_by_quality(docs, model)
    assert filtered.dtypes == docs.dtypes and filtered.count() == sum(
        row.predicted for row in scored
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1, "x"), (2, 1, "x")], 0.75)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(session, labels, score):
    docs = documents(session, [(1, "a b"), (2, None)])
    model = fit_quality_model(docs, local_table(session, labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score, score]
    )


def test_empty_table_returns_no_scores(session):
    empty_df = documents(session, [])
    assert (
        score_quality(
            empty_df,
            fit_quality_model(
                empty_df, local_table(session, [(1, 1, "x")], LABEL_SCHEMA)
            ),
        ).collect()
        == []
    )


def test_word_vectors_are_centred_without_copying_the_table(session, monkeypatch):
    context_sums = np.random.default_rng(0).integers(
        -50, 200, (100_000, quality.DIMENSIONS)
    )
    context_sums[::7] = 0
    monkeypatch.setattr(
        quality, "merge_arrays", lambda *_: tracemalloc.start() or context_sums
    )
    try:
        _, vectors = fit_word_vectors(documents(session, [(1, "two words")]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    normalize = quality._l2_normalize
    expected = normalize(
        normalize(context_sums)
        - context_sums.any(1, keepdims=True) * normalize(context_sums.sum(0))
    )
    assert np.array_equal(vectors, expected.astype(np.float32))
    assert peak_bytes < context_sums.nbytes
