"""Check language identification on held-out texts and compare its Bloom filters with exact set membership."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ordersight.llm import language_id
from ordersight.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
    filter_by_language,
)
from tests.llm.corpora import SYLLABLES, documents, generate_text


def make_labelled_documents(spark, rows):
    return documents(spark, [(None, *row) for row in rows], ", lang string")


def random_unicode_text(
    rng: random.Random,
    n_letters: int,
    first_code_point: int = 0x4E00,
    alphabet_size: int = 5_000,
) -> str:
    return "".join(
        chr(first_code_point + rng.randrange(alphabet_size)) for _ in range(n_letters)
    )


@pytest.fixture(scope="module")
def filters(session):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 200, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    # Add a wrong label, a null label, a null text, and enough synthetic scripts to need a two-byte language bitmask.
    rows += [
        (generate_text(rng, 200, "south"), "north"),
        (random_unicode_text(rng, 500), None),
        (None, "mute"),
        rows[0],
    ]
    rows += [
        (random_unicode_text(rng, 3_000, 0xAC00 + 4 * script, 4), f"script{script}")
        for script in range(7)
    ]
    return fit_language_filters(make_labelled_documents(session, rows))


def test_ngrams_are_computed_from_normalized_text():
    texts = ["Ab, AB!", "", "é 12 b", "7"]
    normalized_texts = [" ab ab ", " ", " é b ", " "]
    ngrams = language_id._hash_ngrams(
        language_id._normalize_texts(
            pa.array(texts), language_id._build_normalization_table()
        ),
        (1, 3, 4),
    )
    for order, (hashes, is_complete) in zip((1, 3, 4), ngrams, strict=True):
        expected = [
            text[start : start + order]
            for text in normalized_texts
            for start in range(len(text) - order + 1)
        ]
        pairs = set(zip(hashes[is_complete].tolist(), expected, strict=True))
        assert len(pairs) == len(dict(pairs)) == len(set(expected))


def test_held_out_texts_are_classified_correctly(session, filters):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, n_words, language), language)
        for language in SYLLABLES
        for n_words in range(4, 40)
    ]
    rows += [
        (generate_text(rng, 30, "east").upper(), "east"),
        (random_unicode_text(rng, 40, 0xAC00 + 24, 4), "script6"),
    ]
    rows += [
        (
            f"{generate_text(rng, 20_000)} {generate_text(rng, 90_000, 'south')}",
            "south",
        ),
        rows[0],
    ]
    rows += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15 😀", "́")]
    predictions = identify_language(
        make_labelled_documents(session, rows), filters
    ).collect()
    assert len(predictions) == len(rows) and [row.lang_pred for row in predictions] == [
        row.lang for row in predictions
    ]
    assert all(
        row.score == 0 if row.lang == "und" else 0.7 < row.score <= 1
        for row in predictions
    )


def test_saturated_filter_false_positives_do_not_change_prediction(session, filters):
    noise = (np.random.default_rng(3).random(filters.planes.shape[1]) < 0.85).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(
        filters.languages, filters.orders, filters.planes | [noise, 0 * noise]
    )
    assert saturated_filters.false_positive_rates()[0] > 0.7
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 600)[:3_000]} {random_unicode_text(rng, 3_000)}"
    (row,) = identify_language(
        make_labelled_documents(session, [(mixed_text, None)]), saturated_filters
    ).collect()
    assert (row.lang_pred, row.score) == ("north", pytest.approx(0.5, abs=0.04))


def test_unknown_and_unselected_languages_are_filtered_out(session, filters):
    rng = random.Random(4)
    texts = {
        "north": generate_text(rng, 50),
        "east": generate_text(rng, 50, "east"),
        "unknown": random_unicode_text(rng, 300),
        "none": None,
    }
    docs_df = make_labelled_documents(
        session, [(text, label) for label, text in texts.items()]
    )
    assert filter_by_language(docs_df, filters).dtypes == docs_df.dtypes
    assert {row.lang for row in filter_by_language(docs_df, filters).collect()} == {
        "north",
        "east",
    }
    assert {
        row.lang for row in filter_by_language(docs_df, filters, ["east"]).collect()
    } == {"east"}


def test_ties_are_broken_alphabetically(session):
    docs_df = make_labelled_documents(session, [("same text", "b"), ("same text", "a")])
    assert {
        row.lang_pred
        for row in identify_language(docs_df, fit_language_filters(docs_df)).collect()
    } == {"a"}


def test_handles_empty_training_data_and_empty_input(session, filters):
    docs_df = make_labelled_documents(session, [("words", None), ("123", None)])
    empty_df = make_labelled_documents(session, [])
    empty_filters = fit_language_filters(empty_df)
    assert {
        (row.lang_pred, row.score)
        for row in identify_language(docs_df, empty_filters).collect()
    } == {("und", 0.0)}
    assert [
        row.text for row in filter_by_language(docs_df, empty_filters).collect()
    ] == ["words"]
    assert identify_language(empty_df, filters).collect() == []


def test_rejects_more_than_256_languages(session):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_filters(
            make_labelled_documents(
                session, [("text", str(number)) for number in range(257)]
            )
        )


def test_predictions_and_scores_match_exact_reference(session):
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 150, language), language) for language in [*SYLLABLES] * 2
    ]
    rows.append((generate_text(rng, 10, "south"), "north"))
    language_pairs = product(SYLLABLES, repeat=2)
    texts = [
        f"{generate_text(rng, 60, first)}, {generate_text(rng, 30, second).upper()}!"
        for first, second in language_pairs
    ]

    def extract_ngrams(text: str) -> list[str]:
        normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return [
            normalized[start : start + n]
            for n in (2, 3, 4)
            for start in range(len(normalized) - n + 1)
        ]

    counts = {
        lang: Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in SYLLABLES
    }

    def is_typical(ngram: str, lang: str) -> bool:
        frequencies = {
            language: ngram_counts[ngram] / totals[language]
            for language, ngram_counts in counts.items()
        }
        return frequencies[lang] >= max(0.001, 0.1 * max(frequencies.values()))

    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}
    fitted_filters = fit_language_filters(
        make_labelled_documents(session, rows), min_share=0.001
    )
    for row in identify_language(
        make_labelled_documents(session, [(text, None) for text in texts]),
        fitted_filters,
    ).collect():
        scores = {
            lang: np.mean(
                [is_typical(ngram, lang) for ngram in extract_ngrams(row.text)]
            )
            for lang in SYLLABLES
        }
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(max(scores.values()), abs=0.04)
