"""Test importance resampling on synthetic texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ordersight.llm.resampling import fit_importance, resample
from tests.comparison import assert_rows, assert_scalable
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokens_of


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(tokens_of(text)))


def brute_force_scores(
    rows, target_texts, n_buckets: int, max_ngram: int, percent: int
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        tokens = words(text)
        ngrams = [
            tokens[start : start + n]
            for n in range(1, max_ngram + 1)
            for start in range(len(tokens) - n + 1)
        ]
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    n_raw = raw_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        log_weight = sum(
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
                )
            )
            for b in buckets
        )
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(buckets), log_weight, score, None])
    eligible = [row for row, (_, text) in zip(scored, rows) if len(words(text)) >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return scored


@pytest.mark.parametrize("longest, head_size", [(1, 50), (2, 1), (2, 50), (2, 100_000)])
def test_results_match_direct_hashing_for_any_head_size(session, longest, head_size):
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randrange(60), rng.choice(["north", "south", "east"]))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        "It's A_b-c [d]e`f {G} 1.5@Z ÀB " * 4,
        "x" * 70 + " y",
        generate_text(rng, 60_000),
        "one",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(rng, 30, "south")),
        *[(300, generate_text(rng, 40, "south"))] * 30,
    ]
    target_texts = [None, "", *(generate_text(rng, 80, "south") for _ in range(20))]
    docs = documents(session, rows).repartition(4)
    target_docs = documents(session, list(enumerate(target_texts)))
    importance = fit_importance(
        docs, target_docs, n_buckets=997, longest=longest, head_size=head_size
    )

    assert 0 < len(importance.vocabulary.words) <= head_size
    assert (longest == 2) == (0 < len(importance.vocabulary.pairs) <= head_size)
    resampled = resample(docs, importance, percent=30)
    assert_rows(resampled, brute_force_scores(rows, target_texts, 997, longest, 30))
    assert_scalable(resampled)


def test_frequent_ngrams_use_precomputed_hashes(session):
    docs = documents(session, [(1, "a b a b a b c")])
    vocabulary = fit_importance(docs, docs, n_buckets=1_000, head_size=2).vocabulary
    vocabulary.states[:], vocabulary.pair_buckets[:] = 7, 9
    unigram_buckets, bigram_buckets = vocabulary.buckets(
        docs.toArrow()["text"].combine_chunks()
    )
    assert unigram_buckets.values.tolist() == [7] * 6 + [zlib.crc32(b"c") % 1_000]
    assert bigram_buckets.values.tolist() == [9] * 5 + [zlib.crc32(b"b c") % 1_000]


def test_resampling_favours_target_language(session):
    rng = random.Random(1)
    docs = documents(
        session,
        [
            (n, generate_text(rng, 50, "south" if n % 5 == 0 else "north"))
            for n in range(300)
        ],
    )
    importance = fit_importance(
        docs, documents(session, [(0, generate_text(rng, 5_000, "south"))])
    )
    selected = resample(docs, importance).where("rank IS NOT NULL").collect()
    assert sorted(row.rank for row in selected) == list(range(1, 31))
    assert {row.doc_id % 5 for row in selected} == {0}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "some words " * 10)]])
def test_empty_tables_and_blank_texts(session, rows):
    docs = documents(session, rows)
    resampled = resample(
        docs, fit_importance(docs, documents(session, [])), percent=100
    )
    assert_rows(resampled, brute_force_scores(rows, [], 10_000, 2, 100))
