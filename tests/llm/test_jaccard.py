"""Check the grouped prefix-filter Jaccard join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from ordersight.llm import frames, jaccard
from ordersight.llm.frames import stage
from ordersight.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, tokens_of


def brute_force_clusters(rows, threshold="0.8", width=5):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokens_of(text) for _, text in rows)
    ]
    min_similarity = Fraction(threshold)
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and a
            and (n := len(a & b)) >= min_similarity * (len(a) + len(b) - n)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    components = {}
    for i, (doc_id, _) in enumerate(rows):
        if i not in components:
            visited, frontier = {i}, {i}
            while (
                frontier := {j for node in frontier for j in neighbors[node]} - visited
            ):
                visited |= frontier
            ids = [rows[j][0] for j in visited if rows[j][0] is not None]
            components |= dict.fromkeys(visited, min(ids, default=None))
        yield doc_id, len(shingle_sets[i]), components[i], len(neighbors[i])


def numbered(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def make_near_duplicate_rows():
    """Generate near-duplicate groups, a chain of overlapping texts, templated texts and pairs near the threshold."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\nwords",
        "two words more",
        "É x",
        "é x",
    ]
    for group, (length, n_copies) in enumerate([(12, 10), (60, 40), (150, 60)]):
        for _ in range(n_copies):
            words = numbered(f"f{group}w", 0, length - rng.choice([0, 0, 1, 7])).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["x", str(rng.random())])
            texts.append(" ".join(words))
    texts += [numbered("chain", start, start + 104) for start in range(0, 120, 10)]
    texts += [
        f"{numbered('template', 0, 90)} {numbered(f'own{n}w', 0, n)}"
        for n in range(1, 30)
    ]
    # Templated texts that match each other ("close"), only the bare template ("via"), or nothing ("apart").
    for template_name, suffix_length in (("close", 8), ("via", 18), ("apart", 18)):
        texts += [
            f"{numbered(template_name, 0, 90)} {numbered(f'{template_name}{n}w', 0, suffix_length)}"
            for n in range(5)
        ]
    texts.append(numbered("via", 0, 90))
    texts += [
        numbered("at", 0, 84),
        numbered("at", 0, 104),
        numbered("below", 0, 83),
        numbered("below", 0, 104),
    ]
    texts += [
        numbered("long", 0, 50_000),
        numbered("long", 3_000, 50_000),
        "spam " * 5_000,
        "spam " * 5,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        rows[40],
        (None, "nameless twins"),
        (None, "nameless twins"),
        (None, rows[41][1]),
        (7, "id taken"),
    ]


@pytest.mark.parametrize(
    "threshold, width, cell_size", [("0.8", 5, 1024), ("0.8", 5, 6), ("0.55", 1, 20)]
)
def test_link_counts_and_components_match_brute_force(
    session, threshold, width, cell_size
):
    rows = make_near_duplicate_rows()
    joined_df = jaccard_join(
        documents(session, rows), float(threshold), width, cell_size=cell_size
    )
    assert joined_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_rows(joined_df, brute_force_clusters(rows, threshold, width))


@pytest.fixture
def tiled(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles in each join pass."""
    row_counts, original_tiles = [], jaccard._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    return row_counts


@pytest.mark.parametrize("threshold, width, cell_size", [("0.8", 5, 2), ("0.9", 3, 5)])
def test_components_match_brute_force_without_link_counts(
    session, tiled, threshold, width, cell_size
):
    rows = make_near_duplicate_rows()
    joined_df = jaccard_join(
        documents(session, rows),
        float(threshold),
        width,
        count_links=False,
        cell_size=cell_size,
    )
    assert_rows(
        joined_df, [row[:3] for row in brute_force_clusters(rows, threshold, width)]
    )
    assert len(tiled) == 2


def make_edited_text(*positions: int) -> str:
    """Return a synthetic text with the words at ``positions`` replaced.

    Each edit also appears in other texts in the group, so no two texts collapse into the same shingle set.
    """
    return " ".join(
        "x" if position in positions else f"w{position}" for position in range(300)
    )


def test_link_counting_scales_linearly_with_cluster_size(session, tiled):
    cluster_texts = [
        make_edited_text(*positions) for positions in combinations(range(5, 290, 6), 2)
    ]
    random.Random(4).shuffle(cluster_texts)
    # Each borderline text matches the cluster members whose edits overlap with its own.
    borderline_texts = [
        make_edited_text(*range(start, start + 30, 6)) for start in (5, 11, 101)
    ]
    row_counts = []
    for size in (200, 800):
        rows = list(
            enumerate([*cluster_texts[:size], *cluster_texts[:7], *borderline_texts])
        )
        expected = list(brute_force_clusters(rows))
        assert all(0 < n_links < size for *_, n_links in expected[-3:])
        assert_rows(jaccard_join(documents(session, rows), cell_size=16), expected)
        row_counts.append(tiled.pop())
    assert not tiled and row_counts[1] < min(4.5 * row_counts[0], 2 * 800)


def test_large_cluster_is_connected_without_comparing_all_pairs(session, tiled):
    cluster_texts = [
        make_edited_text(*positions) for positions in combinations(range(5, 290, 6), 2)
    ]
    # The first outlier matches exactly one cluster member; the second matches none.
    outliers = [
        f"{make_edited_text(5, 11)} {numbered(prefix, 0, size)}"
        for prefix, size in (("near", 74), ("far", 75))
    ]
    rows = list(enumerate([*cluster_texts, *outliers]))
    joined_df = jaccard_join(
        documents(session, rows), count_links=False, cell_size=16
    ).drop("n_shingles")
    assert_rows(
        joined_df,
        [*((doc_id, 0) for doc_id, _ in rows[:-1]), (len(rows) - 1, len(rows) - 1)],
    )
    assert sum(tiled) < 5 * len(cluster_texts)


def test_large_duplicate_and_template_groups_mostly_skip_tiling(session, tiled):
    template = numbered("w", 0, 60)
    texts = [
        text
        for n in range(3_000)
        for text in ("one very common text", f"{template} visitor{n}", f"other{n}")
    ]
    joined_df = jaccard_join(documents(session, list(enumerate(texts)))).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows(
        joined_df,
        [(n, n, 0) if n % 3 == 2 else (n, n % 3, 2_999) for n in range(9_000)],
    )
    assert tiled[0] < 5


def test_duplicate_rows_spanning_multiple_blocks_keep_all_links(small_blocks):
    text = numbered("w", 0, 60)
    long_text = numbered("long", 0, 3_000)
    rows = [
        *[(4, text)] * 401,
        *[(None, text)] * 99,
        (2, f"{text} tail"),
        *[(5, long_text)] * 2,
        *[(6, None)] * 200,
    ]
    docs_df = documents(small_blocks, rows)
    expected_cluster = [
        *[(4, 56, 2, 500)] * 401,
        *[(None, 56, 2, 500)] * 99,
        (2, 57, 2, 500),
    ]
    assert_rows(
        jaccard_join(docs_df),
        [*expected_cluster, *[(5, 2_996, 5, 1)] * 2, *[(6, 0, 6, 0)] * 200],
    )
    assert_rows(drop_near_duplicates(docs_df).select("doc_id"), [(2,), (5,), (6,)])


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(session):
    text = numbered("w", 0, 60)
    rows = [
        (5, text),
        (3, f"{text} tail"),
        (None, text),
        *[(4, "said again")] * 300,
        (8, None),
        (9, ""),
        (9, ""),
    ]
    rows += [
        (None, "no id at all"),
        (None, "NO id at all"),
        (4, "another text under a taken id"),
    ]
    docs_df = documents(session, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == {3: 1, 4: 2, 8: 1, 9: 1, None: 1}
    assert set(actual) <= set(docs_df.collect())


def test_scan_count_per_staged_plan_stays_bounded(session, monkeypatch):
    scan_counts = []

    def stage_spy(df, *args):
        scan_counts.append(df._jdf.queryExecution().analyzed().collectLeaves().size())
        return stage(df, *args)

    for module in (frames, jaccard):
        monkeypatch.setattr(module, "stage", stage_spy)
    rows = [
        (start, numbered("chain", start, start + 104)) for start in range(0, 40, 10)
    ]
    assert_rows(
        jaccard_join(documents(session, rows)), list(brute_force_clusters(rows))
    )
    assert max(scan_counts) <= 4


def test_empty_input_returns_no_rows(session):
    assert jaccard_join(documents(session, [])).collect() == []


def test_rejects_zero_threshold(session):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(session, []), threshold=0)
