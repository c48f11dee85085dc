"""Test the output of each corpus pipeline stage on a synthetic corpus."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ordersight.llm.frames import stage
from ordersight.llm.packing import assemble_sequences
from ordersight.sources.storage import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    split_words,
)


def write_corpus(spark, data_dir, rows, labels):
    docs = documents(spark, rows, ", lang string, source string").coalesce(2)
    local_table(spark, labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return stage(docs, f"{data_dir}/documents.parquet")


def test_pipeline_filters_deduplicates_mixes_and_packs(session, tmp_path, monkeypatch):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 40
    clean = [
        (n, generate_text(rng, 150, lang), lang, rng.choice(["a", "b", None]))
        for n, lang in enumerate(languages)
    ]
    clean += [
        (None, generate_text(rng, 150), None, "a"),
        (120, generate_text(rng, 160), None, None),
    ]
    low_quality = [
        (200 + n, f"{generate_text(rng, 3, lang)} " * 50, lang, "a")
        for n, lang in enumerate(languages[:60])
    ]
    duplicates = [
        clean[0],
        (300, *clean[1][1:]),
        (301, f"{clean[2][1]} {generate_text(rng, 2, 'east')}", *clean[2][2:]),
    ]
    unknown_language = [
        (400, None, "north", "a"),
        (401, "12 34", "north", "a"),
        (402, "漢字 かな 交じり 文", None, "a"),
    ]
    labels = [(row[0], int(row in clean)) for row in clean[:90] + low_quality[:40]]
    docs = write_corpus(
        session, tmp_path, clean + low_quality + duplicates + unknown_language, labels
    )

    stage_outputs, shards = [], []
    monkeypatch.setattr(
        corpus_pipeline, "SHARD_LAYOUT", {"block_size": 300, "blocks_per_shard": 20}
    )

    def stage_spy(df):
        staged = stage(df)
        assert staged.dtypes == docs.dtypes
        stage_outputs.append(Counter(row[:4] for row in staged.collect()))
        shard_dfs = map(session.read.parquet, sorted(staged.inputFiles()))
        shards[:] = [
            Counter(row.text for row in shard_df.collect()) for shard_df in shard_dfs
        ]
        return staged

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    placements = corpus_pipeline.run(session, str(tmp_path))
    pieces = placements.collect()
    language_filtered, quality_filtered, deduplicated, mixed = stage_outputs
    assert language_filtered == Counter(clean + low_quality + duplicates)
    assert quality_filtered == Counter(clean + duplicates)
    assert deduplicated == Counter(clean)
    assert set(mixed) < set(clean) and max(mixed.values()) in (2, 3)
    assert (
        abs(sum(n for row, n in mixed.items() if row[3] == "a") / mixed.total() - 5 / 8)
        < 0.02
    )
    expected = Counter((row[0], len(split_words(row[1]))) for row in mixed.elements())
    assert Counter((piece.doc_id, piece.n_tokens) for piece in pieces) == expected

    packed_shards = [Counter() for _ in shards]
    for sequence in assemble_sequences(docs, placements).collect():
        packed_shards[sequence.sequence_id >> 32].update(sequence.pieces)
    assert len(shards) > 2 and packed_shards == shards


def test_empty_corpus_passes_through_all_stages(session, tmp_path):
    write_corpus(session, tmp_path, [], [])
    assert corpus_pipeline.run(session, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(session, tmp_path, name):
    rng = random.Random(2)
    blank_rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS[:3])]
    duplicates = [(10, generate_text(rng, 40), "north", "a")] * 2
    unique_rows = [
        (doc_id, generate_text(rng, n_words), "north", "a")
        for doc_id, n_words in [(10, 40), (None, 40), (11, 40_000)]
    ]
    docs = write_corpus(session, tmp_path, blank_rows + duplicates + unique_rows, [])
    result = dict(corpus_pipeline.STAGES)[name](session, docs, str(tmp_path))
    if name == "best_fit_packing":
        sizes = Counter(piece.n_tokens for piece in result.collect())
        assert sizes == {0: 3, 40: 4, 8_192: 4, 40_000 % 8_192: 1}
        return
    expected = {
        "language_id": duplicates + unique_rows,
        "quality_classifier": blank_rows + duplicates + unique_rows,
        "jaccard_join": blank_rows + duplicates[:1] + unique_rows,
        "source_mixing": duplicates + unique_rows,
    }
    assert result.dtypes == docs.dtypes
    assert Counter(row[:4] for row in result.collect()) == Counter(expected[name])
