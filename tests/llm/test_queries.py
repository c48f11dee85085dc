"""Test the predefined corpus queries on the sample tables."""

import zlib

import pytest

from ordersight.llm import queries, statements
from tests.comparison import assert_matches_sql, run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.benchmark_like_sample, statements.BENCHMARK_LIKE_SAMPLE_SQL),
    ],
    ids=["nearest vectors", "near duplicates", "archived pages", "resampling"],
)
def test_query_matches_reference_sql(session, sample_dir, query, sql):
    assert assert_matches_sql(query(session, sample_dir), sql, sample_dir)


def test_source_mix_targets_match_sql_and_are_met_within_tolerance(session, sample_dir):
    mix = (
        queries.source_mix(session, sample_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    expected = run_sql(statements.SOURCE_TARGETS_SQL, sample_dir).sort_values("doc_id")
    assert mix[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (mix.taken <= 3 * mix["size"]).all()

    draws = mix[mix.taken > 0].assign(place=mix.places.str.split(",")).explode("place")
    draws[["shard", "position"]] = draws.place.str.split(":", expand=True).astype(int)
    assert draws["size"].sum() == mix.taken.sum() and draws.shard.nunique() > 2
    for _, shard in draws.sort_values("position").groupby("shard"):
        assert shard.position.tolist() == list(range(len(shard)))
        assert shard["size"].sum() == pytest.approx(
            mix.taken.sum() / draws.shard.nunique(), rel=0.25
        )
        assert (
            shard.source.nunique() > 10
            and (shard.source != shard.source.shift()).mean() > 0.8
        )


def test_packing_preserves_token_count_with_little_padding(session, sample_dir):
    pieces = queries.packed_pieces(session, sample_dir).toPandas()
    assert (
        pieces.n_tokens.sum()
        == run_sql(statements.SOURCE_TARGETS_SQL, sample_dir)["size"].sum()
    )
    assert (
        pieces.n_tokens.sum()
        > 0.995 * pieces.groupby("sequence_id").capacity.first().sum()
    )


def test_language_model_beats_baseline_on_held_out_texts(session, sample_dir):
    scores = queries.language_model_scores(session, sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_quality_classifier_held_out_accuracy(session, sample_dir):
    scores = (
        queries.quality_scores(session, sample_dir)
        .toPandas()
        .merge(run_sql("FROM labels", sample_dir))
    )
    assert (scores.predicted == scores.quality)[scores.held_out].mean() > 0.95


def test_language_id_held_out_accuracy(session, sample_dir):
    predictions = (
        queries.predicted_languages(session, sample_dir)
        .toPandas()
        .merge(run_sql("FROM documents", sample_dir))
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
