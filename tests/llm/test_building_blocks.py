"""Check word hashing, counting, duplicate indexing, array merging and connected components against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersight.llm import counts, merging
from ordersight.llm.components import connected_components
from ordersight.llm.frames import (
    with_duplicate_index,
    stage,
    stage_result,
    with_group_totals,
)
from ordersight.llm.text import word_count
from ordersight.llm.text_arrays import chunk_slices, hash_words
from ordersight.sources.storage import exists, local_table
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, tokens_of

TEXTS = st.lists(
    st.none()
    | st.text("aAbZz@[é😀 \t\r\x08\x0e\0", max_size=40)
    | st.text("aA", max_size=30),
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(0, 3))
def test_hashes_match_if_and_only_if_words_match(texts, offset):
    hashes = hash_words(pa.array(texts, pa.string())[offset:])
    expected = list(map(tokens_of, texts[offset:]))
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            hashes.values.tolist(),
            [word for words in expected for word in words],
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_word_count_matches_python_tokenizer(session):
    texts_df = local_table(
        session, [(text,) for text in EDGE_CASE_TEXTS], "text string"
    )
    assert_rows(
        texts_df.withColumn("n", word_count()),
        [(text, len(tokens_of(text))) for text in EDGE_CASE_TEXTS],
    )


def test_chunks_cover_all_texts_and_isolate_long_ones():
    texts = pa.array(["a", None, "b" * 2**20, "c", "d"])
    assert list(chunk_slices(texts)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_partial_counts_sum_to_exact_totals_under_memory_limit(monkeypatch):
    monkeypatch.setattr(counts, "_KEYS_IN_MEMORY", 64)
    rng = random.Random(1)
    batches = [
        pa.record_batch({"text": [" ".join(map(str, rng.choices(range(n), k=25)))]})
        for n in range(1, 90)
    ]
    actual = Counter()
    partial_counts = list(
        counts._iter_partial_counts(
            batches, lambda batch: hash_words(batch["text"]).values
        )
    )
    for keys, key_counts in partial_counts:
        actual.update(dict(zip(keys.tolist(), key_counts.tolist())))
    assert len(partial_counts) > 1
    assert actual == Counter(
        key for batch in batches for key in hash_words(batch["text"]).values.tolist()
    )


def test_duplicate_rows_get_consecutive_indexes(session):
    df = session.range(10_002).selectExpr("if(id < 10000, NULL, id) AS key")
    assert_rows(
        with_duplicate_index(df),
        [*((None, index) for index in range(10_000)), (10_000, 0), (10_001, 0)],
    )


def test_group_totals_avoid_partition_skew_on_hot_key(spark):
    isolated_session = spark.newSession()
    sql_conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
    }
    for setting, value in sql_conf.items():
        isolated_session.conf.set(f"spark.sql.{setting}", value)
    skewed_df = isolated_session.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    totals_df = with_group_totals(
        skewed_df, "key", F.count("*").alias("n"), spread_by=["id"]
    )
    actual = totals_df.select("n", F.spark_partition_id().alias("task")).collect()
    assert Counter(row.n for row in actual) == {3_000: 3_000, 1: 6_000}
    assert max(Counter(row.task for row in actual).values()) < 900


def test_merge_arrays_sums_across_multiple_tree_levels(session, monkeypatch):
    monkeypatch.setattr(merging, "_FAN_IN", 2)

    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() * 9_999, minlength=40_000)
            for batch in batches
        )

    merged = merging.merge_arrays(
        session.range(5, numPartitions=7),
        compute_histogram,
        np.zeros((2, 20_000), np.int64),
    )
    assert merged.shape == (2, 20_000) and merged.sum() == 5
    assert np.flatnonzero(merged).tolist() == [0, 9_999, 19_998, 29_997, 39_996]


def test_stage_result_deletes_intermediate_files(session):
    intermediate_files = []

    def build():
        intermediate_df = stage(session.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert stage_result(session, build).count() == 3
    assert intermediate_files and not any(
        exists(session, file) for file in intermediate_files
    )


def test_connected_components_handles_shuffled_chain_star_and_duplicate_edge(session):
    chain = random.Random(2).sample(range(24), 24)
    pairs = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (301, 300),
        (301, 300),
    ]
    edges_df = local_table(
        session, [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in [*range(101, 130), 200]),
        (301, 300),
    ]
    assert_rows(connected_components(edges_df), expected)
