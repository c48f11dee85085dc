"""Tests for complaint labelling. All reviews, classifier responses and API keys are synthetic."""

import io
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersight import Marketplace, MissingInputError
from ordersight.complaints import hosted, replies, reviews
from ordersight.complaints.batches import BatchLabeller
from ordersight.complaints.keywords import KeywordLabeller
from ordersight.complaints.labels import get_latest_labels
from ordersight.complaints.reviews import MESSAGE_COLUMN
from ordersight.complaints.taxonomy import with_starter_taxonomy
from ordersight.jobs import labelling
from ordersight.operators.facts import order_facts
from ordersight.plans.complaints import queries
from ordersight.plans.statements import load_statement
from ordersight.sources.label_log import LabelLog
from ordersight.sources.schemas import SCHEMAS, ddl
from ordersight.sources.storage import local_table, materialize
from tests.comparison import assert_matches_sql, assert_rows, read_csv_folder

REVIEW_SCHEMA = f"order_id string, {MESSAGE_COLUMN} string"
LOG_SCHEMA = ddl(SCHEMAS["label_log"])

WELL_FORMED_RESPONSES = {
    '{"results": []}': {},
    ' \n{"note": {"x": [1]}, "results": [{"category_id": "03", "order_id": "a", "why": null}]}\t': {
        "a": 3
    },
    '{"results": [{"order_id": "a", "category_id": 1}, {"order_id": "a", "category_id": -2}]}': {
        "a": -2
    },
    '{"results": [{"order_id": "\\u0061", "category_id": 1, "category_id": 4}], "seal": [{}]}': {
        "a": 4
    },
    '{"results": [{"order_id": "a", "category_id": 3.0}, {"order_id": "b", "category_id": 1e0}]}': {
        "a": 3,
        "b": 1,
    },
    '{"results": [{"order_id": "a", "category_id": 9223372036854775807.00}]}': {
        "a": 2**63 - 1
    },
    '{"results": [1], "results": [{"order_id": "a", "category_id": 5}]}': {"a": 5},
}
MALFORMED_RESPONSES = [
    *(
        "",
        "null",
        "[]",
        "{}",
        '{"Results": []}',
        '{"results": null}',
        '{"results": {}}',
        '{"results": ""}',
    ),
    *(
        '{"results": [',
        '{"results": [],}',
        "{'results': []}",
        '```json\n{"results": []}\n```',
        '[{"results": []}]',
    ),
    *(
        '{"results": []} done',
        '{"results": []}]',
        '{"results": []}, {"seal": "0"}]',
        '{"results": []}{"results": []}',
    ),
    *[
        f'{{"results": [{element}]}}'
        for element in ("null", "1", '"a"', "[]", "{}", '{"order_id": "a"}')
    ],
    *[
        f'{{"results": [{{"order_id": {order_id}, "category_id": 1}}]}}'
        for order_id in ("null", "7", '["a"]')
    ],
    *[
        f'{{"results": [{{"order_id": "b", "category_id": 1}}, {{"order_id": "a", "category_id": {category}}}]}}'
        for category in (
            *(
                "null",
                "true",
                "2.5",
                "03",
                "NaN",
                '""',
                '"-1"',
                '"3 "',
                '"3\\n"',
                '"３"',
                "[1]",
                '"3.0"',
            ),
            *("10000000000000000000.0", "1e19", "25e-1", "3.00000000000000000001"),
        )
    ],
]


def make_response(**categories) -> str:
    return json.dumps(
        {
            "results": [
                {"order_id": key, "category_id": value}
                for key, value in categories.items()
            ]
        }
    )


def test_keyword_labeller_ranks_by_distinct_matches_then_lowest_id(spark, awkward):
    expected = {
        "Atrasou, atrasou, ATRASOU; trincado e não liga": (4, 2),
        "frágil e faltou": (2, 1),
        "veio a+b (c)!": (3, 1),
        "fragil, desfaltou, nunca  chegou": (8, 0),
        "x" * 20_000 + " horrível": (8, 1),
    }
    labeller = KeywordLabeller.from_taxonomy(awkward["complaint_taxonomy"])
    labelled_df = labeller(
        local_table(
            spark, [(message,) for message in expected], f"{MESSAGE_COLUMN} string"
        )
    )
    assert_rows(labelled_df, [(message, *label) for message, label in expected.items()])


def test_recorded_responses_are_parsed_strictly(spark):
    rows = [
        (response, response)
        for response in [*WELL_FORMED_RESPONSES, *MALFORMED_RESPONSES, None]
    ]
    calls = replies.parse_replies(
        local_table(spark, rows, "text string, reply string")
    ).collect()
    parsed = {text: None if labels is None else dict(labels) for text, labels in calls}
    assert parsed == WELL_FORMED_RESPONSES | dict.fromkeys([*MALFORMED_RESPONSES, None])


def test_live_responses_are_parsed_like_recorded_responses():
    assert {
        response: hosted.parse_response(response) for response in WELL_FORMED_RESPONSES
    } == WELL_FORMED_RESPONSES
    for response in MALFORMED_RESPONSES:
        with pytest.raises((ValueError, LookupError, TypeError)):
            hosted.parse_response(response)


def test_validation_returns_one_status_per_requested_review(spark, tmp_path):
    calls = [
        (1, 1, 1, ["a", "b"], "cut off"),
        (
            2,
            1,
            2,
            ["a", "b", "c", "d", None, "a"],
            make_response(a=2, b=9, d=10**39, x=10**30, y=-(10**2_000), z=3),
        ),
        (3, 1, 2, ["a"], make_response(a=5, c=5)),
        (4, 2, 1, ["a"], None),
    ]
    labels_df = labelling.validate_replies(
        local_table(spark, calls, ddl(SCHEMAS["classifier_calls"])), str(tmp_path)
    )
    invalid_rows = [
        (1, "b", 0, "out_of_range"),
        (1, "c", 0, "missing"),
        (1, "d", 0, "out_of_range"),
        (2, "a", 0, "failed"),
    ]
    assert_rows(labels_df, [(1, "a", 2, "ok"), *invalid_rows])
    expected_report = {
        "n_calls": "4",
        "n_malformed_calls": "2",
        "n_reviews": "5",
        "n_uncategorized": "4",
    }
    assert read_csv_folder(tmp_path / "reply_report") == [expected_report]


def test_failed_batches_retry_once_and_stored_labels_are_not_recomputed(
    spark, tmp_path
):
    call_log = tmp_path / "calls"

    def classifier(batch: list[dict]) -> dict:
        behaviour = batch[0][MESSAGE_COLUMN]
        with call_log.open("a") as log_file:
            log_file.write(f"{behaviour} ")
        if behaviour == "broken" or (
            behaviour == "flaky" and call_log.read_text().count("flaky") == 1
        ):
            raise ConnectionError
        return (
            {"4": 9, "6": True, "7": "3", "z": 1}
            if behaviour == "sloppy"
            else {row["order_id"]: 5 for row in batch}
        )

    behaviours = ["broken"] * 2 + ["flaky"] * 2 + ["sloppy"] * 4 + ["fine"]
    pending_df = local_table(
        spark,
        [(str(n), behaviour) for n, behaviour in enumerate(behaviours)],
        REVIEW_SCHEMA,
    )
    labels_df = labelling.store_labels(
        pending_df, BatchLabeller(classifier, batch_size=2), str(tmp_path)
    )
    expected = list(
        zip(
            "012345678",
            "002244668",
            [2, 2, 2, 2, 1, 1, 1, 1, 1],
            [0, 0, 5, 5, 0, 0, 0, 0, 5],
        )
    )
    assert_rows(labels_df, expected)
    assert_rows(labels_df, expected)
    assert Counter(call_log.read_text().split()) == {
        "broken": 2,
        "flaky": 2,
        "sloppy": 2,
        "fine": 1,
    }


def test_batches_are_nearly_full_regardless_of_input_partitioning(spark):
    reviews_df = spark.range(10_000, numPartitions=400).selectExpr(
        "string(id) AS order_id"
    )
    labels = BatchLabeller(lambda batch: {}, max_parallel_calls=4_000)(
        reviews_df
    ).collect()
    batch_sizes = Counter(row.batch_key for row in labels)
    assert len({row.order_id for row in labels}) == len(labels) == 10_000
    assert max(batch_sizes.values()) == 40 and len(labels) / len(batch_sizes) > 35


def test_hosted_classifier_sends_untruncated_reviews_with_taxonomy(
    awkward, monkeypatch
):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": make_response(a=4)}}]})
        )

    monkeypatch.setenv(hosted.API_KEY_ENV_VAR, "made-up-key")
    prompt = hosted.build_system_prompt(awkward["complaint_taxonomy"])
    classifier = hosted.HostedClassifier(
        "https://service.invalid/chat", "some-model", prompt, open_url=fake_urlopen
    )
    message = 'não "liga"\n' * 2_000
    assert classifier([{"order_id": "a", MESSAGE_COLUMN: message}]) == {"a": 4}

    (request,) = requests
    system_content, user_content = (
        turn["content"] for turn in json.loads(request.data)["messages"]
    )
    assert request.get_header("Authorization") == "Bearer made-up-key"
    assert all(
        f"{category_id}: kind {category_id}" in system_content
        for category_id in range(1, 9)
    )
    assert json.loads(user_content) == [{"order_id": "a", "text": message}]


def test_interrupted_run_resumes_without_reclassifying_reviews(
    spark, awkward, awkward_dir, tmp_path
):
    keyword_labeller = KeywordLabeller.from_taxonomy(awkward["complaint_taxonomy"])
    classified_ids = []
    chunks_left = [1]

    def labeller(chunk_df):
        if not chunks_left[0]:
            raise InterruptedError
        chunks_left[0] -= 1
        classified_ids.extend(row.order_id for row in chunk_df.collect())
        return keyword_labeller(chunk_df)

    def run_labelling():
        return labelling.label_complaints(
            awkward, str(tmp_path), labeller, reviews_per_append=35
        )

    def read_log_files() -> dict:
        return {
            file.name: file.read_bytes()
            for file in (tmp_path / "label_log").glob("*/*.json")
        }

    with pytest.raises(InterruptedError):
        run_labelling()
    partial_log, chunks_left[0] = read_log_files(), 99
    labelled_df = run_labelling()
    assert_matches_sql(labelled_df, load_statement("complaint_labelling"), awkward_dir)
    assert sorted(classified_ids) == sorted(
        row.order_id for row in labelled_df.where("NOT from_log").collect()
    )
    complete_log = read_log_files()
    assert partial_log.items() < complete_log.items()

    chunks_left[0] = 0
    assert_matches_sql(
        run_labelling(), load_statement("complaint_labelling"), awkward_dir
    )
    assert read_log_files() == complete_log
    row_counts = {
        folder.name: len(read_csv_folder(folder)) for folder in tmp_path.iterdir()
    }
    assert row_counts["review_categories"] == labelled_df.count()
    assert (
        row_counts["category_examples"] == 3 * row_counts["category_distribution"] > 0
    )


@pytest.mark.parametrize("wave_size", [1, 7, 50, 999])
def test_chunk_ranges_match_requested_size(spark, wave_size):
    pending_df = spark.range(150, numPartitions=6).select(
        F.monotonically_increasing_id().alias("place")
    )
    row_ids = [row.place for row in pending_df.collect()]
    chunks = list(labelling._iter_chunk_ranges(pending_df, wave_size))
    sizes = [
        sum(first <= row_id <= last for row_id in row_ids) for first, last, _ in chunks
    ]
    expected = [min(wave_size, 150 - start) for start in range(0, 150, wave_size)]
    assert sizes == [size for _, _, size in chunks] == expected


def test_label_log_is_optional_and_starter_taxonomy_is_opt_in(spark, awkward, tmp_path):
    minimal_market = Marketplace(
        spark,
        market_orders=awkward["market_orders"],
        order_reviews=awkward["order_reviews"],
    )
    with pytest.raises(MissingInputError, match="complaint_taxonomy"):
        labelling.label_complaints(minimal_market, str(tmp_path))
    labelled = labelling.label_complaints(
        with_starter_taxonomy(minimal_market), str(tmp_path)
    ).collect()
    assert {row.from_log for row in labelled} == {False}
    assert {"Overdue", "No reason"} < {row.category_name for row in labelled}


def test_label_log_ignores_uncommitted_append_and_blank_lines(spark, tmp_path):
    log = LabelLog(spark, str(tmp_path))
    log.begin(local_table(spark, [(9, "b", 0)], LOG_SCHEMA))
    record = '\n{"log_seq":4,"order_id":"a","category_id":1,"imported":true}\n  \n\n'
    (tmp_path / "000000" / "spaced.json").write_text(record)
    (tmp_path / "000001").mkdir()
    (tmp_path / "000001" / "unfinished.json").write_text(record[:30])

    log.append(local_table(spark, [("c", 2)], "order_id string, category_id bigint"))
    records = sorted(log.read().collect())
    assert [record[1:] for record in records] == [
        ("a", 1, True),
        ("b", 0, True),
        ("c", 2, False),
    ]


def test_label_log_reads_only_snapshot_and_later_segments(spark, tmp_path):
    def append_labels(**labels: int) -> None:
        log.append(
            local_table(
                spark, list(labels.items()), "order_id string, category_id bigint"
            )
        )

    log = LabelLog(spark, str(tmp_path), compact_after=3)
    log.begin(local_table(spark, [(9, "a", 1), (4, "a", 2), (5, "b", 3)], LOG_SCHEMA))
    append_labels(b=4, c=5)
    original_files = {file: file.read_bytes() for file in tmp_path.glob("*/*.json")}
    (tmp_path / "snapshots" / "000002").mkdir(parents=True)
    append_labels()
    append_labels(c=6)

    assert {
        file.split(f"{tmp_path}/")[1].rpartition("/")[0]
        for file in log.read().inputFiles()
    } == {
        "snapshots/000003",
        "000003",
    }
    for log_df in (log.read(), log.history()):
        assert_rows(
            get_latest_labels(log_df),
            [("a", 1, True), ("b", 4, False), ("c", 6, False)],
        )
    assert (log.read().count(), log.history().select("log_seq").distinct().count()) == (
        4,
        6,
    )
    assert all(file.read_bytes() == content for file, content in original_files.items())


def test_merge_labels_is_idempotent(spark, tmp_path):
    log_df = local_table(
        spark, [(1, "a", 1), (5, "a", 2), (2, "b", 3), (3, "c", 4)], LOG_SCHEMA
    )
    incoming_df = local_table(
        spark, [("a", 0), ("b", 3), ("d", 6)], "order_id string, category_id bigint"
    )
    expected = [
        ("a", 0, 2, "updated"),
        ("b", 3, 3, "unchanged"),
        ("c", 4, 4, "unchanged"),
        ("d", 6, None, "inserted"),
    ]
    for _ in range(2):
        assert_rows(
            labelling.merge_labels(log_df, incoming_df, str(tmp_path)), expected
        )


def test_text_model_predicts_holdout_of_latest_logged_labels(spark, sample_dir):
    rows = (
        queries.complaint_text_model(spark, sample_dir).toPandas().set_index("order_id")
    )
    log = Marketplace(spark, sample_dir)["label_log"].toPandas()
    labelled = rows[rows.logged_category_id.between(1, 8)].join(
        log.groupby("order_id").log_seq.max()
    )
    test_set = labelled.nlargest(len(labelled) // 5, "log_seq")

    assert rows.split.value_counts().to_dict() == {
        "train": len(labelled) - len(test_set),
        "test": len(test_set),
        "unlabelled": len(rows) - len(labelled),
    }
    assert set(test_set.split) == {"test"}
    assert rows.predicted_category_id.between(1, 8).all()
    assert (
        test_set.predicted_category_id == test_set.logged_category_id
    ).mean() >= 0.65


def test_text_model_defaults_to_no_reason_without_training_data(spark, one_order_dir):
    assert_rows(
        queries.complaint_text_model(spark, one_order_dir),
        [("a", "unlabelled", None, 8)],
    )


def test_routing_covers_all_bad_reviews_and_beats_majority_class_baseline(
    spark, sample_dir
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    rows = queries.silent_complaint_routing(spark, data_dir).toPandas()
    assert (
        len(rows)
        == order_facts(Marketplace(spark, data_dir), ["bad_review"])
        .where("bad_review")
        .count()
    )
    assert rows.predicted_category_id.between(1, 8).all()
    assert rows[rows.split == "silent"].logged_category_id.isna().all()
    test_set = rows[rows.split == "test"]
    baseline_accuracy = test_set.logged_category_id.value_counts(normalize=True).max()
    assert (
        test_set.predicted_category_id == test_set.logged_category_id
    ).mean() > baseline_accuracy + 0.05
    routing_category = rows.logged_category_id.where(
        rows.logged_category_id.between(1, 8), rows.predicted_category_id
    )
    assert ((rows.team == "logistics") == (routing_category <= 3)).all()


def test_routing_defaults_to_support_without_training_data(spark, one_order_dir):
    assert_rows(
        queries.silent_complaint_routing(spark, one_order_dir),
        [("a", "unlabelled", None, 8, "support")],
    )


def test_sample_depends_on_seed_not_partitioning_or_row_order(
    spark, awkward, awkward_dir
):
    population = materialize(
        reviews.filter_on_time_complaints(
            order_facts(awkward, [*reviews.SAMPLE_COLUMNS, "is_late"])
        )
    )
    population = population.drop("is_late")
    sample = queries.on_time_complaint_sample(spark, awkward_dir).collect()
    assert len({row.order_id for row in sample}) == 40
    assert_rows(
        reviews.sample_reviews(
            population.repartition(7).sortWithinPartitions(F.desc("order_id"))
        ),
        sample,
    )
    assert set(reviews.sample_reviews(population, seed=1).collect()) != set(sample)
