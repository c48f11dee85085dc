"""Tests for classifier call checkpointing and concurrency limits, using fake classifiers and responses."""

import os
import threading
import time
from collections import Counter
from itertools import accumulate

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from ordersight.complaints import batches, call_folder
from ordersight.complaints.batches import BatchLabeller, recover_checkpointed_labels
from ordersight.complaints.call_folder import CallCheckpointStore
from ordersight.jobs import labelling
from ordersight.sources.label_log import LabelLog
from tests.comparison import assert_rows
from tests.measuring import measured


def make_reviews(spark, n_reviews: int):
    return spark.range(n_reviews).selectExpr("lpad(id, 5, '0') AS order_id")


def make_recording_classifier(call_log, crash_marker=None):
    """Build a classifier that logs the order IDs it labels. One batch kills the worker while ``crash_marker`` exists."""

    def classifier(batch: list[dict]) -> dict:
        order_ids = [review["order_id"] for review in batch]
        if crash_marker and crash_marker.exists() and "00130" in order_ids:
            time.sleep(3)
            os._exit(1)
        with call_log.open("a") as log_file:
            log_file.write(" ".join(order_ids) + "\n")
        return dict.fromkeys(order_ids, 3)

    return classifier


def test_completed_calls_are_not_repeated_after_worker_crash(spark, tmp_path):
    call_log = tmp_path / "answered"
    crash_marker = tmp_path / "fuse"
    log = LabelLog(spark, f"{tmp_path}/the log")
    labeller = BatchLabeller(
        make_recording_classifier(call_log, crash_marker), max_batches_per_task=5
    )
    pending_df = make_reviews(spark, n_reviews := 5 * labeller.reviews_under_way)
    crash_marker.touch()
    with pytest.raises(Py4JJavaError):
        labelling.label_pending(pending_df, log, labeller)
    n_classified = len(call_log.read_text().split())
    assert 120 <= n_classified < n_reviews and not log.exists()

    crash_marker.unlink()
    assert (
        labelling.label_pending(pending_df, log, labeller) <= n_reviews - n_classified
    )
    records = log.read().collect()
    assert sorted(call_log.read_text().split()) == sorted(
        row.order_id for row in records
    )
    assert (
        len({row.order_id for row in records})
        == len({row.log_seq for row in records})
        == n_reviews
    )
    assert {row.category_id for row in records} == {3}
    assert [folder.name for folder in (tmp_path / "the log" / "calls").iterdir()] == [
        "000000"
    ]


def test_task_rerun_repeats_only_calls_with_truncated_checkpoints(spark, tmp_path):
    call_log = tmp_path / "answered"
    checkpoint_dir = tmp_path / "calls"
    labels_df = BatchLabeller(make_recording_classifier(call_log))(
        make_reviews(spark, 200), str(checkpoint_dir)
    )
    first_run_rows = labels_df.collect()
    checkpoint_file = next(checkpoint_dir.glob("receipts/*.json"))
    checkpoint_file.write_bytes(checkpoint_file.read_bytes()[:-9])
    assert_rows(labels_df, first_run_rows)
    assert len(call_log.read_text().splitlines()) == 5 + 1

    checkpoint_file.write_bytes(checkpoint_file.read_bytes()[:-9])
    assert len(recover_checkpointed_labels(spark, str(checkpoint_dir)).collect()) == 160
    with pytest.raises(Exception, match="taken over"):
        labels_df.collect()


def test_spark_job_count_is_constant_when_reviews_grow_tenfold(spark, tmp_path):
    labeller = BatchLabeller(lambda batch: {}, max_parallel_calls=4)
    job_counts = []
    for n_reviews in (1_600, 16_000):
        log = LabelLog(spark, f"{tmp_path}/{n_reviews}")
        with measured(spark) as metrics:
            assert (
                labelling.label_pending(make_reviews(spark, n_reviews), log, labeller)
                == n_reviews
            )
        assert (log.n_segments(), log.read().count()) == (1, n_reviews)
        job_counts.append(metrics.n_jobs)
    assert job_counts[0] == job_counts[1] < 20


def test_enforces_both_max_parallel_calls_and_max_batches_per_task(spark, tmp_path):
    def classifier(batch: list[dict]) -> dict:
        start = time.time()
        time.sleep(0.1)
        with (tmp_path / "calls").open("a") as log_file:
            log_file.write(
                f"{TaskContext.get().taskAttemptId()} {start} {time.time()}\n"
            )
        return {}

    labeller = BatchLabeller(
        classifier, batch_size=5, max_parallel_calls=2, max_batches_per_task=3
    )
    assert len(labeller(make_reviews(spark, 180)).collect()) == 180
    calls = [
        tuple(map(float, line.split()))
        for line in (tmp_path / "calls").read_text().splitlines()
    ]
    assert list(Counter(task_id for task_id, *_ in calls).values()) == [3] * 12
    concurrency_deltas = sorted(
        [(start, 1) for _, start, _ in calls] + [(end, -1) for *_, end in calls]
    )
    assert max(accumulate(delta for _, delta in concurrency_deltas)) <= 2


def test_permit_lease_renews_while_held_and_expires_when_abandoned(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(call_folder, "LEASE_SECONDS", 0.9)
    (tmp_path / "permits").mkdir()
    (tmp_path / "permits" / "lost").touch()
    store = CallCheckpointStore(f"file:{tmp_path}")
    permit_acquired = threading.Event()
    start = time.time()

    def acquire_permit() -> None:
        with store.permit(1):
            permit_acquired.set()

    with store.permit(1):
        assert time.time() - start > 0.8
        threading.Thread(target=acquire_permit).start()
        assert not permit_acquired.wait(2)
    assert permit_acquired.wait(10)


def test_appends_after_each_chunk_when_tasks_cannot_access_checkpoint_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "qualified", lambda _, path: f"unknown://host{path}")
    log = LabelLog(spark, str(tmp_path))
    labeller = BatchLabeller(lambda batch: {}, max_parallel_calls=2)
    assert labelling.label_pending(make_reviews(spark, 100), log, labeller) == 100
    assert (log.n_segments(), log.read().count()) == (2, 100)
