"""Batch labelling with a caller-supplied classifier, such as a remote service."""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.complaints.call_folder import CLOSED, RECEIPTS, CallCheckpointStore
from ordersight.complaints.taxonomy import CATEGORY_IDS, UNCATEGORIZED
from ordersight.operators.ordering import with_rank
from ordersight.sources.storage import (
    exists,
    local_table,
    mark_committed,
    qualified,
    create_scratch_folder,
)

# Takes one batch of rows, each a dict keyed by column name, and returns a mapping of order id to category id.
# Raises if the batch fails. It runs on the executors, so it must be picklable.
Classifier = Callable[[list[dict]], Mapping[str, int]]

_LABEL_SCHEMA = "order_id string, batch_key string, attempts int, category_id bigint"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchLabeller:
    """Sends reviews to a classifier in batches and returns a label for every review.

    A failed batch is retried once. Reviews are labelled ``UNCATEGORIZED`` if both attempts fail or the returned
    category is missing or invalid. Each batch is checkpointed before the next one starts, so a retried task
    repeats only the in-flight call.

    Attributes:
        max_parallel_calls: maximum number of concurrent calls across all tasks; defaults to one per core.
        retry_delay: seconds to wait before the retry.
        call_delay: seconds that each task waits before a batch, to stay under a rate limit.
        max_batches_per_task: maximum number of batches assigned to one task.

    Checkpointing and the concurrency limit need storage that PyArrow can access; see
    :func:`supports_call_checkpoints`. On other storage, checkpointing is disabled and the limit is enforced by
    capping the number of tasks, regardless of how large each task becomes.
    """

    classifier: Classifier
    batch_size: int = 40
    max_parallel_calls: int | None = None
    retry_delay: float = 0.0
    call_delay: float = 0.0
    max_batches_per_task: int = 25

    @property
    def reviews_under_way(self) -> int:
        """Number of reviews in flight at maximum concurrency."""
        return self.batch_size * (
            self.max_parallel_calls
            or SparkSession.active().sparkContext.defaultParallelism
        )

    def __call__(self, reviews: DataFrame, folder: str | None = None) -> DataFrame:
        """Return ``order_id``, ``batch_key``, ``attempts`` and ``category_id`` for each review.

        ``reviews`` must be materialized. Checkpoints are written to a new ``folder``, by default a scratch folder.
        """
        spark = reviews.sparkSession
        n_reviews = max(reviews.count(), 1)
        task_size = self.batch_size * min(
            math.ceil(n_reviews / self.reviews_under_way), self.max_batches_per_task
        )
        n_tasks = math.ceil(n_reviews / task_size)
        folder = qualified(spark, folder or create_scratch_folder(spark))
        if not supports_call_checkpoints(spark, folder):
            logger.warning(
                "Tasks cannot write to %s, so a lost task repeats all its calls.",
                folder,
            )
            n_tasks = min(n_tasks, self.max_parallel_calls or n_tasks)
            folder = None
        # Partition by rank so that every batch but the last is full and a retried task builds the same batches.
        ranked = with_rank(reviews, ["order_id"], "_rank", stored=True)
        partition_id = F.expr(f"int((_rank - 1) div {task_size} % {n_tasks})")
        partitioned = (
            ranked.repartitionById(n_tasks, partition_id)
            .sortWithinPartitions("_rank")
            .drop("_rank")
        )
        return partitioned.mapInPandas(self._task(folder), _LABEL_SCHEMA)

    def _task(
        self, path: str | None
    ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Build the ``mapInPandas`` function as a closure that executors can run without importing this package."""
        classifier = self.classifier
        batch_size = self.batch_size
        max_calls = self.max_parallel_calls
        delays = self.call_delay, self.retry_delay

        def classify_with_retry(batch: list[dict], key: str) -> tuple[int, dict]:
            for attempt, delay in enumerate(delays, start=1):
                time.sleep(delay)
                try:
                    return attempt, dict(classifier(batch))
                except Exception as error:
                    last_error = error
            logging.getLogger("ordersight").warning(
                "Batch %s failed twice: %r", key, last_error
            )
            return attempt, {}

        def normalize_category(value: object) -> int:
            return (
                int(value)
                if pd.api.types.is_integer(value) and value in CATEGORY_IDS
                else UNCATEGORIZED
            )

        def label_batch(batch: list[dict], folder: CallCheckpointStore | None) -> dict:
            order_ids = [review["order_id"] for review in batch]
            if folder and (result := folder.receipt(order_ids)):
                return result
            if folder and folder.is_closed():
                raise InterruptedError("A later run has taken over this labelling.")
            attempts, predictions = classify_with_retry(batch, key=order_ids[0])
            categories = [
                normalize_category(predictions.get(order_id)) for order_id in order_ids
            ]
            result = {
                "order_id": order_ids,
                "batch_key": order_ids[0],
                "attempts": attempts,
                "category_id": categories,
            }
            if folder:
                folder.save(order_ids, result)
            return result

        def label_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            checkpoint_store = CallCheckpointStore(path) if path else None
            with (
                checkpoint_store.permit(max_calls)
                if checkpoint_store and max_calls
                else nullcontext()
            ):
                for batch in batched(
                    (review for chunk in chunks for review in chunk.to_dict("records")),
                    batch_size,
                ):
                    yield pd.DataFrame(label_batch(list(batch), checkpoint_store))

        return label_partition


def supports_call_checkpoints(spark: SparkSession, folder: str) -> bool:
    """Return whether tasks can checkpoint to ``folder``, which must be mounted or on storage configured for PyArrow."""
    try:
        CallCheckpointStore(qualified(spark, folder)).is_closed()
    except (ValueError, OSError):
        return False
    return True


def recover_checkpointed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Block further calls from an interrupted run and return its checkpointed ``order_id`` and ``category_id``."""
    mark_committed(spark, f"{folder}/{CLOSED}")
    if not exists(spark, path := f"{folder}/{RECEIPTS}"):
        return local_table(spark, [], "order_id string, category_id bigint")
    checkpoints = spark.read.json(
        path, "order_id array<string>, category_id array<bigint>", mode="DROPMALFORMED"
    )
    return checkpoints.select(F.inline(F.arrays_zip("order_id", "category_id")))
