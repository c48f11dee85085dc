"""Label negative reviews with a complaint category, avoiding duplicate calls to the paid classifier."""

import logging
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.complaints import analysis, replies
from ordersight.complaints.batches import (
    BatchLabeller,
    supports_call_checkpoints,
    recover_checkpointed_labels,
)
from ordersight.complaints.keywords import KeywordLabeller
from ordersight.complaints.labels import (
    get_latest_labels,
    get_pending_reviews,
    with_category_name,
)
from ordersight.complaints.reviews import REVIEW_FACT_COLUMNS, filter_negative_reviews
from ordersight.complaints.routing import ROUTING_FACT_COLUMNS, route_bad_reviews
from ordersight.operators.facts import order_facts
from ordersight.session import run_concurrently
from ordersight.sources.csv_files import write_csv
from ordersight.sources.keyed_table import KeyedTable
from ordersight.sources.label_log import LabelLog
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.sorted_tables import KeyFilter
from ordersight.sources.storage import (
    OwnedFolders,
    exists,
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

# Takes reviews and returns one row for each, with ``order_id`` and ``category_id``. The keyword, text-model and
# batch labellers in ``ordersight.complaints`` all implement this interface.
Labeller = Callable[[DataFrame], DataFrame]

REVIEWS_PER_APPEND = 1_000_000

logger = logging.getLogger(__name__)


def label_pending(
    reviews: DataFrame,
    log: LabelLog,
    labeller: Labeller,
    reviews_per_append: int | None = None,
) -> int:
    """Label the reviews that are not yet in the log, and return their count.

    Labels are appended in chunks of at most ``reviews_per_append`` (one million by default). An interruption loses at
    most one chunk, or only the in-flight calls for a :class:`BatchLabeller`: its calls are checkpointed with the log
    until their chunk is appended, and the next run starts by recovering them. Where checkpointing is unsupported,
    its chunk size defaults to one round of concurrent calls.
    """
    spark = reviews.sparkSession
    is_batch_labeller = isinstance(labeller, BatchLabeller)
    lacks_checkpoints = is_batch_labeller and not supports_call_checkpoints(
        spark, log.path
    )
    chunk_size = reviews_per_append or (
        labeller.reviews_under_way if lacks_checkpoints else REVIEWS_PER_APPEND
    )
    if chunk_size < 1:
        raise ValueError("reviews_per_append must be positive.")
    if exists(spark, _get_call_checkpoint_path(log)):
        log.append(recover_checkpointed_labels(spark, _get_call_checkpoint_path(log)))
    with scratch_scope(spark):
        pending = materialize(
            get_pending_reviews(reviews, log.read()).withColumn(
                "place", F.monotonically_increasing_id()
            )
        )
        n_logged = 0
        for first_id, last_id, n_reviews in _iter_chunk_ranges(pending, chunk_size):
            chunk = pending.where(F.col("place").between(first_id, last_id)).drop(
                "place"
            )
            if is_batch_labeller:
                _append_with_checkpoints(chunk, log, labeller)
            else:
                log.append(labeller(chunk))
            n_logged += n_reviews
            logger.info("Logged the labels of %d reviews.", n_logged)
    return n_logged


def _get_call_checkpoint_path(log: LabelLog) -> str:
    """Return the call checkpoint path for the log's next segment. Committing that segment makes it obsolete."""
    return f"{log.path}/calls/{log.n_segments():06d}"


def _append_with_checkpoints(
    chunk: DataFrame, log: LabelLog, labeller: BatchLabeller
) -> None:
    checkpoint_path = _get_call_checkpoint_path(log)
    owned_folders = OwnedFolders(log.spark)
    if not exists(log.spark, checkpoint_path):
        owned_folders.add(checkpoint_path)
    log.append(labeller(chunk, checkpoint_path))
    owned_folders.remove([checkpoint_path])


def _iter_chunk_ranges(
    pending: DataFrame, chunk_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the inclusive row ID (``place``) bounds and the row count of each chunk.

    Row IDs are consecutive within each partition, with the partition ID in the upper bits. Each chunk is therefore
    an ID range that Parquet statistics can locate without a full scan.
    """
    partition_ranges = (
        pending.groupBy(F.shiftright("place", 33))
        .agg(F.min("place"), F.max("place") + 1)
        .collect()
    )
    first_id = n_rows = 0
    for _, start, end in sorted(partition_ranges):
        while end - start >= chunk_size - n_rows:
            start += chunk_size - n_rows
            yield first_id, start - 1, chunk_size
            first_id, n_rows = start, 0
        n_rows += end - start
    if n_rows:
        yield first_id, end - 1, n_rows


def label_complaints(
    market: Marketplace,
    folder: str,
    labeller: Labeller | None = None,
    reviews_per_append: int | None = None,
) -> DataFrame:
    """Label every negative review, using keywords by default and resuming from ``<folder>/label_log``.

    The log is initialized from the marketplace's ``label_log``, if present; ``from_log`` flags those imported
    labels. Writes ``review_categories``, ``category_distribution`` and ``category_examples`` as CSV.
    Returns the ``review_categories`` rows, backed by the only intermediate table retained after the job.
    """
    taxonomy = market.require("market_orders", "order_reviews", "complaint_taxonomy")[
        "complaint_taxonomy"
    ]
    log = LabelLog(market.spark, f"{folder}/label_log")
    if "label_log" in market:
        log.begin(market["label_log"])
    result_path = f"{create_scratch_folder(market.spark)}/rows"
    with scratch_scope(market.spark):
        reviews = materialize(
            filter_negative_reviews(order_facts(market, REVIEW_FACT_COLUMNS))
        )
        label_pending(
            reviews,
            log,
            labeller or KeywordLabeller.from_taxonomy(taxonomy),
            reviews_per_append,
        )
        labels = get_latest_labels(log.read()).withColumnRenamed("imported", "from_log")
        labelled = write_table(
            with_category_name(reviews.join(labels, "order_id"), taxonomy), result_path
        )

    complaints = labelled.drop("category_name")
    tables = {
        "review_categories": labelled,
        "category_distribution": analysis.complaint_distribution(complaints, taxonomy),
        "category_examples": analysis.complaint_examples(complaints, taxonomy),
    }
    writes = {
        name: partial(write_csv, table, f"{folder}/{name}")
        for name, table in tables.items()
    }
    run_concurrently(market.spark, writes)
    return labelled


def write_routed_orders(market: Marketplace, folder: str) -> DataFrame:
    """Overwrite ``routed_orders`` with the team assigned to each bad review, with or without text."""
    with scratch_scope(market.spark):
        routed = route_bad_reviews(
            order_facts(market, ROUTING_FACT_COLUMNS), market["label_log"]
        )
        return write_table(routed, f"{folder}/routed_orders")


def store_labels(reviews: DataFrame, labeller: Labeller, folder: str) -> DataFrame:
    """Label all ``reviews`` once and write the ``labels``, so that later reads do not call the classifier again."""
    with scratch_scope(reviews.sparkSession):
        return write_table(labeller(materialize(reviews)), f"{folder}/labels")


def validate_replies(calls: DataFrame, folder: str) -> DataFrame:
    """Validate recorded classifier replies, writing ``checked_labels`` and a ``reply_report`` error summary."""
    with scratch_scope(calls.sparkSession):
        parsed = materialize(replies.parse_replies(calls))
        labels = write_table(
            replies.validate_labels(parsed), f"{folder}/checked_labels"
        )
        report = write_csv(
            replies.reply_report(parsed, labels), f"{folder}/reply_report"
        ).first()
    logger.info(
        "Of %d calls, %d were malformed. Of %d reviews, %d are left uncategorized.",
        *report,
    )
    return labels


def merge_labels(log: DataFrame, incoming: DataFrame, folder: str) -> DataFrame:
    """Upsert ``incoming`` labels, one per order, into the ``current_labels`` table and return it.

    The table is initialized from the compacted ``log``. ``previous_category_id`` and ``change_type`` compare each
    label with the logged one. Only changed labels are written, so the merge is idempotent.
    """
    table = KeyedTable(log.sparkSession, f"{folder}/current_labels", "order_id")
    logged = get_latest_labels(log).selectExpr(
        "order_id", "category_id", "category_id AS previous_category_id"
    )
    table.begin(logged, like=log)
    existing = table.read(keys=KeyFilter(incoming, "order_id")).withColumnRenamed(
        "category_id", "stored_id"
    )
    changed = incoming.join(existing, "order_id", "left").where(
        "NOT category_id <=> stored_id"
    )
    table.upsert(changed.select("order_id", "category_id", "previous_category_id"))
    change_type = (
        F.when(F.isnull("previous_category_id"), "inserted")
        .when(F.col("category_id") != F.col("previous_category_id"), "updated")
        .otherwise("unchanged")
    )
    return table.read().withColumn("change_type", change_type)
