"""Queries for review text, complaint labelling and label analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.complaints import labels, replies, reviews, text_model
from ordersight.complaints.keywords import KeywordLabeller
from ordersight.jobs import labelling
from ordersight.operators.facts import PURCHASED, filter_to_orders, order_facts
from ordersight.plans.inputs import facts
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import materialize, create_scratch_folder


def _load_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace(spark, data_dir)["complaint_taxonomy"]


def _load_label_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace(spark, data_dir)["label_log"]


def _load_complaints(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return labels.get_labelled_complaints(
        facts(spark, data_dir, *reviews.REVIEW_FACT_COLUMNS, *columns),
        _load_label_log(spark, data_dir),
    )


def negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose latest review has a bad score and a non-blank message."""
    return reviews.filter_negative_reviews(
        facts(spark, data_dir, *reviews.REVIEW_FACT_COLUMNS)
    )


def pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative reviews that have no logged label and still need classification."""
    return labels.get_pending_reviews(
        negative_reviews(spark, data_dir), _load_label_log(spark, data_dir)
    )


def on_time_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent words in bad reviews not explained by late delivery."""
    return reviews.get_top_words(
        reviews.filter_on_time_complaints(
            facts(spark, data_dir, *reviews.REVIEW_FACT_COLUMNS, "is_late")
        )
    )


def on_time_complaint_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 40 bad reviews not explained by late delivery."""
    market = Marketplace(spark, data_dir)
    sampled_reviews = reviews.sample_reviews(
        reviews.filter_on_time_complaints(
            order_facts(market, [*reviews.REVIEW_FACT_COLUMNS, "is_late"])
        )
    )
    # Broadcast only the sampled order IDs, and limit the item and product lookups to those orders.
    orders = materialize(
        market["market_orders"].join(
            F.broadcast(sampled_reviews.select("order_id")), "order_id", "left_semi"
        )
    )
    return order_facts(filter_to_orders(market, orders), reviews.SAMPLE_COLUMNS)


def keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a complaint category to each negative review by matching taxonomy keywords."""
    labeller = KeywordLabeller.from_taxonomy(_load_taxonomy(spark, data_dir))
    return labeller(negative_reviews(spark, data_dir)).select(
        "order_id", "category_id", "n_hits"
    )


def complaint_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every negative review, resuming from the label log so that nothing is classified twice."""
    return labelling.label_complaints(
        Marketplace(spark, data_dir), create_scratch_folder(spark)
    )


def classifier_reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one validated label for each review sent to the external classifier."""
    return labelling.validate_replies(
        Marketplace(spark, data_dir)["classifier_calls"], create_scratch_folder(spark)
    )


def label_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge labels from recorded classifier calls into the logged labels and return the persisted current labels."""
    incoming_labels = replies.get_latest_batch_labels(
        classifier_reply_validation(spark, data_dir)
    )
    return labelling.merge_labels(
        _load_label_log(spark, data_dir), incoming_labels, create_scratch_folder(spark)
    )


def complaint_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each negative review with a model trained on the older logged labels."""
    return text_model.fit_and_predict(
        negative_reviews(spark, data_dir), _load_label_log(spark, data_dir)
    )


def silent_complaint_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every bad review to a team, inferring the complaint from order facts when there is no label."""
    return labelling.write_routed_orders(
        Marketplace(spark, data_dir), create_scratch_folder(spark)
    )


def complaint_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled complaints with each order's late flag, category, value and customer state."""
    order_columns = ("is_late", "primary_category", "order_value", "customer_state")
    complaints = _load_complaints(spark, data_dir, *order_columns).select(
        "order_id", "category_id", *order_columns
    )
    return labels.with_category_name(complaints, _load_taxonomy(spark, data_dir))
