"""Model features, limited to what is known when an order is placed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import SMOOTHING_STRENGTH, smoothed_rate
from ordersight.functions.times import season
from ordersight.operators import history
from ordersight.operators.facts import DELIVERED, DISTANCE, PURCHASED
from ordersight.operators.splits import TimeSplit, with_split

ORDER_ATTRIBUTES = (
    "primary_category",
    "total_item_price",
    "total_freight_value",
    "primary_payment_type",
    "max_installments",
    "customer_state",
    DISTANCE,
    "estimated_delivery_days",
)
FEATURES = (
    *ORDER_ATTRIBUTES,
    "purchase_month",
    "purchase_season",
    "seller_bad_review_rate_smoothed",
    "seller_late_rate_smoothed",
    "seller_n_orders_to_date",
    "product_bad_review_rate_smoothed",
    "product_n_orders_to_date",
)
CATEGORICAL_FEATURES = (
    "primary_category",
    "primary_payment_type",
    "customer_state",
    "purchase_season",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
FEATURE_TABLE_COLUMNS = (
    "order_id",
    PURCHASED,
    "customer_unique_id",
    "split",
    "bad_review",
    *FEATURES,
)

# The fact columns that the features are derived from.
FEATURE_FACTS = (
    *history.HISTORY_FACTS,
    *history.ENTITY_KEYS.values(),
    "customer_unique_id",
    *ORDER_ATTRIBUTES,
)

# Fact columns that are known only after the purchase and must never be used as model inputs.
POST_OUTCOME_COLUMNS = (
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    DELIVERED,
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_answer_timestamp",
    "is_late",
    "days_late",
    "is_canceled_or_unavailable",
    "delivery_days",
    "has_review_comment",
    "bad_outcome_any",
)


class LeakageError(ValueError):
    """Raised when the feature table could leak information that was not known at purchase time."""


def seller_bad_rate(split: TimeSplit, strength: float = SMOOTHING_STRENGTH) -> Column:
    """Return the seller's prior bad-review rate, smoothed toward the global rate."""
    return smoothed_rate(
        F.col("seller_bad_sum"),
        F.col("seller_n"),
        history.global_bad_rate(split),
        strength,
    )


def seller_late_rate(split: TimeSplit, strength: float = SMOOTHING_STRENGTH) -> Column:
    """Return the seller's prior late-delivery rate, smoothed toward the global rate."""
    return smoothed_rate(
        F.col("seller_late_sum"),
        F.col("seller_late_n"),
        history.global_late_rate(split),
        strength,
    )


def product_bad_rate(
    split: TimeSplit, strength: float | Column = SMOOTHING_STRENGTH
) -> Column:
    """Return the product's prior bad-review rate, smoothed toward the category rate as most products sell rarely."""
    return smoothed_rate(
        F.col("product_bad_sum"),
        F.col("product_n"),
        history.category_bad_rate(split),
        strength,
    )


def with_calendar_features(orders: DataFrame) -> DataFrame:
    """Add the month of the year and the season of the purchase."""
    return orders.withColumns(
        {
            "purchase_month": F.month(PURCHASED),
            "purchase_season": season(F.col(PURCHASED)),
        }
    )


def with_features(
    facts: DataFrame,
    split: TimeSplit,
    seller_strength: float = SMOOTHING_STRENGTH,
    product_strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Add calendar and history features to every order in a materialized fact table, reviewed or not.

    The result still contains outcomes; :func:`training_rows` and :func:`unreviewed_rows` select the safe columns.
    """
    features_df = with_features_from_counts(
        history.with_prior_counts(facts), split, seller_strength, product_strength
    )
    return features_df.select(
        *facts.columns, *[name for name in FEATURES if name not in ORDER_ATTRIBUTES]
    )


def with_features_from_counts(
    counts_df: DataFrame,
    split: TimeSplit,
    seller_strength: float = SMOOTHING_STRENGTH,
    product_strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Add calendar and history features to orders that already have outcome counts for all scopes."""
    history_df = counts_df.select(
        "*",
        seller_bad_rate(split, seller_strength).alias(
            "seller_bad_review_rate_smoothed"
        ),
        seller_late_rate(split, seller_strength).alias("seller_late_rate_smoothed"),
        F.col("seller_n").alias("seller_n_orders_to_date"),
        product_bad_rate(split, product_strength).alias(
            "product_bad_review_rate_smoothed"
        ),
        F.col("product_n").alias("product_n_orders_to_date"),
    )
    return with_calendar_features(history_df)


def training_rows(features_df: DataFrame, split: TimeSplit) -> DataFrame:
    """Return the feature table: reviewed orders with only their ids, purchase time, split, label and features."""
    return with_split(features_df, split.cutoff).select(*FEATURE_TABLE_COLUMNS)


def unreviewed_rows(features_df: DataFrame) -> DataFrame:
    """Return the features of orders that have no review yet."""
    return features_df.where(F.isnull("bad_review")).select("order_id", *FEATURES)


def check_column_leakage(
    df: DataFrame, allowed: Sequence[str] = FEATURE_TABLE_COLUMNS
) -> None:
    """Raise :class:`LeakageError` for any post-outcome column, even if allowed, or any column not in ``allowed``."""
    if leaked := [name for name in df.columns if name in POST_OUTCOME_COLUMNS]:
        raise LeakageError(
            f"Columns known only after the purchase: {', '.join(leaked)}"
        )
    if unexpected := [name for name in df.columns if name not in allowed]:
        raise LeakageError(
            f"Columns that are not allowed in the feature table: {', '.join(unexpected)}"
        )


def check_history_monotonic(features_df: DataFrame) -> None:
    """Raise :class:`LeakageError` if a seller's or product's order count ever decreases in a materialized table."""
    counts_df = features_df.withColumnsRenamed(
        {f"{scope}_n_orders_to_date": f"{scope}_n" for scope in history.ENTITY_KEYS}
    )
    if (
        violations := history.history_audit(counts_df)
        .where("n_decreases > 0")
        .collect()
    ):
        raise LeakageError(
            ", ".join(
                f"{row.entity_type} history falls {row.n_decreases} time(s)"
                for row in violations
            )
        )
