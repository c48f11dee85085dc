"""Bad order outcome flags. Null is distinct from false, so that each rate has its own denominator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BAD_SCORE = 2
# Statuses of orders that will never be fulfilled.
CANCELED_STATUSES = ("canceled", "unavailable")


def bad_review() -> Column:
    """Flag one- and two-star reviews; null if the score is missing."""
    return F.col("review_score") <= MAX_BAD_SCORE


def is_late() -> Column:
    """Flag orders delivered after the estimated date; null until delivery, false if there is no estimate."""
    delivered_at = F.col("order_delivered_customer_date")
    return F.when(
        delivered_at.isNotNull(),
        (delivered_at > F.col("order_estimated_delivery_date")).eqNullSafe(True),
    )


def is_canceled() -> Column:
    """Flag canceled or unavailable orders; false if the status is null."""
    return F.col("order_status").isin(*CANCELED_STATUSES).eqNullSafe(True)


def any_bad_outcome() -> Column:
    """Flag orders that are badly reviewed, late or canceled, treating null as false."""
    return (bad_review() | is_late() | is_canceled()).eqNullSafe(True)
