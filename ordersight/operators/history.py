"""Point-in-time history: seller, product and category outcomes prior to each order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.numeric import total
from ordersight.operators.facts import DELIVERED, PURCHASED
from ordersight.operators.ordering import (
    SLICE,
    asc_nulls_last,
    running_totals,
    slice_count,
    with_slices,
)
from ordersight.operators.splits import TimeSplit, filter_reviewed
from ordersight.sources.storage import local_table

UNKNOWN_CATEGORY = "unknown"
ENTITY_KEYS = {"seller": "primary_seller_id", "product": "primary_product_id"}
SCOPES = {
    "global": [],
    "category": ["primary_category"],
    **{scope: [key] for scope, key in ENTITY_KEYS.items()},
}

# The fact columns that every history needs, in addition to its scope keys.
HISTORY_FACTS = ("order_id", PURCHASED, "bad_review", "is_late")
RESOLVED_FACTS = (
    *HISTORY_FACTS,
    *ENTITY_KEYS.values(),
    DELIVERED,
    "review_answer_timestamp",
)
SELLER_COUNTS = ("seller_n", "seller_bad_sum", "seller_late_n", "seller_late_sum")
PRODUCT_COUNTS = ("product_n", "product_bad_sum")

# Fields the audit holds in memory per order and entity: a sorted row, plus a hash table entry twice that size.
_AUDIT_FIELDS = 24


def purchase_sequence() -> list[Column | str]:
    """Return the history sort keys: purchase time with nulls last, then order id to break ties."""
    return [*asc_nulls_last(PURCHASED), "order_id"]


def fill_missing_category(orders: DataFrame) -> DataFrame:
    """Fill null categories with ``unknown``, which is then treated as a regular category."""
    return orders.fillna({"primary_category": UNKNOWN_CATEGORY})


def outcome_terms(
    bad_col: str = "bad_review", late_col: str = "is_late"
) -> dict[str, Column]:
    """Return one order's contribution to each count. A null outcome adds to neither numerator nor denominator."""
    flags = {
        "n": F.isnotnull(bad_col),
        "bad_sum": F.col(bad_col),
        "late_n": F.isnotnull(late_col),
        "late_sum": F.col(late_col),
    }
    return {term: flag.cast("int") for term, flag in flags.items()}


def _reset_null_key_counts(
    counts_df: DataFrame, scopes: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Set counts to null where the seller or product key is null, so those orders do not share a history."""
    return counts_df.withColumns(
        {
            f"{scope}_{term}": F.expr(f"if({key} IS NULL, NULL, {scope}_{term})")
            for scope, key in ENTITY_KEYS.items()
            if scope in scopes
            for term in terms
        }
    )


def with_prior_counts(
    facts: DataFrame,
    scopes: Sequence[str] = tuple(SCOPES),
    settled: Column | None = None,
) -> DataFrame:
    """Count the outcomes of the reviewed orders that come earlier in :func:`purchase_sequence`.

    For each scope this adds ``<scope>_n`` and ``<scope>_bad_sum`` for reviews, and ``<scope>_late_n`` and
    ``<scope>_late_sum`` for deliveries. Unreviewed orders receive counts but do not contribute to them.

    An outcome is counted from its order's purchase time, although it only becomes known days later;
    :func:`resolved_counts` has no such look-ahead.

    Args:
        facts: a materialized fact table.
        settled: marks orders at the start of the sequence that are counted but excluded from the result.
    """
    if "category" in scopes:
        facts = fill_missing_category(facts)
    is_reviewed = F.isnotnull("bad_review")
    terms = {
        term: F.when(is_reviewed, amount) for term, amount in outcome_terms().items()
    }
    scope_keys = {scope: SCOPES[scope] for scope in scopes}
    counts_df = running_totals(
        facts, purchase_sequence(), terms, scope_keys, settled=settled, stored=True
    )
    return _reset_null_key_counts(counts_df, scopes, list(terms))


def global_bad_rate(split: TimeSplit) -> Column:
    """Return the bad-review rate of all prior orders, or the training period's rate if there are none."""
    return F.coalesce(
        F.try_divide("global_bad_sum", "global_n"), F.lit(split.train_bad_rate)
    )


def global_late_rate(split: TimeSplit) -> Column:
    """Return the late rate of all prior deliveries, or the training period's rate if there are none."""
    return F.coalesce(
        F.try_divide("global_late_sum", "global_late_n"), F.lit(split.train_late_rate)
    )


def category_bad_rate(split: TimeSplit) -> Column:
    """Return the bad-review rate of the category's prior orders, or the global rate if there are none."""
    return F.coalesce(
        F.try_divide("category_bad_sum", "category_n"), global_bad_rate(split)
    )


def prior_baselines(facts: DataFrame, split: TimeSplit) -> DataFrame:
    """Return, for each reviewed order, the baselines that its seller and product rates are smoothed toward."""
    return with_prior_counts(filter_reviewed(facts), ["global", "category"]).select(
        "order_id",
        "primary_category",
        F.col("global_n").alias("n_earlier"),
        global_bad_rate(split).alias("global_bad_rate"),
        global_late_rate(split).alias("global_late_rate"),
        category_bad_rate(split).alias("category_bad_rate"),
    )


def resolved_counts(
    facts: DataFrame, entities: Sequence[str] = tuple(ENTITY_KEYS)
) -> DataFrame:
    """Like :func:`with_prior_counts` for reviewed orders, but count only outcomes known strictly before the purchase.

    This is an as-of join implemented as a running total: purchase, review and delivery events are stacked into
    one timeline, and the totals are read at each purchase event. ``facts`` must be materialized.
    """
    events = filter_reviewed(facts).selectExpr(
        "order_id",
        *[ENTITY_KEYS[entity] for entity in entities],
        # Bad timestamps can put an order's own outcome before its purchase, in which case it must be subtracted.
        f"if(review_answer_timestamp < {PURCHASED}, bad_review, NULL) AS own_bad",
        f"if({DELIVERED} < {PURCHASED}, is_late, NULL) AS own_late",
        f"""stack(3,
            0, {PURCHASED}, NULL, NULL,
            1, review_answer_timestamp, bad_review, NULL,
            2, {DELIVERED}, NULL, is_late
        ) AS (step, moment, bad, late)""",
    )
    is_purchase = F.col("step") == 0
    has_timestamp = F.isnotnull("moment")
    terms = outcome_terms("bad", "late")
    own_terms = outcome_terms("own_bad", "own_late")
    scope_keys = {scope: SCOPES[scope] for scope in entities}
    counts_df = running_totals(
        events.where(is_purchase | has_timestamp),
        ["moment", "step", "order_id"],
        terms,
        scope_keys,
        stored=True,
    )
    counts_excluding_self = {
        f"{scope}_{term}": F.when(
            has_timestamp, F.col(f"{scope}_{term}") - F.zeroifnull(own_terms[term])
        )
        for scope in scope_keys
        for term in terms
    }
    purchases = counts_df.where(is_purchase).withColumns(counts_excluding_self)
    return _reset_null_key_counts(purchases, entities, list(terms)).select(
        "order_id", *counts_excluding_self
    )


def history_audit(counts_df: DataFrame) -> DataFrame:
    """Report, per ``entity_type``, the orders checked and how often the prior count decreases between orders.

    Consecutive rows are compared within each slice and then across each entity's slice boundaries, so no single
    task processes all rows of an entity. ``counts_df`` must be materialized and have seller and product counts.
    """
    n_rows = counts_df.count()
    n_slices = slice_count(
        counts_df.sparkSession, n_rows, _AUDIT_FIELDS * len(ENTITY_KEYS)
    )
    sort_keys = purchase_sequence()
    stack_args = ", ".join(
        f"'{scope}', {key}, {scope}_n" for scope, key in ENTITY_KEYS.items()
    )
    unpivot_expr = (
        f"stack({len(ENTITY_KEYS)}, {stack_args}) AS (entity_type, entity_id, count)"
    )
    count = F.col("count")
    entity_cols = ["entity_type", "entity_id"]
    slice_window = Window.partitionBy(*entity_cols, SLICE).orderBy(*sort_keys)
    slice_stats = (
        with_slices(counts_df, sort_keys, n_rows, n_slices)
        .repartitionById(n_slices, SLICE)
        .selectExpr(SLICE, PURCHASED, "order_id", unpivot_expr)
        .where(F.isnotnull("entity_id"))
        .withColumns(
            {
                "before": F.lag(count).over(slice_window),
                "after": F.lead(count).over(slice_window),
            }
        )
        .groupBy(*entity_cols, SLICE)
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(count < F.col("before")).alias("n_falls"),
            F.max(F.when(F.isnull("before"), count)).alias("opening"),
            F.max(F.when(F.isnull("after"), count)).alias("closing"),
        )
    )
    decreases_at_boundary = F.col("opening") < F.lag("closing").over(
        Window.partitionBy(*entity_cols).orderBy(SLICE)
    )
    entity_types = local_table(
        counts_df.sparkSession,
        [(scope,) for scope in ENTITY_KEYS],
        "entity_type string",
    )
    audit_df = slice_stats.withColumn(
        "falls_at_seam", decreases_at_boundary
    ).unionByName(entity_types, allowMissingColumns=True)
    return audit_df.groupBy("entity_type").agg(
        total("n_orders").alias("n_orders"),
        (total("n_falls") + F.count_if("falls_at_seam")).alias("n_decreases"),
    )
