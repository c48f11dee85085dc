"""Screen listing and seller traits not used by the model for an association with bad reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import weighted_std
from ordersight.functions.times import to_micros
from ordersight.operators.facts import PURCHASED
from ordersight.operators.joins import lookup, plan_salting
from ordersight.operators.ordering import running_totals
from ordersight.operators.splits import filter_reviewed
from ordersight.sources.storage import materialize

SELLER = "primary_seller_id"
PRODUCT = "primary_product_id"
TRAIT_FACTS = ("order_id", PURCHASED, "bad_review", SELLER, PRODUCT)
LISTING_TRAITS = (
    "product_weight_g",
    "product_photos_qty",
    "product_description_length",
)
SELLER_TRAITS = ("seller_tenure_days", "seller_catalog_size")

_MICROS_PER_DAY = 86_400_000_000


def order_traits(facts: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``bad_review`` and the product and seller traits for each reviewed order in the materialized ``facts``.

    Tenure is the number of whole days since the seller's first sale. Catalog size is the number of distinct products
    the seller sold strictly before the order. Listing traits missing from ``products`` are null.
    """
    listing_columns = [
        (F.col(name) if name in products.columns else F.lit(None)).cast("bigint")
        for name in LISTING_TRAITS
    ]
    listings = products.select("product_id", *listing_columns).toDF(
        PRODUCT, *LISTING_TRAITS
    )
    orders = lookup(
        filter_reviewed(facts),
        listings,
        PRODUCT,
        spread=plan_salting(facts, PRODUCT, "order_id", listings),
    )
    enriched = orders.join(_seller_traits(facts, items), "order_id", "left")
    return enriched.select("bad_review", *LISTING_TRAITS, *SELLER_TRAITS)


def _seller_traits(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute seller tenure and catalog size as of each purchase, using a running count of first product sales."""
    dated_orders = facts.dropna(subset=[PURCHASED]).withColumn(
        "moment", to_micros(F.col(PURCHASED))
    )
    line_items = items.select(
        "order_id", F.col("seller_id").alias(SELLER), "product_id"
    ).dropna(subset=[SELLER])
    sales = lookup(
        line_items, dated_orders.select("order_id", "moment"), "order_id", "inner"
    )
    first_product_sales = materialize(
        sales.groupBy(SELLER, "product_id").agg(F.min("moment").alias("moment"))
    )

    purchase_events = (
        filter_reviewed(dated_orders)
        .dropna(subset=[SELLER])
        .select("order_id", SELLER, "moment", F.lit(0).alias("debuts"))
    )
    new_product_events = first_product_sales.dropna().select(
        SELLER, "moment", F.lit(1).alias("debuts")
    )
    events = purchase_events.unionByName(new_product_events, allowMissingColumns=True)
    running_counts = running_totals(
        events,
        ["moment", "debuts"],
        {"catalog_size": F.col("debuts")},
        {"seller": [SELLER]},
        stored=True,
    )
    first_seller_sales = first_product_sales.groupBy(SELLER).agg(
        F.min("moment").alias("first_sale")
    )
    salting_plan = plan_salting(facts, SELLER, "order_id", first_product_sales)
    enriched = lookup(
        running_counts.where("debuts = 0"),
        first_seller_sales,
        SELLER,
        spread=salting_plan,
    )
    tenure = F.expr(f"(moment - first_sale) div {_MICROS_PER_DAY}")
    return enriched.withColumn("seller_tenure_days", tenure).select(
        "order_id", *SELLER_TRAITS
    )


def trait_bands(traits: DataFrame, n_bands: int = 5) -> DataFrame:
    """Compute the bad-review rate per quantile band of each trait, and the weighted standard deviation of the rates.

    Equal values share a band, so some bands may be absent. Band -1 holds orders with a null value and is excluded
    from ``weighted_std``.
    """
    unpivoted = traits.unpivot(
        "bad_review", traits.drop("bad_review").columns, "trait", "value"
    )
    counts = unpivoted.groupBy("trait", "value").agg(
        F.count("*").alias("n"), F.count_if("bad_review").alias("n_bad")
    )
    counts = materialize(
        counts.withColumn("n_known", F.when(F.isnotnull("value"), F.col("n")))
    )
    ranked = running_totals(
        counts,
        ["trait", "value"],
        {"n": F.col("n_known")},
        {"smaller": ["trait"]},
        stored=True,
    )
    # Safe to broadcast: there is only one row per trait.
    with_totals = ranked.join(
        F.broadcast(counts.groupBy("trait").agg(F.sum("n_known").alias("all_known"))),
        "trait",
    )
    band = F.expr(
        f"if(value IS NULL, -1, int({n_bands} * smaller_n div all_known))"
    ).alias("band")
    bands = with_totals.groupBy("trait", band).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("n_orders"),
        (F.sum("n_bad") / F.sum("n")).alias("bad_review_rate"),
    )
    rate, weight = (
        F.when(F.col("band") >= 0, F.col(name))
        for name in ("bad_review_rate", "n_orders")
    )
    per_trait = bands.groupBy("trait").agg(
        F.collect_list(F.struct(*bands.columns)).alias("bands"),
        weighted_std(rate, weight).alias("weighted_std"),
    )
    return per_trait.select(F.inline("bands"), "weighted_std")
