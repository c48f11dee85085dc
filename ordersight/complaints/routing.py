"""Route complaints to teams, predicting the category of bad reviews that have no text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.complaints import taxonomy
from ordersight.complaints.reviews import REVIEW_FACT_COLUMNS, filter_negative_reviews
from ordersight.complaints.text_model import split_by_log_order
from ordersight.sources.storage import materialize

TEAM_CATEGORIES = {
    "logistics": (taxonomy.OVERDUE, taxonomy.SHORT_SHIPMENT, taxonomy.WRONG_ARTICLE),
    "product_qa": (taxonomy.DAMAGED, taxonomy.SHODDY),
    "fraud": (taxonomy.FAKE,),
}
DEFAULT_TEAM = "support"

_FEATURE_COLUMNS = (
    "order_status",
    "is_late",
    "n_items",
    "n_distinct_sellers",
    "primary_category",
)
# Fact columns required for routing.
ROUTING_FACT_COLUMNS = (*REVIEW_FACT_COLUMNS, "bad_review", *_FEATURE_COLUMNS)

_N_HASH_FEATURES = 2**12


def map_category_to_team(category_id: Column) -> Column:
    """Map a complaint category to the team responsible for it."""
    teams = [
        F.when(category_id.isin(*ids), team) for team, ids in TEAM_CATEGORIES.items()
    ]
    return F.coalesce(*teams, F.lit(DEFAULT_TEAM)).alias("team")


def route_bad_reviews(facts: DataFrame, label_log: DataFrame) -> DataFrame:
    """Assign each order with a bad review to a team by its logged category, falling back to a predicted one.

    A naive Bayes model is trained on the older logged labels (``split`` train) using delivery, basket and product
    category features, never the review text. The latest labels (test) are held out for evaluation. The split is
    ``silent`` for reviews without text and ``unlabelled`` for those with text but no usable label.
    """
    bad_reviews = materialize(facts.where("bad_review"))
    splits = split_by_log_order(
        filter_negative_reviews(bad_reviews).select("order_id"), label_log
    )
    orders = (
        bad_reviews.select("order_id", _build_feature_tokens())
        .join(splits, "order_id", "left")
        .fillna({"split": "silent"})
    )
    hashed = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_N_HASH_FEATURES
    ).transform(materialize(orders))
    logged = F.col("logged_category_id")
    predicted = F.col("predicted_category_id")
    team = map_category_to_team(
        F.when(logged.isin(*taxonomy.CATEGORY_IDS), logged).otherwise(predicted)
    )
    return _with_prediction(hashed).select(
        "order_id", "split", logged, predicted.cast("bigint"), team
    )


def _build_feature_tokens() -> Column:
    """Build one feature token per group of correlated columns, so that naive Bayes does not double-count them."""
    feature_groups = {
        "delivery": [F.col("order_status"), F.col("is_late")],
        "basket": [F.col("n_items") > 1, F.col("n_distinct_sellers") > 1],
        "category": [F.col("primary_category")],
    }
    return F.array(
        *[
            F.struct(F.lit(name), *cols).cast("string")
            for name, cols in feature_groups.items()
        ]
    ).alias("clues")


def _with_prediction(orders: DataFrame) -> DataFrame:
    train = orders.where("split = 'train'")
    if not (
        categories := sorted(train.agg(F.collect_set("logged_category_id")).first()[0])
    ):
        return orders.withColumn("predicted_category_id", F.lit(taxonomy.NO_REASON))
    examples = train.withColumn(
        "label", F.array_position(F.lit(categories), F.col("logged_category_id")) - 1
    )
    # Most hash buckets are empty, so more smoothing would mainly penalize the rare categories.
    predictions = NaiveBayes(smoothing=0.01).fit(examples).transform(orders)
    return predictions.withColumn(
        "predicted_category_id",
        F.get(F.lit(categories), F.col("prediction").cast("int")),
    )
