"""Complaint classifier trained on logged labels, used to label new reviews without the paid classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.complaints.reviews import MESSAGE_COLUMN
from ordersight.complaints.taxonomy import CATEGORY_IDS, NO_REASON
from ordersight.operators.ordering import desc_nulls_last, with_rank
from ordersight.sources.storage import materialize

# One in this many labelled reviews is held out.
HOLDOUT_DIVISOR = 5

# Strip accents before tokenizing, since buyers often omit them or type them as combining marks.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_PLAIN = "aaaaaeeeeiiiiooooouuuuc"
_TOKENIZE_SQL = rf"""
    SELECT *, regexp_extract_all(
        translate(regexp_replace(lower(coalesce({MESSAGE_COLUMN}, '')), r'\p{{M}}', ''), '{_ACCENTED}', '{_PLAIN}'),
        r'\p{{L}}+|\p{{So}}', 0
    ) AS tokens FROM __THIS__
"""


class TextModelLabeller:
    """Naive Bayes classifier over the hashed unigrams and bigrams of full messages.

    Fitting is a single aggregation, and the model size is independent of the review count and vocabulary size.
    """

    def __init__(self, model: PipelineModel | None):
        self.model = model

    @classmethod
    def fit(cls, examples: DataFrame, n_features: int = 2**15) -> "TextModelLabeller":
        """Train on messages with a valid ``category_id``. With no examples, always predict ``NO_REASON``."""
        examples = examples.where(F.col("category_id").isin(*CATEGORY_IDS))
        examples = examples.select(
            MESSAGE_COLUMN, F.col("category_id").cast("string").alias("known_category")
        )
        categories = sorted(examples.agg(F.collect_set("known_category")).first()[0])
        if not categories:
            return cls(None)
        stages = [
            SQLTransformer(statement=_TOKENIZE_SQL),
            NGram(n=2, inputCol="tokens", outputCol="pairs"),
            SQLTransformer(
                statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"
            ),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
            NaiveBayes(modelType="complement", smoothing=0.3),
            IndexToString(inputCol="prediction", outputCol="answer", labels=categories),
        ]
        indexed = StringIndexerModel.from_labels(
            categories, "known_category", "label"
        ).transform(examples)
        return cls(Pipeline(stages=stages).fit(indexed))

    def __call__(self, reviews: DataFrame) -> DataFrame:
        """Add the predicted ``category_id``."""
        if self.model is None:
            return reviews.withColumn("category_id", F.lit(NO_REASON).cast("bigint"))
        return self.model.transform(reviews).select(
            *reviews.columns, F.expr("bigint(answer) AS category_id")
        )


def split_by_log_order(reviews: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``logged_category_id`` and ``split``, assigning the most recently logged 20% of valid labels to ``test``."""
    latest_labels = log.groupBy("order_id").agg(
        F.max("log_seq").alias("log_seq"),
        F.max_by("category_id", "log_seq").alias("logged_category_id"),
    )
    joined = materialize(reviews.join(latest_labels, "order_id", "left"))
    is_valid = F.col("logged_category_id").isin(*CATEGORY_IDS)
    valid_labels = joined.where(is_valid).select("log_seq")
    ranked = with_rank(valid_labels, desc_nulls_last("log_seq"), "recency", stored=True)
    first_test_seq = ranked.where(
        F.col("recency") <= valid_labels.count() // HOLDOUT_DIVISOR
    ).agg(F.min("log_seq"))
    is_test = is_valid & (F.col("log_seq") >= F.lit(first_test_seq.first()[0]))
    return joined.withColumn(
        "split", F.when(is_test, "test").when(is_valid, "train").otherwise("unlabelled")
    )


def fit_and_predict(reviews: DataFrame, log: DataFrame) -> DataFrame:
    """Fit on the older logged labels and predict every review, holding out the newer labels for evaluation."""
    dataset = split_by_log_order(reviews.select("order_id", MESSAGE_COLUMN), log)
    examples = dataset.where("split = 'train'").withColumnRenamed(
        "logged_category_id", "category_id"
    )
    labeller = TextModelLabeller.fit(examples)
    return labeller(dataset).selectExpr(
        "order_id",
        "split",
        "logged_category_id",
        "category_id AS predicted_category_id",
    )
