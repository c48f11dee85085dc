"""Route each incoming negative review to the responsible team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.complaints.keywords import KeywordLabeller
from ordersight.complaints.reviews import filter_negative_reviews
from ordersight.complaints.routing import map_category_to_team
from ordersight.sources.marketplace import Marketplace
from ordersight.streaming.micro_batches import checkpointed_writer

_SCHEMA = "review_seq bigint, order_id string, category_id bigint, team string"


def route_complaints(reviews: DataFrame, labeller: KeywordLabeller) -> DataFrame:
    """Assign a category and team to every negative review, including those superseded by a later review."""
    labelled_df = labeller(filter_negative_reviews(reviews))
    return labelled_df.select(
        "review_seq",
        "order_id",
        "category_id",
        map_category_to_team(F.col("category_id")),
    )


class ComplaintRoutingStream:
    """Appends routed reviews to a Parquet table. The query is stateless, and the file sink is exactly-once."""

    source = "order_reviews"

    def __init__(self, market: Marketplace, folder: str):
        self.spark = market.spark
        self.folder = folder
        self.path = f"{folder}/routed_reviews"
        self.labeller = KeywordLabeller.from_taxonomy(market["complaint_taxonomy"])

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of reviews."""
        routed_df = route_complaints(reviews, self.labeller)
        return checkpointed_writer(routed_df, self.folder, interval).start(
            self.path, format="parquet"
        )

    def read(self) -> DataFrame:
        """Read the reviews routed by committed batches."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)
