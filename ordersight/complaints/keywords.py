"""Complaint classification by matching taxonomy keywords, with no external service."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.complaints.reviews import MESSAGE_COLUMN
from ordersight.complaints.taxonomy import NO_REASON
from ordersight.functions.text import contains_phrase

# Keywords are inlined in the query plan. A hand-written taxonomy stays far below this limit.
MAX_KEYWORDS = 5_000

_LOWERCASE_MESSAGE_COLUMN = "_lowered_message"


class KeywordLabeller:
    """Assigns each review the category with the most distinct keyword matches in its message, ignoring case.

    Ties go to the lowest id, and messages with no matches get ``NO_REASON``. Labelling is a single stateless
    projection with no shuffle, so it also works on streaming DataFrames.
    """

    def __init__(self, keywords: Mapping[int, Sequence[str]]):
        """``keywords`` maps each category id to its distinct lowercase keywords."""
        self.keywords = keywords

    @classmethod
    def from_taxonomy(cls, taxonomy: DataFrame) -> "KeywordLabeller":
        """Build a labeller from the keywords in a taxonomy table."""
        exploded = taxonomy.select(
            "category_id", F.explode("keywords").alias("keyword")
        ).where("keyword != ''")
        rows = exploded.select("category_id", F.lower("keyword")).take(MAX_KEYWORDS + 1)
        if len(rows) > MAX_KEYWORDS:
            raise ValueError(
                f"The taxonomy has over {MAX_KEYWORDS} keywords; train a text model instead."
            )
        keywords: dict[int, list[str]] = {}
        for category_id, keyword in sorted(set(rows)):
            keywords.setdefault(category_id, []).append(keyword)
        return cls(keywords)

    def __call__(self, reviews: DataFrame) -> DataFrame:
        """Add ``category_id`` and ``n_hits``, the number of that category's keywords in the message."""
        text = F.col(_LOWERCASE_MESSAGE_COLUMN)
        category_ids = sorted(self.keywords)
        hit_counts = [
            F.size(
                F.array_remove(
                    F.array(
                        *[
                            contains_phrase(text, keyword)
                            for keyword in self.keywords[id_]
                        ]
                    ),
                    False,
                )
            )
            for id_ in category_ids
        ]
        # The fallback comes first with zero hits, so it is selected only when no category matches.
        scored = reviews.withColumn(
            _LOWERCASE_MESSAGE_COLUMN, F.coalesce(F.lower(MESSAGE_COLUMN), F.lit(""))
        )
        scored = scored.withColumn("_hits", F.array(F.lit(0), *hit_counts))
        best_position = F.array_position("_hits", F.array_max("_hits")).cast("int")
        return scored.select(
            *reviews.columns,
            F.element_at(F.lit([NO_REASON, *category_ids]), best_position)
            .cast("bigint")
            .alias("category_id"),
            F.array_max("_hits").alias("n_hits"),
        )
