"""Sample documents similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed features. A document's weight is its log-likelihood ratio under the two
models. Adding Gumbel noise and taking the top scores samples without replacement, in proportion to the likelihood
ratio. All values are fixed-point thousandths, so sums are exact and results do not depend on partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersight.llm.frames import stage
from ordersight.llm.hashed_features import Vocabulary, fit_vocabulary
from ordersight.llm.merging import merge_arrays
from ordersight.llm.text import text_or_empty
from ordersight.llm.text_arrays import split_batches
from ordersight.operators.ordering import with_rank

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Exact per-bucket feature counts for the raw and target corpora."""

    vocabulary: Vocabulary
    raw_counts: np.ndarray
    target_counts: np.ndarray

    def gains(self) -> np.ndarray:
        """Return each bucket's add-one smoothed target/raw log probability ratio, in thousandths rounded down."""
        raw = self.raw_counts + 1
        target = self.target_counts + 1
        ratios = (target * float(raw.sum())) / (raw * float(target.sum()))
        # Use math.log because NumPy's log can differ in the last bit across CPUs.
        return np.array(
            [
                math.floor(_FIXED_POINT_SCALE * math.log(ratio))
                for ratio in ratios.tolist()
            ],
            np.int64,
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    *,
    n_buckets: int = 10_000,
    longest: int = 2,
    head_size: int = 16_384,
) -> ImportanceModel:
    """Count hashed n-grams of 1 to ``longest`` words (at most 2) over the full ``text`` of both tables.

    No text is shuffled. ``head_size`` and ``n_buckets`` bound the data broadcast and collected. Null texts and texts
    with no words have no features, duplicate rows are each counted, and other columns are ignored. An empty table
    gives a uniform distribution over buckets.
    """
    vocabulary = fit_vocabulary(docs.select("text"), n_buckets, longest, head_size)
    get_vocabulary = vocabulary.broadcast(docs.sparkSession)
    return ImportanceModel(
        vocabulary,
        *[
            _count_features_by_bucket(df.select("text"), get_vocabulary)
            for df in (docs, target)
        ],
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of feature log ratios) per input row."""
    get_vocabulary = model.vocabulary.broadcast(docs.sparkSession)
    log_ratios = model.gains()

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngram_buckets = get_vocabulary().buckets(batch["text"])
            metrics = {
                "n_words": ngram_buckets[0].lengths,
                "n_features": sum(buckets.lengths for buckets in ngram_buckets),
                "weight": sum(
                    buckets.sum(log_ratios[buckets.values]) for buckets in ngram_buckets
                ),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

    schema = StructType(
        [
            docs.schema["doc_id"],
            *StructType.fromDDL("n_words long, n_features long, weight long"),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(compute_weights, schema)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounding the sample size down.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every input row. Sampled rows are ranked
    from 1 by descending score, then ascending id (nulls first); other rows have a null rank. Null texts and texts with
    no words have weight 0, and long texts are not truncated. Duplicate rows share a score but are ranked separately.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100.")
    new_cols = {
        "score": F.col("weight") + gumbel_noise(seed),
        "row": F.monotonically_increasing_id(),
    }
    scored = stage(compute_importance_weights(docs, model).withColumns(new_cols))
    is_eligible = F.col("n_words") >= min_words
    eligible = scored.where(is_eligible)
    sample_size = percent * eligible.count() // 100
    ranked = with_rank(
        eligible, [F.negative("score"), "doc_id", "row"], "place", stored=True
    )
    rank = F.when(F.col("place") <= sample_size, F.col("place")).alias("rank")
    all_docs = ranked.unionByName(scored.where(~is_eligible), allowMissingColumns=True)
    return all_docs.select("doc_id", "n_features", "weight", "score", rank)


def gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise, in floored thousandths, from a hash of the seed and ``doc_id`` (empty if null)."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), text_or_empty(F.col("doc_id").cast("string"))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _count_features_by_bucket(
    texts: DataFrame, get_vocabulary: Callable[[], Vocabulary]
) -> np.ndarray:
    n_buckets = get_vocabulary().n_buckets

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches):
            for buckets in get_vocabulary().buckets(batch["text"]):
                totals += np.bincount(buckets.values, minlength=n_buckets)
        return totals

    return merge_arrays(texts, count_features, np.zeros(n_buckets, np.int64))
