"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a *tile* that computes
a partial top ``k`` per query, and a tree reduction merges the results. Nothing is broadcast or collected, so both
sides can be arbitrarily large. Vectors hold integers, so scores and ties do not depend on summation order.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.arrays import lengths_to_offsets
from ordersight.llm.frames import (
    hash_bucket,
    get_shuffle_partitions,
    stage,
    stage_result,
)

_INT64_INFO = np.iinfo(np.int64)
# Sentinel below any valid score, since scores are clamped to +/- the maximum long.
_MASKED_SCORE = _INT64_INFO.min
_EXACT_DOUBLE_LIMIT = 2.0**52
_SCORES_PER_PRODUCT = 1 << 20
_TOP_K_SCHEMA = (
    "query long, query_id long, shard int, scores array<long>, ids array<long>"
)


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the long range. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return F.when(F.abs(as_double) < math.inf, F.floor(as_double * scale))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_size: int = 8_192,
    shard_size: int = 32_768,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ``vec_id``.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to
    the long range. Rows are not deduplicated: each duplicate query gets its own results, and each duplicate candidate
    is ranked separately. If either input is empty, the result is empty.

    Args:
        skip_own_id: Whether to exclude candidates with the same id as the query.
        block_size: Approximate maximum number of queries per tile.
        shard_size: Approximate maximum number of candidates per tile.
        fan_in: Number of partial top-k lists merged at once for each query.
    """
    if min(k, block_size, shard_size) < 1 or fan_in < 2:
        raise ValueError(
            "k, block_size and shard_size must be positive, and fan_in at least 2."
        )

    def build() -> DataFrame:
        query_df = _with_row_ids(queries)
        candidate_df = _with_row_ids(candidates)
        n_blocks = max(math.ceil(query_df.count() / block_size), 1)
        n_shards = math.ceil(
            max(
                candidate_df.count() / shard_size,
                get_shuffle_partitions(candidate_df) / n_blocks,
            )
        )
        blocks = query_df.withColumn("block", hash_bucket(n_blocks, "row")).withColumn(
            "shard", _explode_range(n_shards)
        )
        shards = candidate_df.withColumn(
            "shard", hash_bucket(n_shards, "row")
        ).withColumn("block", _explode_range(n_blocks))
        tiles = blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        partials = tiles.applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, skip_own_id),
            _TOP_K_SCHEMA,
        )
        return _merge_top_k_lists(partials, n_shards, k, fan_in)

    return stage_result(queries.sparkSession, build)


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    """Stage valid rows with a unique ``row`` id, so they partition evenly even if ``vec_id`` is skewed."""
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid = typed.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return stage(valid.withColumn("row", F.monotonically_increasing_id()))


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _merge_top_k_lists(
    partials: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    hits = F.zip_with(
        "scores",
        "ids",
        lambda score, vec_id: F.struct((-score).alias("loss"), vec_id.alias("vec_id")),
    )
    partials = partials.withColumn("hits", F.sort_array(hits))
    while n_shards > 1:
        merge_groups = partials.groupBy(
            "query", "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        )
        partials = merge_groups.agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
        )
        n_shards = math.ceil(n_shards / fan_in)
    ranked = partials.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id AS vec_id", "-hit.loss AS score"
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates within one shard, unsorted."""
    block, shard = block[: len(block) if len(shard) else 0], shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (block, shard)
    )
    queries = _to_matrix(block["vector"], width)
    candidates = _to_matrix(shard["vector"], width)
    float_candidates = candidates.astype(float)
    norms = np.linalg.norm(float_candidates, axis=1)

    hits = [np.empty((3, 0), np.int64)]
    batch_size = max(_SCORES_PER_PRODUCT // max(len(ids), 1), 1)
    for start in range(0, len(queries), batch_size):
        scores = _exact_inner_products(
            queries[start : start + batch_size], candidates, float_candidates, norms
        )
        if skip_own_id:
            scores[query_ids[start : start + batch_size, None] == ids] = _MASKED_SCORE
        rows, columns = _top_k_indices(scores, min(k, len(ids)))
        hits.append([rows + start, scores[rows, columns], ids[columns]])

    rows, scores, ids = np.hstack(hits)
    offsets = pa.array(
        lengths_to_offsets(np.bincount(rows, minlength=len(block))), pa.int32()
    )
    list_cols = {
        "scores": pa.ListArray.from_arrays(offsets, scores),
        "ids": pa.ListArray.from_arrays(offsets, ids),
    }
    return pa.table(
        {
            "query": block["row"],
            "query_id": block["vec_id"],
            "shard": block["shard"],
            **list_cols,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _exact_inner_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    float_candidates: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Compute inner products in float64, falling back to Python integers for pairs whose norms risk rounding error."""
    float_queries = queries.astype(float)
    scores = (
        (float_queries @ float_candidates.T)
        .clip(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)
        .astype(np.int64)
    )
    for row, norm in enumerate(np.linalg.norm(float_queries, axis=1)):
        if len(unsafe_indices := np.flatnonzero(norm * norms >= _EXACT_DOUBLE_LIMIT)):
            exact = candidates[unsafe_indices].astype(object) @ queries[row].astype(
                object
            )
            scores[row, unsafe_indices] = exact.clip(-_INT64_INFO.max, _INT64_INFO.max)
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores by partial selection. Ties go to the lower column index."""
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > cutoff
    tied = (scores == cutoff) & (cutoff != _MASKED_SCORE)
    n_remaining = k - np.count_nonzero(above, axis=1)
    has_excess_ties = np.count_nonzero(tied, axis=1) > n_remaining
    tied[has_excess_ties] &= (
        np.cumsum(tied[has_excess_ties], axis=1) <= n_remaining[has_excess_ties, None]
    )
    return np.nonzero(above | tied)
