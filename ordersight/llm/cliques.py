"""Find cliques of mutually similar sets without pairwise comparisons.

The *consensus* of a group of sets consists of the shingles that occur in a majority of them. Two sets that contain
``a`` and ``b`` of its ``n`` shingles share at least ``a + b - n``. A Jaccard threshold is linear in that overlap and
the two set sizes. So if, by this bound, each of two sets meets the threshold against a set with the same size and
consensus overlap as itself, they also meet it against each other. The sets that pass this test therefore form a
clique, whose edges can be counted without enumerating them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.frames import (
    join_salted,
    with_salt,
    collect_salts,
    stage,
    with_group_totals,
)
from ordersight.llm.text_arrays import to_utf8_bytes


def find_clique_members(
    sets: DataFrame, group_key: str, is_similar: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the rows of ``sets`` close enough to their group's consensus that any two in the group are similar.

    Groups are defined by ``group_key`` and may be arbitrarily skewed. Only a group's consensus is collected, and it is
    less than twice the size of the group's average set.

    Args:
        sets: rows with ``set_id``, the set size ``n_shingles``, and ``shared``, the packed bytes of the 64-bit shingles
            that may also occur in other sets.
        is_similar: tests whether an intersection size and a union size meet the similarity threshold.
    """
    with_group_size = with_group_totals(
        sets, group_key, F.count("*").alias("n_voters"), spread_by=["set_id"]
    )
    salted = with_salt(stage(with_group_size), ["set_id"]).withColumn(
        "shingles", _unpack_longs("shared")
    )
    exploded = salted.select(
        group_key, "n_voters", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        exploded.groupBy(*exploded.columns)
        .count()
        .where(2 * F.col("count") > F.col("n_voters"))
    )
    consensus = majority_shingles.groupBy(group_key).agg(
        F.collect_list("shingle").alias("consensus")
    )
    joined = join_salted(
        salted,
        consensus.join(salted.groupBy(group_key).agg(collect_salts()), group_key),
        [group_key],
    )
    min_overlap = 2 * F.size(F.array_intersect("shingles", "consensus")).cast(
        "long"
    ) - F.size("consensus")
    return joined.where(
        is_similar(min_overlap, 2 * F.col("n_shingles") - min_overlap)
    ).select(*sets.columns)


def _unpack_longs(packed_column: str) -> Column:
    def unpack(rows: pa.Array) -> pa.Array:
        data = to_utf8_bytes(rows)
        return pa.ListArray.from_arrays(data.offsets // 8, data.values.view(np.int64))

    return F.arrow_udf(unpack, "array<long>")(packed_column)
