"""Tree aggregation of fixed-size per-partition arrays."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FAN_IN = 64
_CHUNK_LENGTH = 1 << 14
_CHUNK_SCHEMA = "piece long, branch long, values binary"


def merge_arrays(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero_value: np.ndarray,
    combine: np.ufunc = np.add,
    n_partitions: int | None = None,
) -> np.ndarray:
    """Aggregate each non-empty partition into an array like ``zero_value``, then combine the arrays element-wise.

    Arrays are shuffled in small chunks, and each task merges at most 64 chunks at a time. Only the final result is
    collected, so the driver receives the size of ``zero_value`` regardless of the number of partitions. Pass
    ``n_partitions`` if ``rows`` involves a shuffle, since getting the count from Spark would run that shuffle twice.
    """
    dtype = zero_value.dtype

    def aggregate_to_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        values = (
            aggregate_partition(chain([first_batch], batches))
            .astype(dtype, copy=False)
            .ravel()
        )
        offsets = range(0, len(values), _CHUNK_LENGTH)
        chunks = [
            values[offset : offset + _CHUNK_LENGTH].tobytes() for offset in offsets
        ]
        branch_ids = [TaskContext.get().partitionId()] * len(offsets)
        yield pa.record_batch(
            {"piece": list(offsets), "branch": branch_ids, "values": chunks}
        )

    def merge(chunks: pa.Table) -> pa.Table:
        # Sort so that floating-point rounding does not depend on shuffle order.
        arrays = [
            np.frombuffer(values, dtype)
            for values in sorted(chunks["values"].to_pylist())
        ]
        merged = combine.reduce(arrays, dtype=dtype).tobytes()
        return pa.table(
            {
                "piece": chunks["piece"][:1],
                "branch": chunks["branch"][:1],
                "values": [merged],
            }
        )

    chunks, n_nodes = (
        rows.mapInArrow(aggregate_to_chunks, _CHUNK_SCHEMA),
        n_partitions or rows.rdd.getNumPartitions(),
    )
    while n_nodes > 1:
        parents = chunks.withColumn("branch", F.expr(f"branch div {_FAN_IN}"))
        chunks, n_nodes = parents.groupBy("piece", "branch").applyInArrow(
            merge, _CHUNK_SCHEMA
        ), -(-n_nodes // _FAN_IN)

    result = zero_value.flatten()
    for row in chunks.collect():
        result_slice = result[row.piece : row.piece + _CHUNK_LENGTH]
        combine(result_slice, np.frombuffer(row["values"], dtype), out=result_slice)
    return result.reshape(zero_value.shape)
