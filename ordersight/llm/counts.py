"""Compute exact corpus-wide counts of hashed keys, such as words or shingles, and look them up for each text.

A corpus has hundreds of keys per document, and too many distinct keys to broadcast. Texts are therefore partitioned
into *blocks*, and the key space is range-partitioned into the same number of *buckets*. Each block sends its distinct
keys and partial counts to the buckets and receives the totals. The keys in a message are sorted and delta-encoded, so
each takes a few bytes instead of a Spark row.

If every block wrote to every bucket, the number of messages would grow quadratically with the corpus. Messages are
instead routed in *hops*, as in a butterfly network: a relay aggregates the counts it receives and splits the result
into narrower key ranges. Every node has bounded fan-in and fan-out, even for a hot key that occurs in every block.
In each hop, ``asker`` is the requesting node and ``teller`` is the responding node.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersight.llm.arrays import mark_run_starts
from ordersight.llm.frames import get_shuffle_partitions, stage
from ordersight.llm.text import text_or_empty
from ordersight.llm.text_arrays import split_batches

TEXT_BYTES_PER_TASK_SETTING = "spark.ordersight.llm.textBytesPerTask"
DEFAULT_TEXT_BYTES_PER_TASK = 1 << 24
# With both defaults, one hop handles 16 GiB of text, two handle 16 TiB and three handle 16 PiB.
MAX_FAN_OUT_SETTING = "spark.ordersight.llm.maxFanOut"
DEFAULT_MAX_FAN_OUT = 1 << 10

_KEYS_IN_MEMORY = 1 << 22
_ROWS_PER_BATCH = 1 << 16
# The number of lanes (salted groups of duplicate rows) that fill a block, and the per-row overhead beyond its text.
_LANES_PER_BLOCK, _ROW_BYTES = 8, 64
_MAX_BROADCAST_LOTS = 1 << 20
_MESSAGE_SCHEMA = "asker int, teller int, first_key long, steps binary, counts binary"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "asker": pa.int32(),
        "teller": pa.int32(),
        "first_key": pa.int64(),
        "steps": pa.binary(),
        "counts": pa.binary(),
    }
)

# Distinct keys in ascending order, and the count of each.
KeyCounts = tuple[np.ndarray, np.ndarray]
KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeySpace:
    """Uniformly distributed ``uint64`` keys of ``bits`` bits (at most 63), and their routing from blocks to buckets.

    Block, relay and bucket ids have ``n_hops`` digits in base ``fan_out``. Each hop replaces one digit of the sender's
    id with the corresponding digit of the key's bucket, most significant digit first.
    """

    bits: int
    fan_out: int
    n_hops: int

    @classmethod
    def of_parts(
        cls, bits: int, min_parts: int, max_fan_out: int = DEFAULT_MAX_FAN_OUT
    ) -> "KeySpace":
        """Create a key space with at least ``min_parts`` buckets, minimizing the hop count and then the fan-out."""
        if max_fan_out < 2:
            raise ValueError(f"{MAX_FAN_OUT_SETTING} must be at least 2.")
        n_hops = next(n for n in count(1) if max_fan_out**n >= min_parts)
        return cls(
            bits,
            next(fan_out for fan_out in count(2) if fan_out**n_hops >= min_parts),
            n_hops,
        )

    @classmethod
    def of_corpus(cls, bits: int, docs: DataFrame, n_bytes: int) -> "KeySpace":
        """Create a key space with enough blocks to bound the text per block, and at least one per shuffle partition."""
        min_parts = max(
            get_shuffle_partitions(docs), math.ceil(n_bytes / _get_bytes_per_task(docs))
        )
        max_fan_out = int(
            docs.sparkSession.conf.get(MAX_FAN_OUT_SETTING, str(DEFAULT_MAX_FAN_OUT))
        )
        return cls.of_parts(bits, min_parts, max_fan_out)

    @property
    def n_parts(self) -> int:
        """The partition count: the number of blocks, of buckets, and of relays between two hops."""
        return self.fan_out**self.n_hops

    @property
    def bucket_width(self) -> int:
        """The size of each bucket's key range. A key belongs to bucket ``key // bucket_width``."""
        return -(-(1 << self.bits) // self.n_parts)

    def deal(
        self, asker: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        """Split key counts into one message per destination node for the given one-based ``hop``."""
        stride = self.fan_out ** (self.n_hops - hop)
        range_ids = keys // np.uint64(self.bucket_width * stride)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(range_ids)).tolist(), len(keys)]
        ):
            teller = (
                asker
                + (
                    int(range_ids[start]) % self.fan_out
                    - asker // stride % self.fan_out
                )
                * stride
            )
            yield _encode_message(asker, teller, keys[start:end], counts[start:end])


def assign_shard_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add shard keys to ``(id, text)`` rows for :func:`map_with_counts`, and sum their UTF-8 bytes in the same pass.

    The shard key, ``lot``, is a hash of the row, so a retried task assigns the row to the same block. Duplicates that
    would skew a block are pre-aggregated and salted into a few *lanes*, each of which has its own shard key and
    represents ``n_copies`` rows. The skewed keys are staged as a table. If that table is too large to broadcast, all
    rows are aggregated instead, which gives the same result at the cost of one more shuffle.
    """
    shard_key = F.xxhash64("id", "text").alias("lot")
    text_bytes = F.octet_length(text_or_empty())
    salts_needed = F.ceil(
        F.sum(text_bytes + _ROW_BYTES) * _LANES_PER_BLOCK / _get_bytes_per_task(docs)
    )
    n_salts = F.least(salts_needed, F.count("*")).alias("n_lanes")
    is_skewed = F.col("n_lanes") > 1
    stats = docs.groupBy(shard_key).agg(F.sum(text_bytes).alias("n_bytes"), n_salts)
    sizes = stage(
        stats.groupBy(F.when(is_skewed, F.col("lot")).alias("lot")).agg(
            F.sum("n_bytes").alias("n_bytes")
        )
    )
    n_bytes, n_skewed_keys = sizes.selectExpr(
        "coalesce(sum(n_bytes), 0)", "count(lot)"
    ).first()

    def salt_duplicates(rows: DataFrame) -> DataFrame:
        row_counts = rows.groupBy("id", "text").agg(
            F.count("*").alias("n_rows"), n_salts
        )
        n_parts = F.when(is_skewed, F.col("n_lanes")).otherwise(F.col("n_rows"))
        return row_counts.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_parts - 1))
        ).select(
            "id",
            "text",
            F.when(is_skewed, F.xxhash64("id", "text", "lane"))
            .otherwise(shard_key)
            .alias("lot"),
            F.call_function("div", F.col("n_rows") + F.col("lane"), n_parts)
            .cast("int")
            .alias("n_copies"),
        )

    unsalted = docs.select("id", "text", shard_key, F.lit(1).alias("n_copies"))
    if not n_skewed_keys:
        return unsalted, n_bytes
    if n_skewed_keys > _MAX_BROADCAST_LOTS:
        return salt_duplicates(docs), n_bytes
    skewed_keys = F.broadcast(sizes.select("lot").dropna())
    salted = salt_duplicates(unsalted.join(skewed_keys, "lot", "left_semi"))
    return unsalted.join(skewed_keys, "lot", "left_anti").unionByName(salted), n_bytes


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` across all texts. Keys are counted map-side, so texts are not shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_partial_counts(batches, extract_keys):
            yield from pa.table(
                {"key": keys.view(np.int64), "count": counts}
            ).to_batches(_ROWS_PER_BATCH)

    return (
        docs.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def count_composite_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count multi-column keys in the same way as :func:`count_keys`."""
    key_cols = StructType.fromDDL(schema).names

    def aggregate_batches(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        counts = (
            pa.Table.from_batches(pending)
            .group_by(key_cols, use_threads=False)
            .aggregate([([], "count_all")])
        )
        return counts.select([*key_cols, "count_all"]).to_batches(_ROWS_PER_BATCH)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_pending = [], 0
        for rows in map(extract_keys, split_batches(batches)):
            pending.append(rows)
            if (n_pending := n_pending + len(rows)) >= _KEYS_IN_MEMORY // 2:
                yield from aggregate_batches(pending)
                pending, n_pending = [], 0
        if pending:
            yield from aggregate_batches(pending)

    return (
        docs.mapInArrow(count_partition, f"{schema}, count_all long")
        .groupBy(*key_cols)
        .agg(F.sum("count_all").alias("count"))
    )


def map_with_counts(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    space: KeySpace,
    map_batch: Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch],
    schema: StructType,
    *,
    table: DataFrame | None = None,
    min_count: int = 1,
) -> DataFrame:
    """Apply ``map_batch`` to each batch of ``(id, text)`` rows, passing it a lookup for corpus-wide key counts.

    Args:
        docs: the rows returned by :func:`assign_shard_keys`.
        table: the result of :func:`count_keys` on another corpus. If omitted, counts are computed from ``docs``.
        min_count: counts below this threshold are omitted from responses and looked up as 0.
    """
    should_count = table is None

    def build_requests(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        partials = _iter_partial_counts(block.to_batches(), extract_keys)
        return _messages_to_table(
            msg
            for keys, counts in partials
            for msg in space.deal(block_id, 1, keys, counts * should_count)
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        count_lookup = _build_count_lookup(_merge_responses(responses))
        return pa.Table.from_batches(
            [
                map_batch(batch, count_lookup)
                for batch in split_batches(block.to_batches())
            ]
        )

    sharded = docs.select(
        "id",
        "text",
        "n_copies",
        F.pmod("lot", F.lit(space.n_parts)).cast("int").alias("block"),
    )
    copies = F.explode_outer(F.sequence(F.lit(1), "n_copies"))
    blocks = (
        sharded.repartitionById(space.n_parts, "block")
        .withColumn("copy", copies)
        .select("id", "text", "block")
    )
    responses = _resolve_count_requests(
        blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA),
        space,
        1,
        table,
        min_count,
    )
    return blocks.groupBy("block").cogroup(responses).applyInArrow(map_block, schema)


def _get_bytes_per_task(docs: DataFrame) -> int:
    return int(
        docs.sparkSession.conf.get(
            TEXT_BYTES_PER_TASK_SETTING, str(DEFAULT_TEXT_BYTES_PER_TASK)
        )
    )


def _resolve_count_requests(
    requests: DataFrame,
    space: KeySpace,
    hop: int,
    table: DataFrame | None,
    min_count: int,
) -> GroupedData:
    """Return total counts for the keys requested in a hop, grouped by ``asker``. Responses retrace the request path."""

    def forward_requests(received: pa.Table) -> pa.Table:
        return _messages_to_table(
            space.deal(
                received["teller"][0].as_py(),
                hop + 1,
                *_merge_counts(_decode_messages(received)),
            )
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            received, _decode_messages(received), _merge_responses(responses), min_count
        )

    def aggregate_counts(received: pa.Table) -> pa.Table:
        decoded = _decode_messages(received)
        return _build_responses(received, decoded, _merge_counts(decoded), min_count)

    def look_up_counts(received: pa.Table, rows: pa.Table) -> pa.Table:
        totals = rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()
        return _build_responses(received, _decode_messages(received), totals, min_count)

    def group_by_node(id_column: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(space.n_parts, id_column).groupBy(id_column)

    by_responder = group_by_node("teller", requests)
    if hop < space.n_hops:
        downstream = _resolve_count_requests(
            by_responder.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
            space,
            hop + 1,
            table,
            min_count,
        )
        return group_by_node(
            "asker",
            by_responder.cogroup(downstream).applyInArrow(
                relay_responses, _MESSAGE_SCHEMA
            ),
        )
    if table is None:
        return group_by_node(
            "asker", by_responder.applyInArrow(aggregate_counts, _MESSAGE_SCHEMA)
        )
    buckets = group_by_node(
        "bucket",
        table.selectExpr(
            "key", "count", f"int(key div {space.bucket_width}) AS bucket"
        ),
    )
    return group_by_node(
        "asker",
        by_responder.cogroup(buckets).applyInArrow(look_up_counts, _MESSAGE_SCHEMA),
    )


def _build_responses(
    requests: pa.Table, decoded: Sequence[KeyCounts], totals: KeyCounts, min_count: int
) -> pa.Table:
    """Respond to each request with the total counts of its keys, omitting counts below ``min_count``."""
    count_lookup = _build_count_lookup(totals, min_count)
    responses = []
    for route, (keys, _) in zip(
        requests.select(["asker", "teller"]).to_pylist(), decoded, strict=True
    ):
        counts = count_lookup(keys)
        if (found := counts > 0).any():
            responses.append(
                _encode_message(
                    route["asker"], route["teller"], keys[found], counts[found]
                )
            )
    return _messages_to_table(responses)


def _build_count_lookup(totals: KeyCounts, min_count: int = 1) -> CountLookup:
    keys, counts = totals
    is_frequent = counts >= min_count
    index = pd.Index(keys[is_frequent])
    count_or_zero = np.append(counts[is_frequent], 0)
    return lambda query_keys: count_or_zero[index.get_indexer(query_keys)]


def _merge_responses(responses: pa.Table) -> KeyCounts:
    """Merge and deduplicate responses. A block that sent several partial counts may receive a total more than once."""
    return _merge_counts(_decode_messages(responses.sort_by("first_key")), np.maximum)


def _encode_message(
    asker: int, teller: int, keys: np.ndarray, counts: np.ndarray
) -> dict:
    deltas = _pack_integers(np.diff(keys, prepend=keys[0]))
    return {
        "asker": asker,
        "teller": teller,
        "first_key": int(keys[0]),
        "steps": deltas,
        "counts": _pack_integers(counts),
    }


def _decode_messages(messages: pa.Table) -> list[KeyCounts]:
    return [
        (
            np.cumsum(_unpack_integers(msg["steps"])) + np.uint64(msg["first_key"]),
            _unpack_integers(msg["counts"]).view(np.int64),
        )
        for msg in messages.to_pylist()
    ]


def _messages_to_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), _ARROW_MESSAGE_SCHEMA)


def _iter_partial_counts(
    batches: Iterable[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[KeyCounts]:
    """Yield partial key counts in bounded memory, flushing the accumulator whenever it is full."""
    acc = None
    for keys in _coalesce_arrays(map(extract_keys, split_batches(batches))):
        batch_counts = np.unique(keys, return_counts=True)
        acc = batch_counts if acc is None else _merge_counts([acc, batch_counts])
        if len(acc[0]) >= _KEYS_IN_MEMORY // 2:
            yield acc
            acc = None
    if acc is not None:
        yield acc


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches large enough to sort efficiently."""
    pending, n_pending = [], 0
    for array in arrays:
        pending.append(array)
        n_pending += len(array)
        if n_pending >= _KEYS_IN_MEMORY:
            yield np.concatenate(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield np.concatenate(pending)


def _merge_counts(
    partials: Sequence[KeyCounts], combine: np.ufunc = np.add
) -> KeyCounts:
    """Merge partial counts by key using ``combine``, which defaults to addition."""
    if not partials:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, counts = map(np.concatenate, zip(*partials, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    run_starts = np.flatnonzero(mark_run_starts(keys))
    return keys[run_starts], combine.reduceat(counts, run_starts)


def _pack_integers(values: np.ndarray) -> bytes:
    """Pack integers into byte planes, least significant first, using the minimum width that fits the largest value."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    return (
        bytes([width])
        + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    )


def _unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
