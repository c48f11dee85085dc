"""Pure-Python reference for data mixing: capped targets, per-source streams, recursive sharding and per-shard sort."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import md5
from itertools import cycle
from struct import Struct
from typing import NamedTuple

from xxhash import xxh64_intdigest

from tests.llm.corpora import split_words

as_int = Struct("<i").pack
as_long = Struct("<q").pack


class Document(NamedTuple):
    doc_id: int | None
    source: str | None
    size: int
    identity: tuple[bytes, bytes]


def spark_hash(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, in which each part's hash seeds the next."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def reference_mix(
    rows: list[dict], weights: tuple, block_size: int, blocks_per_shard: int, seed: int
):
    """Yield ``(doc_id, source, size, epoch, shard, position)`` for each sampled document."""
    sources = group_by_source(rows)
    targets = compute_targets(
        [sum(doc.size for doc in docs) for docs in sources], weights
    )
    quotas = [math.ceil(target / block_size) for target in targets]
    shard_by_slot = reference_shard_assignments(
        quotas, math.ceil(sum(quotas) / blocks_per_shard), seed
    )
    shards = defaultdict(list)
    for index, (docs, target, quota) in enumerate(
        zip(sources, targets, quotas, strict=True)
    ):
        for doc, epoch, midpoint in build_document_stream(docs, seed):
            if midpoint < target:
                slot = (
                    midpoint * quota // target * (10**18 + 3)
                    + spark_hash(as_int(seed), as_int(index))
                ) % quota
                shards[shard_by_slot[index, slot]].append((doc, epoch))
    for shard, samples in shards.items():
        samples.sort(
            key=lambda sample: spark_hash(
                *sample[0].identity, as_long(sample[1]), as_int(seed)
            )
        )
        yield from (
            (*doc[:3], epoch, shard, position)
            for position, (doc, epoch) in enumerate(samples)
        )


def group_by_source(rows: list[dict]) -> list[list[Document]]:
    by_source = defaultdict(list)
    key_counts = Counter()
    for row in rows:
        fields = {name: value for name, value in row.items() if value is not None}
        if "text" in fields:
            fields["text"] = md5(row["text"].encode()).hexdigest()
        key = md5(json.dumps(fields, separators=(",", ":")).encode()).digest()
        identity = key, as_long(key_counts[key])
        by_source[row["source"]].append(
            Document(
                row["doc_id"], row["source"], len(split_words(row["text"])), identity
            )
        )
        key_counts[key] += 1
    return [
        by_source[name]
        for name in sorted(by_source, key=lambda name: (name is None, name))
    ]


def compute_targets(sizes: list[int], weights: tuple) -> list[Fraction]:
    uncapped_weights = dict(zip(range(len(sizes)), cycle(weights)))
    capped_targets = {}
    while True:
        scale = Fraction(
            sum(sizes) - sum(capped_targets.values()), sum(uncapped_weights.values())
        )
        over_cap = [
            index
            for index, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[index]
        ]
        if not over_cap:
            return [
                (
                    capped_targets[index]
                    if index in capped_targets
                    else scale * uncapped_weights[index]
                )
                for index in range(len(sizes))
            ]
        for index in over_cap:
            capped_targets[index] = Fraction(3 * sizes[index])
            del uncapped_weights[index]


def build_document_stream(docs: list[Document], seed: int):
    """Yield each non-empty document with its epoch and midpoint offset, over three concatenated epochs."""

    def sort_key(doc: Document) -> tuple[int, int]:
        doc_hash = spark_hash(as_int(seed), *doc.identity)
        return doc_hash % math.ceil(math.sqrt(len(docs))), doc_hash

    end_offset = 0
    for epoch in range(3):
        for doc in sorted((doc for doc in docs if doc.size), key=sort_key):
            end_offset += doc.size
            yield doc, epoch, end_offset - Fraction(doc.size, 2)


def reference_shard_assignments(
    quotas: list[int], n_shards: int, seed: int
) -> dict[tuple[int, int], int]:
    """Map each ``(source index, slot)`` pair to its shard."""

    def assign_slots(low: int, high: int, slots: list[range]) -> dict:
        if high - low == 1:
            return {
                (index, slot): low
                for index, source_slots in enumerate(slots)
                for slot in source_slots
            }
        middle, left, right = (low + high) // 2, [], []
        population_size = sum(map(len, slots))
        n_draws = middle * sum(quotas) // n_shards - low * sum(quotas) // n_shards
        for index, source_slots in enumerate(slots):
            n_left = reference_hypergeometric(
                len(source_slots),
                population_size,
                n_draws,
                spark_hash(as_int(seed), as_long(low), as_long(high), as_int(index)),
            )
            left.append(source_slots[:n_left])
            right.append(source_slots[n_left:])
            population_size = population_size - len(source_slots)
            n_draws = n_draws - n_left
        return assign_slots(low, middle, left) | assign_slots(middle, high, right)

    return assign_slots(0, n_shards, [range(quota) for quota in quotas])


def reference_hypergeometric(
    n_successes: int, population_size: int, n_draws: int, seed: int
) -> int:
    """Draw a hypergeometric sample using the Gumbel-max trick over all outcomes, with exact binomial coefficients."""

    def perturbed_log_weight(n: int) -> float:
        uniform = ((spark_hash(as_long(seed), as_long(n)) % 2**64 >> 12) + 0.5) / 2**52
        return math.log(
            math.comb(n_successes, n)
            * math.comb(population_size - n_successes, n_draws - n)
        ) - math.log(-math.log(uniform))

    return max(
        range(
            max(0, n_draws - (population_size - n_successes)),
            min(n_successes, n_draws) + 1,
        ),
        key=perturbed_log_weight,
    )
