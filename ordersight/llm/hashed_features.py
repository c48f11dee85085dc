"""CRC-32 feature hashing of unigrams and bigrams, using a head-tail vocabulary.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A bigram is two adjacent words
joined by a space. The *head* caches the CRC states of frequent words and the buckets of frequent bigrams. CRCs for
everything else, the *tail*, are computed on the fly. Both paths produce the same bucket, so the contents of the head
affect only performance.
"""

import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.arrays import Lists, lengths_to_offsets
from ordersight.llm.text_arrays import split_batches, to_utf8_bytes, word_spans

# Together with the entry limit, this bounds the memory used by the head.
_MAX_HEAD_WORD_LENGTH = 64
_SPACE = ord(" ")
# Maps word bytes to their case-folded form and separator bytes to a space.
_CASE_FOLD_TABLE = np.array(
    [
        (
            ord(chr(byte).lower())
            if chr(byte) in string.ascii_letters + string.digits
            else _SPACE
        )
        for byte in range(128)
    ]
    + list(range(128, 256)),
    np.uint8,
)


@dataclass(frozen=True)
class Vocabulary:
    """Maps texts to the hash buckets of their n-grams.

    Attributes:
        longest: maximum n-gram length: 1 for unigrams only, 2 for unigrams and bigrams.
        words: the head words.
        states: the CRC of each head word.
        open_states: the CRC of each head word plus a trailing space, used as the initial state for bigram CRCs.
        pairs: the head bigrams, encoded as ``first * len(words) + second``.
        pair_buckets: the bucket of each head bigram.
    """

    n_buckets: int
    longest: int
    words: pa.Array
    states: np.ndarray
    open_states: np.ndarray
    pairs: pa.Array
    pair_buckets: np.ndarray

    def broadcast(self, spark: SparkSession) -> Callable[[], "Vocabulary"]:
        """Broadcast this vocabulary and return a function that rebuilds it in a task.

        Only the fields are broadcast because the class may not be importable on workers.
        """
        broadcast_fields = spark.sparkContext.broadcast(vars(self))
        return lambda: Vocabulary(**broadcast_fields.value)

    def buckets(self, texts: pa.Array) -> list[Lists]:
        """Return each text's hash buckets for every n-gram length, starting with unigrams."""
        words, offsets = split_words(texts)
        head_indices = Lists(_get_head_indices(words, self.words), offsets)
        states = _lookup_or_compute(
            self.states,
            head_indices.values,
            lambda misses: _compute_crc32(words.take(misses)),
        )
        unigram_buckets = Lists(states % self.n_buckets, offsets)
        if self.longest == 1:
            return [unigram_buckets]

        bigram_starts, codes = self.pair_codes(head_indices)

        def hash_tail_bigrams(tail_indices: np.ndarray) -> np.ndarray:
            starts = bigram_starts.values[tail_indices]
            initial_states = _lookup_or_compute(
                self.open_states,
                head_indices.values[starts],
                lambda misses: _opened(states[starts[misses]]),
            )
            return (
                _compute_crc32(words.take(starts + 1), initial_states) % self.n_buckets
            )

        return [
            unigram_buckets,
            Lists(
                _lookup_or_compute(
                    self.pair_buckets,
                    _get_head_indices(codes, self.pairs),
                    hash_tail_bigrams,
                ),
                bigram_starts.offsets,
            ),
        ]

    def pair_codes(self, head_indices: Lists) -> tuple[Lists, np.ndarray]:
        """Return each bigram's start index and code. The code is -1 unless both words are in the head."""
        has_next = np.ones(len(head_indices.values), bool)
        has_next[head_indices.offsets[1:][head_indices.lengths > 0] - 1] = False
        bigram_starts = Lists(np.arange(len(has_next)), head_indices.offsets).where(
            has_next
        )
        first = head_indices.values[bigram_starts.values]
        second = head_indices.values[bigram_starts.values + 1]
        return bigram_starts, np.where(
            (first < 0) | (second < 0), -1, first * len(self.words) + second
        )


def fit_vocabulary(
    texts: DataFrame, n_buckets: int, longest: int, head_size: int
) -> Vocabulary:
    """Fit a vocabulary on all texts, caching up to ``head_size`` frequent words and as many bigrams of those words."""
    if longest not in (1, 2) or n_buckets < 1 or head_size < 1:
        raise ValueError(
            "longest must be 1 or 2, and n_buckets and head_size must be positive."
        )

    def extract_short_words(batch: pa.RecordBatch) -> pa.Array:
        tokens, _ = split_words(batch["text"])
        return tokens.filter(
            pc.less_equal(pc.binary_length(tokens), _MAX_HEAD_WORD_LENGTH)
        ).cast(pa.binary())

    words = _find_frequent_items(texts, extract_short_words, "binary", head_size).cast(
        pa.large_binary()
    )
    states = _compute_crc32(words)
    empty_bigrams = np.empty(0, np.int64)
    unigram_vocab = Vocabulary(
        n_buckets,
        longest,
        words,
        states,
        _opened(states),
        pa.array(empty_bigrams),
        empty_bigrams,
    )
    if longest == 1:
        return unigram_vocab
    get_vocab = unigram_vocab.broadcast(texts.sparkSession)

    def extract_head_bigrams(batch: pa.RecordBatch) -> pa.Array:
        tokens, offsets = split_words(batch["text"])
        _, codes = get_vocab().pair_codes(
            Lists(_get_head_indices(tokens, get_vocab().words), offsets)
        )
        return pa.array(codes[codes >= 0])

    bigrams = _find_frequent_items(texts, extract_head_bigrams, "long", head_size)
    first, second = np.divmod(bigrams.to_numpy(), max(len(words), 1))
    bigram_buckets = (
        _compute_crc32(words.take(second), unigram_vocab.open_states[first]) % n_buckets
    )
    return replace(unigram_vocab, pairs=bigrams, pair_buckets=bigram_buckets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return a flat array of UTF-8 words with each text's offset into it."""
    data = to_utf8_bytes(texts)
    normalized = _CASE_FOLD_TABLE.take(data.values)
    starts, lengths = word_spans(Lists(normalized, data.offsets))
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(normalized[normalized != _SPACE]),
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        starts.offsets,
    )


def _find_frequent_items(
    texts: DataFrame,
    extract_items: Callable[[pa.RecordBatch], pa.Array],
    item_type: str,
    k: int,
) -> pa.Array:
    """Return the approximate top ``k`` items by frequency. Each task counts over all its texts in bounded memory."""

    def merge_top_k(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        top_indices = np.argsort(-totals["counts_sum"].to_numpy(), kind="stable")[:k]
        return (
            totals.select(["values", "counts_sum"])
            .take(top_indices)
            .rename_columns(["values", "counts"])
            .to_batches()
        )

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in split_batches(batches):
            partial_counts.append(
                pa.RecordBatch.from_struct_array(extract_items(batch).value_counts())
            )
            if sum(map(len, partial_counts)) > 16 * k:
                partial_counts = merge_top_k(partial_counts)
        return iter(partial_counts and merge_top_k(partial_counts))

    counts = (
        texts.mapInArrow(count_items, f"values {item_type}, counts long")
        .groupBy("values")
        .agg(F.sum("counts").alias("n"))
    )
    return (
        counts.orderBy(F.desc("n"), "values")
        .limit(k)
        .toArrow()["values"]
        .combine_chunks()
    )


def _get_head_indices(items: pa.Array | np.ndarray, head: pa.Array) -> np.ndarray:
    return pc.index_in(items, head).fill_null(-1).to_numpy().astype(np.int64)


def _lookup_or_compute(
    cache: np.ndarray, indices: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Look up ``indices`` in ``cache``, filling misses (-1) by calling ``compute`` on their positions."""
    values = np.append(cache, 0)[indices]
    misses = np.flatnonzero(indices < 0)
    values[misses] = compute(misses)
    return values


def _compute_crc32(
    words: pa.Array, initial_states: np.ndarray | None = None
) -> np.ndarray:
    arguments = [words.to_numpy(zero_copy_only=False)] + (
        [] if initial_states is None else [initial_states.tolist()]
    )
    return np.fromiter(map(zlib.crc32, *arguments), np.int64, len(words))


def _opened(states: np.ndarray) -> np.ndarray:
    return _compute_crc32(pa.repeat(b" ", len(states)), states)
