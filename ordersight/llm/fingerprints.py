"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 64-byte sliding window of a text is ranked by the rarity of its entropy level. A window is selected as a *feature*
if it is the rarest in enough of the neighbourhoods that contain it. Selection depends only on nearby bytes, so it is
unaffected by edits elsewhere. The distinct features are inserted into a sequence of Bloom filters, which forms the
fingerprint: 256 bytes for roughly every 9 kB of text.

Fingerprints are computed and compared with column functions that need no shuffle. Duplicate rows therefore get
identical results, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    mark_run_starts,
)
from ordersight.llm.merging import merge_arrays
from ordersight.llm.text import text_or_empty
from ordersight.llm.text_arrays import chunk_slices, hash_spans, to_utf8_bytes

WINDOW_BYTES = 64
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_FILTER_BITS = 8 * FILTER_BYTES
# A neighbourhood is 64 consecutive windows; a feature must be the rarest window in at least 16 neighbourhoods.
_NEIGHBOURHOOD, _MIN_WINS = 64, 16
# Entropy is scaled to 0-1000, where 1000 is the maximum for a window. Windows that cross a text boundary are invalid.
_ENTROPY_LEVELS = np.arange(1002)
_INVALID_LEVEL = 1001
# Exclude extreme entropy levels from feature selection: padding and byte tables look alike in unrelated texts.
_IS_WEAK = (_ENTROPY_LEVELS <= 100) | (_ENTROPY_LEVELS > 990)
_WEAK_RANK = len(_ENTROPY_LEVELS)
# Prose has about four bits of entropy per byte, out of a possible six.
_PROSE_ENTROPY_LEVEL = 667
_SLAB_WINDOWS = 1 << 16
_PLACE_BITS = 17
_FRACTION_BITS = 12
# An overlap is significant if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE = 4


def fingerprint(
    text: Column | str = "text", entropy_counts: np.ndarray | None = None
) -> Column:
    """Compute a deterministic binary fingerprint of the full text.

    Null or empty text produces an empty fingerprint. A text with no features, such as one shorter than 64 bytes, is
    hashed as a single feature and matches only exact duplicates. Long texts are ranked in chunks to bound memory use.

    Args:
        entropy_counts: histogram from :func:`compute_entropy_histogram`. By default, rarity is the distance from the
            typical entropy of prose, which keeps fingerprints comparable across corpora.
    """
    frequency_scores = (
        -abs(_ENTROPY_LEVELS - _PROSE_ENTROPY_LEVEL)
        if entropy_counts is None
        else entropy_counts
    )
    ranks = np.where(
        _IS_WEAK, _WEAK_RANK, np.argsort(np.argsort(frequency_scores, kind="stable"))
    ).astype(np.uint32)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                digest
                for chunk in chunk_slices(texts)
                for digest in _compute_digests(to_utf8_bytes(texts[chunk]), ranks)
            ],
            pa.binary(),
        )

    return F.arrow_udf(fingerprint_batch, "binary")(text_or_empty(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute a symmetric similarity score from 0 to 1 for two fingerprints.

    The score is the chance-corrected fraction of one fingerprint's set bits found in the other, in whichever direction
    is higher. It is high when one text is an excerpt of the other and is at least 1,000 bytes long. Features near an
    excerpt's boundaries differ from the source's, so excerpts of a few hundred bytes often score 0. Null fingerprints
    are treated as empty. Two empty fingerprints score 1; an empty and a non-empty fingerprint score 0.
    """

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            _compute_similarity(
                _unpack_filters(left_batch), _unpack_filters(right_batch)
            )
        )

    return F.arrow_udf(compare_batch, "double")(left, right)


def compute_entropy_histogram(docs: DataFrame) -> np.ndarray:
    """Count the windows at each entropy level across all full texts, to measure rarity in this corpus.

    Null texts and texts shorter than 64 bytes have no windows. Duplicate rows all count, and other columns are ignored.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros_like(_ENTROPY_LEVELS)
        for texts in (to_utf8_bytes(batch["text"]) for batch in batches):
            for start in range(0, len(texts.values), _SLAB_WINDOWS):
                counts += np.bincount(
                    _compute_window_levels(texts, start, start + _SLAB_WINDOWS),
                    minlength=len(counts),
                )
        return counts * (_ENTROPY_LEVELS != _INVALID_LEVEL)

    return merge_arrays(
        docs.select(text_or_empty().alias("text")),
        count_levels,
        np.zeros_like(_ENTROPY_LEVELS),
    )


def _compute_entropy_gains() -> np.ndarray:
    """Return the fixed-point entropy gain from adding a byte to a window, indexed by that byte's current count."""
    probabilities = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
    terms = np.round(
        -probabilities
        * np.log2(probabilities)
        / np.log2(WINDOW_BYTES)
        * (1000 << _FRACTION_BITS)
    )
    return np.diff(terms, prepend=0).astype(np.int32)


_ENTROPY_GAINS = _compute_entropy_gains()


def _compute_entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute each sliding window's entropy level incrementally. Integer arithmetic keeps the running sum exact."""
    matches_after, matches_before = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_after[:-distance] += matches
        matches_before[distance:] += matches
    deltas = _ENTROPY_GAINS.take(matches_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_GAINS.take(matches_after[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _FRACTION_BITS


def _compute_window_levels(texts: Lists, start: int, end: int) -> np.ndarray:
    """Return the entropy levels of windows starting in byte range ``[start, end)``, which may extend past the data."""
    levels = np.full(end - start, _INVALID_LEVEL)
    clamped_start = max(start, 0)
    in_bounds_levels = _compute_entropy_levels(
        texts.values[clamped_start : end + WINDOW_BYTES - 1]
    )
    levels[clamped_start - start :][: len(in_bounds_levels)] = in_bounds_levels
    boundaries = texts.offsets[
        slice(*np.searchsorted(texts.offsets, [start, end + WINDOW_BYTES]))
    ]
    invalid_starts = (boundaries[:, None] - np.arange(1, WINDOW_BYTES)).ravel()
    levels[
        invalid_starts[(invalid_starts >= start) & (invalid_starts < end)] - start
    ] = _INVALID_LEVEL
    return levels


def _find_feature_starts(texts: Lists, ranks: np.ndarray) -> np.ndarray:
    """Return feature start offsets in ascending order. Ties in rarity go to the leftmost window."""
    feature_starts = [np.empty(0, np.int64)]
    margin = _NEIGHBOURHOOD - 1
    for start in range(0, len(texts.values), _SLAB_WINDOWS):
        end = min(start + _SLAB_WINDOWS, len(texts.values))
        min_keys = (
            ranks.take(_compute_window_levels(texts, start - margin, end + margin))
            << _PLACE_BITS
        )
        min_keys |= np.arange(len(min_keys), dtype=np.uint32)
        for step in range(margin.bit_length()):
            min_keys = np.minimum(min_keys[: -(1 << step)], min_keys[1 << step :])
        run_starts = np.flatnonzero(mark_run_starts(min_keys))
        selected = min_keys[
            run_starts[np.diff(run_starts, append=len(min_keys)) >= _MIN_WINS]
        ].astype(np.int64)
        offsets = selected % (1 << _PLACE_BITS) + start - margin
        feature_starts.append(
            offsets[
                (selected >> _PLACE_BITS != _WEAK_RANK)
                & (offsets >= start)
                & (offsets < end)
            ]
        )
    return np.concatenate(feature_starts)


def _extract_feature_hashes(texts: Lists, ranks: np.ndarray) -> Lists:
    """Return each text's distinct feature hashes in order of first occurrence."""
    starts = _find_feature_starts(texts, ranks)
    offsets = np.searchsorted(starts, texts.offsets)
    is_featureless = (np.diff(offsets) == 0) & (texts.lengths > 0)
    lengths = np.insert(
        np.full(len(starts), WINDOW_BYTES),
        offsets[:-1][is_featureless],
        texts.lengths[is_featureless],
    )
    starts = np.insert(
        starts, offsets[:-1][is_featureless], texts.offsets[:-1][is_featureless]
    )
    features = Lists(
        mix64(hash_spans(texts.values, starts, lengths)),
        offsets + lengths_to_offsets(is_featureless),
    )
    return features.where(
        ~pd.Index(
            features.values + features.owners.view(np.uint64) * GOLDEN_GAMMA
        ).duplicated()
    )


def _compute_digests(texts: Lists, ranks: np.ndarray) -> list[bytes]:
    features = _extract_feature_hashes(texts, ranks)
    filter_offsets = lengths_to_offsets(-(-features.lengths // FEATURES_PER_FILTER))
    filter_indices = (
        expand_ranges(
            filter_offsets[:-1] * FEATURES_PER_FILTER, features.lengths
        ).values
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    hashes = features.values
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(_FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return [
        filters.tobytes()
        for filters in Lists(np.packbits(bits, axis=1), filter_offsets)
    ]


def _unpack_filters(fingerprints: pa.Array) -> Lists:
    """Unpack each fingerprint into its Bloom filters, with one row of 64-bit words per filter."""
    data = to_utf8_bytes(fingerprints)
    if (data.offsets % FILTER_BYTES).any():
        raise ValueError(f"A fingerprint is a multiple of {FILTER_BYTES} bytes long.")
    return Lists(
        data.values.view(np.uint64).reshape(-1, FILTER_BYTES // 8),
        data.offsets // FILTER_BYTES,
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(1, dtype=np.int64)


def _compute_similarity(left: Lists, right: Lists) -> np.ndarray:
    """Compute the row-wise similarity of two Bloom filter sequences.

    Each filter's match scores are summed because an insertion in the text shifts features into the next filter.
    """
    left_bits = _count_set_bits(left.values)
    right_bits = _count_set_bits(right.values)
    row_indices = left.owners
    left_scores = np.zeros(len(left_bits))
    right_scores = np.zeros(len(right_bits))
    n_right_filters = right.lengths[row_indices]
    for filter_index in range(n_right_filters.max(initial=0)):
        left_indices = np.flatnonzero(n_right_filters > filter_index)
        right_indices = right.offsets[row_indices[left_indices]] + filter_index
        overlap = _count_set_bits(
            left.values[left_indices] & right.values[right_indices]
        )
        left_counts = left_bits[left_indices]
        right_counts = right_bits[right_indices]
        expected = left_counts * right_counts / _FILTER_BITS
        stddev = np.sqrt(
            expected
            * (1 - left_counts / _FILTER_BITS)
            * (1 - right_counts / _FILTER_BITS)
        )
        has_min_overlap = overlap >= np.minimum(
            np.minimum(left_counts, right_counts), BITS_PER_FEATURE
        )
        is_match = has_min_overlap & (overlap > expected + _SIGNIFICANCE * stddev)
        left_scores[left_indices[is_match]] += (overlap - expected)[is_match] / (
            left_counts - expected
        )[is_match]
        np.add.at(
            right_scores,
            right_indices[is_match],
            (overlap - expected)[is_match] / (right_counts - expected)[is_match],
        )

    sides = (left, left_bits, left_scores), (right, right_bits, right_scores)
    containment = [
        filters.sum(bits * np.minimum(scores, 1)) / np.maximum(filters.sum(bits), 1)
        for filters, bits, scores in sides
    ]
    return np.where(left.lengths + right.lengths == 0, 1.0, np.maximum(*containment))
