"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions and are bit-sliced,
with one bit per language in each cell, so two lookups give the bitmask of all languages that contain an n-gram. The
predicted language is the one that matches the most n-grams in the text, after correcting for each filter's expected
false positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.arrays import Lists, lengths_to_offsets, mark_run_starts
from ordersight.llm.counts import count_keys
from ordersight.llm.frames import stage
from ordersight.llm.merging import merge_arrays
from ordersight.llm.text import text_or_empty
from ordersight.llm.text_arrays import chunk_slices
from ordersight.sources.storage import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_CELLS_PER_GRAM = 8
# Odd 32-bit multipliers: one for the rolling n-gram hash, and one for each Bloom filter hash function.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOOM_HASH_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
# Distinguishes letters from combining marks in the normalization table.
_LETTER_FLAG = 1 << 31
_MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. The filter for ``languages[i]`` is bit ``i % 8`` of each cell in ``planes[i // 8]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the expected false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _MASK_TO_BITS for plane in self.planes
        ]
        return (
            np.ravel(set_bit_counts)[: len(self.languages)] / self.planes.shape[1]
        ) ** len(_BLOOM_HASH_MULTIPLIERS)


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 3, 4),
    min_share: float = 4e-6,
    min_ratio: float = 0.1,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the full ``text`` of all rows with a non-null ``lang``.

    Null texts and texts without letters contribute nothing, duplicate rows are counted each time, and other columns are
    ignored. If no rows are labelled, the result has no languages. More than 256 languages raise a ``ValueError``.

    Args:
        orders: the n-gram lengths, counting letters and word separators.
        min_share: the minimum relative frequency of an n-gram within a language. This limits each filter to
            ``1 / min_share`` n-grams; with the default, eight languages take at most 2 MB.
        min_ratio: the minimum ratio of that frequency to the n-gram's highest frequency in any language. This filters
            out n-grams from foreign-language quotations and mislabelled rows.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    languages = sorted(
        row[0]
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    if not languages:
        return LanguageFilters(
            (), tuple(orders), np.zeros((0, _CELLS_PER_GRAM), np.uint8)
        )
    norm_table_bc = docs.sparkSession.sparkContext.broadcast(
        _build_normalization_table()
    )

    def extract_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
        chars = _normalize_texts(batch["text"], norm_table_bc.value)
        lang_ids = np.repeat(
            batch["language"].to_numpy().astype(np.uint8), chars.lengths
        )
        ngrams = _hash_ngrams(chars, orders)
        return np.concatenate(
            [
                (hashes * np.uint64(MAX_LANGUAGES) + lang_ids)[is_valid]
                for hashes, is_valid in ngrams
            ]
        )

    indexed = labelled.select(
        "text",
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
    )
    with scratch_scope(docs.sparkSession):
        counts = stage(count_keys(indexed, extract_ngram_keys))
        counts = counts.selectExpr(
            f"key div {MAX_LANGUAGES} gram",
            f"int(key % {MAX_LANGUAGES}) language",
            "count",
        )
        distinctive_ngrams = _select_distinctive_ngrams(
            counts, len(languages), min_share, min_ratio
        )
        return LanguageFilters(
            tuple(languages),
            tuple(orders),
            _build_bloom_planes(distinctive_ngrams, len(languages)),
        )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using only the full ``text``.

    The score is the fraction of the text's n-grams that match the predicted language, corrected for false positives,
    from 0 to 1. The result is ``und`` with score 0 if the text is null or has no letters, or if ``filters`` has no
    languages. Ties go to the language that sorts first. All rows are preserved, including duplicates, and empty input
    gives empty output.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.6,
) -> DataFrame:
    """Keep rows that :func:`identify_language` assigns to one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and all fitted languages are allowed by default. A text in one of them scores near 1,
    an even mix of two scripts near 0.5, and an unknown script near 0. If ``filters`` has no languages, texts cannot be
    classified, so every text that contains a letter is kept.
    """
    if not filters.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs, filters)
    allowed = filters.languages if languages is None else languages
    return docs.where(
        prediction["lang_pred"].isin(list(allowed)) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (_build_normalization_table(), filters.planes)
    )
    labels = pa.array([*filters.languages, UNDETERMINED])
    orders = filters.orders
    fp_rates = filters.false_positive_rates()

    def predict_batch(texts: pa.Array) -> pa.Array:
        norm_table, planes = tables_bc.value
        lang_ids = np.full(len(texts), len(fp_rates))
        scores = np.zeros(len(texts))
        for chunk in chunk_slices(texts) if len(planes) else ():
            chars = _normalize_texts(texts[chunk], norm_table)
            match_rates = _compute_match_rates(chars, orders, planes)[
                :, : len(fp_rates)
            ]
            corrected_rates = (match_rates - fp_rates) / (1 - fp_rates)
            has_letter = chars.sum(chars.values >= _LETTER_FLAG) > 0
            lang_ids[chunk][has_letter] = corrected_rates.argmax(1)[has_letter]
            scores[chunk][has_letter] = corrected_rates.max(1).clip(0, 1)[has_letter]
        return pa.StructArray.from_arrays(
            [labels.take(lang_ids), pa.array(scores)], ["lang_pred", "score"]
        )

    return F.arrow_udf(predict_batch, "lang_pred string, score double")(text_or_empty())


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, keeps marks and maps everything else to a space."""
    norm_table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(norm_table))))
    ):
        if category[0] == "L":
            norm_table[code_point] = ord(chr(code_point).lower()[0]) | _LETTER_FLAG
        elif category[0] == "M":
            norm_table[code_point] = code_point
    return norm_table


def _normalize_texts(texts: pa.Array, norm_table: np.ndarray) -> Lists:
    """Convert each text to normalized code points, with a single space before, between and after its words."""
    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = norm_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    chars = Lists(code_points, lengths_to_offsets([len(text) for text in padded]))
    keep_mask = (code_points != _SPACE) | mark_run_starts(code_points)
    keep_mask[chars.offsets[:-1]] = True
    return chars.where(keep_mask)


def _hash_ngrams(
    chars: Lists, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash at every position and a mask of the n-grams that end within their text."""
    hashes = np.zeros(len(chars.values), np.uint32)
    is_valid = np.ones(len(chars.values), bool)
    for shift in range(max(orders)):
        next_chars = chars.values[shift:]
        hashes[: len(next_chars)] ^= next_chars
        hashes *= _ROLLING_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if shift + 1 in orders:
            yield hashes.copy(), is_valid.copy()
        is_valid[np.maximum(chars.offsets[1:] - shift - 1, chars.offsets[:-1])] = False


def _get_bloom_indices(hashes: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return the Bloom filter cell indices for each n-gram hash. ``n_cells`` must be a power of two."""
    return [
        (hashes * multiplier) >> (33 - n_cells.bit_length())
        for multiplier in _BLOOM_HASH_MULTIPLIERS
    ]


def _compute_match_rates(
    chars: Lists, orders: Sequence[int], planes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's n-grams that match each language's Bloom filter."""
    mask_counts = np.zeros((len(planes), len(chars) * 256))
    row_offsets = chars.owners * 256
    for hashes, is_valid in _hash_ngrams(chars, orders):
        first_indices, second_indices = _get_bloom_indices(hashes, planes.shape[1])
        for plane, counts in zip(planes, mask_counts, strict=True):
            masks = (plane.take(first_indices) & plane.take(second_indices)) * is_valid
            counts += np.bincount(row_offsets + masks, minlength=len(counts))
    ngram_counts = sum(
        np.maximum(chars.lengths - order + 1, 0) for order in set(orders)
    )
    match_counts = np.hstack(mask_counts.reshape(len(planes), -1, 256) @ _MASK_TO_BITS)
    return match_counts / np.maximum(ngram_counts, 1)[:, None]


def _select_distinctive_ngrams(
    counts: DataFrame, n_languages: int, min_share: float, min_ratio: float
) -> DataFrame:
    totals = dict(counts.groupBy("language").sum("count").collect())
    lang_total = F.get(
        F.lit([float(totals.get(lang_id, 1)) for lang_id in range(n_languages)]),
        "language",
    )
    shares = counts.withColumn("share", F.col("count") / lang_total).where(
        F.col("share") >= min_share
    )
    # Window partitions stay small: each n-gram has at most one row per language.
    with_max_share = shares.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    return with_max_share.where(F.col("share") >= min_ratio * F.col("highest")).select(
        "gram", "language"
    )


def _build_bloom_planes(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    max_ngrams = max(
        (row["count"] for row in ngrams.groupBy("language").count().collect()),
        default=1,
    )
    shape = -(-n_languages // 8), 1 << (max_ngrams * _CELLS_PER_GRAM - 1).bit_length()

    def build_partition_planes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        planes = np.zeros(shape, np.uint8)
        for batch in batches:
            plane_indices, bit_indices = np.divmod(batch["language"].to_numpy(), 8)
            for cell_indices in _get_bloom_indices(
                batch["gram"].to_numpy().astype(np.uint32), shape[1]
            ):
                np.bitwise_or.at(
                    planes,
                    (plane_indices, cell_indices),
                    (1 << bit_indices).astype(np.uint8),
                )
        return planes

    return merge_arrays(
        ngrams, build_partition_planes, np.zeros(shape, np.uint8), np.bitwise_or
    )
