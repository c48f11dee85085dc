"""NumPy byte and word operations on Arrow strings. Tokenization and null handling match :mod:`ordersight.llm.text`."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersight.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    lengths_to_offsets,
    expand_ranges,
    mix64,
)

# Sized so that the arrays built from one chunk fit in a CPU core's cache.
_CHUNK_BYTES = 1 << 18
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split the texts into chunks of a few hundred kilobytes. A longer text gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`chunk_slices` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def to_utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_spans(texts: Lists) -> tuple[Lists, np.ndarray]:
    """Return the word start offsets into ``texts.values``, grouped by text, and the byte length of each word."""
    in_word = (texts.values != 0x20) & (texts.values - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Lists(starts, np.searchsorted(starts, texts.offsets)), ends - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked_block = uint64_view[start] & _LOW_BYTES.take(
            remaining_bytes, mode="clip"
        )
        return mix64(masked_block + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = expand_ranges(1, (lengths[long_spans] - 1) // 8)
    span_ids = long_spans[extra_blocks.owners]
    block_offsets = 8 * extra_blocks.values
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets),
    )
    return hashes


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A-Z in a byte array."""
    return data + (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))


def hash_words(texts: pa.Array) -> Lists:
    """Compute a 64-bit hash of every word in each text, after lowercasing A-Z."""
    data = to_utf8_bytes(texts)
    starts, lengths = word_spans(data)
    return Lists(
        hash_spans(ascii_lower(data.values), starts.values, lengths), starts.offsets
    )
