"""Score texts with a log-bilinear language model and an add-one smoothed unigram baseline, both fitted on a corpus.

A text is tokenized into ASCII-lowercased words followed by one end token. Every word has a code in the hierarchical
softmax tree, regardless of vocabulary size. Half of the stems are reserved for the most frequent words. Every other
word gets a *spelling code*: its prefix is hashed to one of the remaining stems and its suffix to an ending, so it
shares parameters with similarly spelled words, both as a target and as context. Words with the same code split its
probability in proportion to their exact add-one counts, and all out-of-vocabulary words share one code. The model and
the baseline therefore cover the same vocabulary and are comparable. The vocabulary remains a distributed table, keyed
by 63-bit word hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersight.llm.arrays import GOLDEN_GAMMA, Lists
from ordersight.llm.counts import (
    CountLookup,
    KeySpace,
    count_composite_keys,
    assign_shard_keys,
    map_with_counts,
)
from ordersight.llm.frames import freeing_shuffles, hash_bucket, stage
from ordersight.llm.log_bilinear import (
    Architecture,
    Trainer,
    compute_branch_priors,
    compute_log_probabilities,
)
from ordersight.llm.merging import merge_arrays
from ordersight.llm.text import text_or_empty
from ordersight.llm.text_arrays import (
    ascii_lower,
    split_batches,
    hash_spans,
    to_utf8_bytes,
    hash_words,
    word_spans,
)

_END, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_KEY_BITS = 63
_STEM_BYTES, _ENDING_BYTES = 3, 2
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, as returned by :func:`fit_language_model`.

    Attributes:
        word_counts: ``key`` and ``count`` of every distinct training word, staged in the shared scratch directory.
        n_tokens: the number of training tokens, including end tokens.
        n_distinct: the number of distinct training tokens.
        common_words: the keys of the words with a dedicated stem, most frequent first.
        code_counts: the sum of the add-one token counts for each code, indexed by stem and ending.
    """

    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    common_words: np.ndarray
    code_counts: np.ndarray
    architecture: Architecture
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    *,
    epochs: int = 1,
    syncs: int = 4,
    bytes_per_shard: int = 1 << 24,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in the corpus and train the model on every token, without truncating texts.

    Each text's hash assigns it to a shard of about ``bytes_per_shard`` and sets its order within that shard, so the
    model does not depend on the file layout or partitioning of ``docs``. Each shard trains a replica of the weights.
    The replicas and their optimizer states are averaged ``syncs`` times per epoch, weighted by token count. The
    broadcast size depends only on ``architecture`` and is under 4 MB by default.

    A text that is null or has no words is a single end token, and duplicate rows are counted each time. Other columns
    are ignored. With empty input, the model gives the end token and the unknown token equal probability.
    """
    texts = docs.select(F.lit(seed).alias("id"), text_or_empty().alias("text"))
    n_endings = architecture.n_classes

    def extract_composite_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_keys, spelling_codes = _extract_keys_and_spelling_codes(
            batch, architecture
        )
        return pa.record_batch(
            {"key": word_keys.values.view(np.int64), "spelling": spelling_codes}
        )

    vocab = stage(
        count_composite_keys(texts, extract_composite_keys, "key long, spelling int")
    )
    n_texts = texts.count()
    top_words = (
        vocab.orderBy(F.desc("count"), "key")
        .limit(architecture.n_stems // 2 - _FIRST_WORD)
        .toArrow()
    )
    common_words = top_words["key"].to_numpy().view(np.uint64)
    common_counts = top_words["count"].to_numpy() + 1
    agg_exprs = F.sum("count").alias("n_words"), F.count("*").alias("n_distinct")
    spelling_codes, n_words, n_distinct = map(
        np.asarray, vocab.groupBy("spelling").agg(*agg_exprs).toArrow().columns
    )

    code_counts = np.zeros((architecture.n_stems, n_endings), np.int64)
    code_counts.flat[spelling_codes] = n_words + n_distinct
    np.subtract.at(code_counts.ravel(), top_words["spelling"].to_numpy(), common_counts)
    code_counts[: _FIRST_WORD + len(common_words), 0] = [n_texts + 1, 1, *common_counts]

    state, (keyed_texts, n_bytes) = architecture.initial_state(seed), assign_shard_keys(
        texts
    )
    for sync in range(epochs * syncs):
        split = keyed_texts.where(F.pmod("lot", F.lit(syncs)) == sync % syncs)
        n_shards = math.ceil(n_bytes / bytes_per_shard) or 1
        state = _train_and_average_shards(
            split,
            n_shards,
            common_words,
            code_counts,
            architecture,
            state,
            [seed, sync],
        )
    totals = int(n_words.sum()) + n_texts, int(n_distinct.sum()) + (n_texts > 0)
    return LanguageModel(
        vocab.drop("spelling"),
        *totals,
        common_words,
        code_counts,
        architecture,
        state[0],
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id"
) -> DataFrame:
    """Score each text in full, returning one row per input row even if ids are null or duplicated.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``. The scores are
    the log10 probabilities of the text under the unigram baseline and the model, respectively. A text that is null or
    has no words is a single end token. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty().alias("text"))
    priors = compute_branch_priors(model.code_counts)
    tables = (
        pd.Index(model.common_words),
        model.code_counts.ravel(),
        model.weights,
        priors,
    )
    tables_bc = docs.sparkSession.sparkContext.broadcast(tables)
    architecture = model.architecture
    smoothed_total = model.n_tokens + model.n_distinct + 1
    end_is_known = model.n_tokens > 0
    end_base_score = np.log10(model.code_counts[_END, 0] / smoothed_total)

    def score_batch(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        common_words, code_counts, *params = tables_bc.value
        keys, spelling_codes = _extract_keys_and_spelling_codes(batch, architecture)
        counts = lookup_counts(keys.values)
        codes = _encode_words(keys, spelling_codes, common_words, architecture)
        # Out-of-vocabulary words use the unknown code as targets, but keep their spelling codes as context.
        contexts = architecture.contexts(_append_end_tokens(codes, keys))
        codes[counts == 0] = _UNKNOWN * architecture.n_classes
        tokens = _append_end_tokens(codes, keys)
        log_counts = np.log10(counts + 1)
        log_probs = tokens.sum(
            compute_log_probabilities(architecture, *params, contexts, tokens.values)
        ) / np.log(10)
        scores = {
            "n_tokens": tokens.lengths,
            "n_known": keys.sum(counts > 0) + end_is_known,
            "base_score": keys.sum(log_counts - np.log10(smoothed_total))
            + end_base_score,
            "score": log_probs + keys.sum(log_counts - np.log10(code_counts[codes])),
        }
        return pa.record_batch({"id": batch["id"], **scores})

    keyed_texts, n_bytes = assign_shard_keys(texts)
    # Each bucket also holds part of the vocabulary, at about eight bytes per word.
    key_space = KeySpace.of_corpus(_KEY_BITS, texts, max(n_bytes, 8 * model.n_distinct))
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    scores = map_with_counts(
        keyed_texts,
        _extract_word_keys,
        key_space,
        score_batch,
        schema,
        table=model.word_counts,
    )
    return scores.withColumnRenamed("id", id_column)


def _extract_word_keys(batch: pa.RecordBatch) -> np.ndarray:
    return hash_words(batch["text"]).values >> (64 - _KEY_BITS)


def _extract_keys_and_spelling_codes(
    batch: pa.RecordBatch, architecture: Architecture
) -> tuple[Lists, np.ndarray]:
    """Return each word's hash key and the spelling code derived from its prefix and suffix."""
    text_bytes = to_utf8_bytes(batch["text"])
    (starts, lengths), lowered = word_spans(text_bytes), ascii_lower(text_bytes.values)
    byte_windows = np.ndarray(
        len(lowered) + 1, "<u4", np.append(lowered, np.zeros(4, np.uint8)), strides=(1,)
    )

    def hash_affixes(
        buckets: range, affix_starts: np.ndarray, max_bytes: int
    ) -> np.ndarray:
        masks = np.array(
            [(1 << 8 * n_bytes) - 1 for n_bytes in range(max_bytes + 1)], np.uint32
        )
        hashes = (
            byte_windows[affix_starts] & masks.take(lengths, mode="clip")
        ) * GOLDEN_GAMMA >> 32
        return buckets.start + (hashes * len(buckets) >> 32).astype(np.int32)

    suffix_starts = starts.values + np.maximum(lengths - _ENDING_BYTES, 0)
    stems = hash_affixes(
        range(architecture.n_stems // 2, architecture.n_stems),
        starts.values,
        _STEM_BYTES,
    )
    endings = hash_affixes(
        range(1, architecture.n_classes), suffix_starts, _ENDING_BYTES
    )
    keys = hash_spans(lowered, starts.values, lengths) >> (64 - _KEY_BITS)
    return Lists(keys, starts.offsets), stems * architecture.n_classes + endings


def _encode_words(
    keys: Lists,
    spelling_codes: np.ndarray,
    common_words: pd.Index,
    architecture: Architecture,
) -> np.ndarray:
    ranks = common_words.get_indexer(keys.values)
    return np.where(
        ranks < 0, spelling_codes, (ranks + _FIRST_WORD) * architecture.n_classes
    ).astype(np.int32)


def _append_end_tokens(codes: np.ndarray, keys: Lists) -> Lists:
    return Lists(
        np.insert(codes, keys.offsets[1:], _END),
        keys.offsets + np.arange(len(keys.offsets)),
    )


def _train_and_average_shards(
    keyed_texts: DataFrame,
    n_shards: int,
    common_words: np.ndarray,
    code_counts: np.ndarray,
    architecture: Architecture,
    state: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Shard the output of :func:`assign_shard_keys`, train each shard from ``state``, and average the new states."""
    initial_bc = keyed_texts.sparkSession.sparkContext.broadcast(
        (pd.Index(common_words), state, code_counts)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        word_index, *trainer_args = initial_bc.value
        trainer = Trainer(
            architecture, *trainer_args, [*seed, TaskContext.get().partitionId()]
        )
        n_tokens = 0
        for batch in split_batches(batches):
            keys, spelling_codes = _extract_keys_and_spelling_codes(batch, architecture)
            tokens = _append_end_tokens(
                _encode_words(keys, spelling_codes, word_index, architecture), keys
            )
            trainer.learn(tokens)
            n_tokens += len(tokens.values)
        return n_tokens * np.append(trainer.state, 1)

    shards = keyed_texts.repartitionById(n_shards, hash_bucket(n_shards, "lot"))
    exploded = shards.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))
    sorted_texts = exploded.sortWithinPartitions(F.xxhash64("lot", "copy")).select(
        "text"
    )
    with freeing_shuffles(keyed_texts.sparkSession):
        totals = merge_arrays(
            sorted_texts,
            train_shard,
            np.zeros(state.size + 1, np.float32),
            n_partitions=n_shards,
        )
    return (totals[:-1] / totals[-1]).reshape(state.shape) if totals[-1] else state
