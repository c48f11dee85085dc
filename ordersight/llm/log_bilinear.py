"""A log-bilinear model of token sequences, trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

A token's *code* is a path through a three-level hierarchical softmax tree with equal fan-out: a class, a *stem* in that
class, and an ending. The embeddings of the preceding stems are linearly projected to a prediction vector. At each
level, a branch's logit is the dot product of its target embedding and that vector, plus its log corpus frequency, so an
exactly normalized probability takes three small softmaxes. Ending embeddings are shared across all stems. Ending 0 is
reserved for stems with no other ending. Code 0 is the end token and also pads the context at the start of a text.
"""

from dataclasses import dataclass

import numpy as np

from ordersight.llm.arrays import Lists, lengths_to_offsets
from ordersight.llm.network import sigmoid

# Tokens per minibatch, tokens per group that shares noise samples, and noise samples per group.
_STEP_TOKENS = 4096
_SHARING_TOKENS = 32
_NOISE_TOKENS = 8
_LEARNING_RATE, _INITIAL_SCALE = 0.1, 0.05
_TOKENS_PER_PRODUCT = 1024
# Clip dot products so that their exponentials, and ratios of those exponentials, stay within float32 range.
_MAX_DOT_PRODUCT = 40


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. ``n_classes`` is the number of classes, of stems per class and of endings per stem."""

    context: int = 2
    dimensions: int = 16
    n_classes: int = 64

    def __post_init__(self) -> None:
        if (
            self.context < 1
            or self.dimensions < 2
            or self.dimensions % 2
            or self.n_classes < 2
        ):
            raise ValueError(
                "context must be positive, dimensions positive and even, and n_classes 2 or more."
            )

    @property
    def n_stems(self) -> int:
        """The number of stems, each of which has its own embeddings."""
        return self.n_classes**2

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the context embeddings, the class, stem and ending targets, and the projection matrix."""
        return np.split(
            weights,
            np.cumsum([self.n_stems, self.n_classes, self.n_stems, self.n_classes]),
        )

    def branches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the class, stem and ending of each code."""
        stems = codes // self.n_classes
        return stems // self.n_classes, stems, codes - stems * self.n_classes

    def initial_state(self, seed: int) -> np.ndarray:
        """Return initial weights, which predict each code's corpus frequency, stacked with the AdaGrad accumulators."""
        rng = np.random.default_rng(seed)
        n_rows = 2 * (self.n_stems + self.n_classes) + self.context * self.dimensions
        weights = np.zeros((n_rows, self.dimensions), np.float32)
        embeddings, *_, projection = self.split(weights)
        embeddings[:] = rng.normal(0, _INITIAL_SCALE, embeddings.shape)
        projection[:] = rng.normal(0, len(projection) ** -0.5, projection.shape)
        return np.stack([weights, np.ones_like(weights)])

    def contexts(self, texts: Lists) -> np.ndarray:
        """Return each token's context window: the preceding stems in its text, nearest first."""
        contexts = np.empty((len(texts.values), self.context), np.int32)
        prev_stems = texts.values // self.n_classes
        for lag in range(self.context):
            prev_stems = np.roll(prev_stems, 1)
            prev_stems[texts.offsets[:-1]] = 0
            contexts[:, lag] = prev_stems
        return contexts


class Trainer:
    """Trains a copy of the model state with AdaGrad, using the codes' corpus frequencies as the noise distribution."""

    def __init__(
        self,
        architecture: Architecture,
        state: np.ndarray,
        frequencies: np.ndarray,
        seed: list[int],
    ):
        self.architecture = architecture
        self.state = state.copy()
        self._cumulative = np.cumsum(frequencies)
        self._random = np.random.default_rng(seed)

    def learn(self, texts: Lists) -> None:
        """Train on every token in ``texts``. Each minibatch is a strided sample across the texts."""
        contexts = self.architecture.contexts(texts)
        n_steps = -(-len(texts.values) // _STEP_TOKENS)
        weights, squared_grad_sums = self.state
        for step in range(n_steps):
            indices = np.arange(step, len(texts.values), n_steps)
            indices = np.resize(
                indices, (_SHARING_TOKENS, -(-len(indices) // _SHARING_TOKENS))
            ).T.ravel()
            samples = (
                self._random.random((len(indices) // _SHARING_TOKENS, _NOISE_TOKENS))
                * self._cumulative[-1]
            )
            batch = (
                contexts.take(indices, axis=0),
                texts.values[indices],
                np.searchsorted(self._cumulative, samples),
            )
            gradient = compute_nce_gradient(self.architecture, weights, *batch)
            squared_grad_sums += gradient * gradient
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)


def compute_nce_gradient(
    architecture: Architecture,
    weights: np.ndarray,
    contexts: np.ndarray,
    codes: np.ndarray,
    noise: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the NCE log-likelihood for classifying ``codes`` against ``noise`` at each tree level.

    Each row of ``noise`` is shared by an equal-sized group of consecutive codes.
    """
    gradient = np.zeros_like(weights)
    embeddings, *targets, projection = architecture.split(weights)
    grad_embeddings, *grad_targets, grad_projection = architecture.split(gradient)
    context_vectors = embeddings.take(contexts, axis=0).reshape(len(codes), -1)
    predicted = context_vectors @ projection
    levels = zip(
        targets,
        architecture.branches(codes),
        architecture.branches(noise),
        grad_targets,
        strict=True,
    )
    grad_predicted = sum(
        _accumulate_nce_gradient(predicted, *level) for level in levels
    )
    grad_projection += context_vectors.T @ grad_predicted
    _scatter_add_rows(grad_embeddings, contexts, grad_predicted @ projection.T)
    return gradient


def _accumulate_nce_gradient(
    predicted: np.ndarray,
    targets: np.ndarray,
    true_ids: np.ndarray,
    noise_ids: np.ndarray,
    grad_targets: np.ndarray,
) -> np.ndarray:
    """Add one level's NCE target gradient to ``grad_targets`` and return the gradient with respect to ``predicted``.

    The frequency term in each logit cancels with that of the noise distribution, leaving only the dot product.
    """
    log_n_noise = np.float32(np.log(noise_ids.shape[1]))
    true_vectors = targets.take(true_ids, axis=0)
    noise_vectors = targets.take(noise_ids, axis=0)
    grouped_predictions = predicted.reshape(len(noise_ids), -1, predicted.shape[1])
    true_error = sigmoid(log_n_noise - np.einsum("td,td->t", predicted, true_vectors))[
        :, None
    ]
    noise_error = sigmoid(
        grouped_predictions @ noise_vectors.swapaxes(1, 2) - log_n_noise
    )
    _scatter_add_rows(grad_targets, true_ids, true_error * predicted)
    _scatter_add_rows(
        grad_targets, noise_ids, -(noise_error.swapaxes(1, 2) @ grouped_predictions)
    )
    return true_error * true_vectors - (noise_error @ noise_vectors).reshape(
        predicted.shape
    )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[rows] += updates``, accumulating duplicate indices. Flat complex64 views are fastest in NumPy."""
    n_pairs = table.shape[1] // 2
    flat_indices = rows.astype(np.intp).reshape(-1, 1) * n_pairs + np.arange(n_pairs)
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        updates.ravel().view(np.complex64),
    )


def compute_branch_priors(frequencies: np.ndarray) -> list[np.ndarray]:
    """Compute class, stem and ending priors from stem-by-ending frequencies, normalized over sibling nodes."""
    by_stem = np.maximum(frequencies, 1e-300)
    by_class = by_stem.sum(1).reshape(by_stem.shape[1], -1)
    return [
        (level / level.sum(-1, keepdims=True)).astype(np.float32)
        for level in (by_class.sum(1), by_class, by_stem)
    ]


def compute_log_probabilities(
    architecture: Architecture,
    weights: np.ndarray,
    priors: list[np.ndarray],
    contexts: np.ndarray,
    codes: np.ndarray,
) -> np.ndarray:
    """Return the natural log probability of each code given its context, normalized over all codes."""
    embeddings, class_targets, stem_targets, ending_targets, projection = (
        architecture.split(weights)
    )
    class_priors, stem_priors, ending_priors = priors
    fan_out, (classes, stems, endings) = architecture.n_classes, architecture.branches(
        codes
    )

    log_probs = np.log(
        class_priors[classes].astype(float)
        * stem_priors.take(stems)
        * ending_priors.take(codes)
    )
    by_class = np.argsort(classes.astype(np.min_scalar_type(fan_out)), kind="stable")
    for class_id, class_rows in enumerate(
        Lists(by_class, lengths_to_offsets(np.bincount(classes, minlength=fan_out)))
    ):
        class_stem_targets = stem_targets[class_id * fan_out : (class_id + 1) * fan_out]
        for start in range(0, len(class_rows), _TOKENS_PER_PRODUCT):
            rows = class_rows[start : start + _TOKENS_PER_PRODUCT]
            predicted = (
                embeddings.take(contexts.take(rows, axis=0), axis=0).reshape(
                    len(rows), -1
                )
                @ projection
            )
            lift = _log_lift(predicted, class_targets, class_priors, class_id)
            lift += _log_lift(
                predicted,
                class_stem_targets,
                stem_priors[class_id],
                stems[rows] - class_id * fan_out,
            )
            if endings[rows].any():
                lift += _log_lift(
                    predicted,
                    ending_targets,
                    ending_priors.take(stems[rows], axis=0),
                    endings[rows],
                )
            log_probs[rows] += lift
    return log_probs


def _log_lift(
    predicted: np.ndarray,
    targets: np.ndarray,
    priors: np.ndarray,
    true_ids: np.ndarray | int,
) -> np.ndarray:
    """Return the log ratio of the true target's softmax probability to its prior, for each prediction."""
    scores = predicted @ targets.T
    np.exp(scores.clip(-_MAX_DOT_PRODUCT, _MAX_DOT_PRODUCT, out=scores), out=scores)
    normalizers = scores @ priors if priors.ndim == 1 else np.vecdot(scores, priors)
    return np.log(scores[np.arange(len(scores)), true_ids] / normalizers)
