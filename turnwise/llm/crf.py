"""A linear-chain conditional random field (Lafferty et al. 2001) for BIO (begin, inside, outside) tagging."""

from dataclasses import dataclass

import numpy as np

from turnwise.llm.text import expand_counts, lengths_to_offsets
from turnwise.models.lbfgs import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Weights are rounded to multiples of this step so that their sums are exact regardless of summation order.
_QUANTIZATION_STEP = 2.0**-16

_ALLOWED_TRANSITIONS = np.ones((len(TAGS), len(TAGS)), bool)
_ALLOWED_TRANSITIONS[OUTSIDE, INSIDE] = False


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights`` indexed by [tag, feature] and ``transitions`` indexed by [from_tag, to_tag]."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, features: list[np.ndarray], is_separator: np.ndarray
    ) -> np.ndarray:
        """Return the most probable tag sequence. Each array in ``features`` holds one feature id per token.

        Separator tokens delimit sequences and are always tagged OUTSIDE. The last token must be a separator.
        """
        scores = np.zeros((len(TAGS), len(is_separator)))
        for tag in (BEGIN, INSIDE):
            for feature_ids in features:
                scores[tag] += self.weights[tag][feature_ids]
            scores[tag, is_separator] = -np.inf
        return viterbi(self.transitions[:, :, None] + scores)


def viterbi(scores: np.ndarray) -> np.ndarray:
    """Return the best tag path from OUTSIDE to OUTSIDE. ``scores[a, b, i]`` scores tag b at token i after tag a.

    Recursively combines adjacent steps in pairs instead of advancing one step at a time. This finds the same
    path with linear work, but needs only O(log n) array operations, regardless of individual line lengths.
    """
    n = scores.shape[2]
    if n <= 1:
        return np.full(n, OUTSIDE)
    left = scores[:, :, 0 : n - 1 : 2]
    right = scores[:, :, 1::2]
    combined = np.empty((len(TAGS), len(TAGS), (n + 1) // 2))
    combined[:, :, -1] = scores[:, :, -1]
    pair_scores = np.add(
        left[:, OUTSIDE, None], right[OUTSIDE], out=combined[:, :, : n // 2]
    )
    for middle_tag in (BEGIN, INSIDE):
        np.maximum(
            pair_scores, left[:, middle_tag, None] + right[middle_tag], out=pair_scores
        )

    next_tags = viterbi(combined)[: n // 2]
    pair_idx = np.arange(n // 2)
    prev_tags = np.append(OUTSIDE, next_tags[:-1])
    tags = np.full(n, OUTSIDE)
    tags[0 : n - 1 : 2] = (
        left[prev_tags, :, pair_idx] + right[:, next_tags, pair_idx].T
    ).argmax(axis=1)
    tags[1::2] = next_tags
    return tags


def fit_crf(
    features: list[np.ndarray],
    is_separator: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    l2: float,
    max_evals: int,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. OUTSIDE weights stay zero, as only score differences matter."""
    order, batch_sizes = _pack_sequences(is_separator)
    tags = np.where(is_separator, OUTSIDE, tags)
    feature_ids = np.stack(features)[:, order]
    true_tags = tags[order]
    prev_tags = np.append(OUTSIDE, tags)[order]
    one_hot_tags = np.eye(len(TAGS))[true_tags]
    observed_counts = np.eye(len(TAGS))[prev_tags].T @ one_hot_tags
    # Precondition so that frequent features take smaller steps, which makes convergence several times faster.
    scale = np.append(
        np.tile(
            (np.bincount(feature_ids.ravel(), minlength=n_features) + 100) ** -0.25, 2
        ),
        [0.1] * 9,
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        weights = np.append(np.zeros(n_features), params[:-9]).reshape(
            len(TAGS), n_features
        )
        return LinearChainCRF(
            weights,
            np.where(
                _ALLOWED_TRANSITIONS,
                params[-9:].reshape(_ALLOWED_TRANSITIONS.shape),
                -np.inf,
            ),
        )

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scale
        model = build_model(params)
        scores = np.zeros(one_hot_tags.shape)
        for tag in (BEGIN, INSIDE):
            scores[:, tag] = model.weights[tag][feature_ids].sum(axis=0)
        log_partition, marginals, expected_counts = _forward_backward(
            np.exp(scores), np.exp(model.transitions), batch_sizes
        )
        errors = marginals - one_hot_tags
        weight_grads = [
            sum(np.bincount(row, error, n_features) for row in feature_ids)
            for error in errors.T[1:].copy()
        ]
        loss = (
            log_partition
            - (scores * one_hot_tags).sum()
            - params[-9:] @ observed_counts.ravel()
        )
        gradient = np.concatenate(
            [*weight_grads, (expected_counts - observed_counts).ravel()]
        )
        return loss + l2 / 2 * params @ params, (gradient + l2 * params) * scale

    with np.errstate(all="ignore"):
        best_params = minimize(objective, np.zeros(len(scale)), max_evals) * scale
    return build_model(np.round(best_params / _QUANTIZATION_STEP) * _QUANTIZATION_STEP)


def _pack_sequences(is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token indices in time-major order (longest sequence first) and the batch size at each position."""
    ends = np.flatnonzero(is_separator)
    starts = np.append(0, ends[:-1] + 1)
    longest_first = np.argsort(starts - ends, kind="stable")
    sequence, position = expand_counts((ends - starts)[longest_first])
    return (starts[longest_first][sequence] + position)[
        np.argsort(position, kind="stable")
    ], np.bincount(position)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, batch_sizes: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token tag marginals and expected transition counts."""
    offsets = lengths_to_offsets(batch_sizes)
    forward = np.empty_like(emissions)
    norms = np.empty((len(emissions), 1))
    prev_forward = np.tile(np.eye(len(TAGS))[OUTSIDE], (len(emissions), 1))
    for position, batch_size in enumerate(batch_sizes):
        batch = slice(offsets[position], offsets[position + 1])
        if position:
            prev_forward[batch] = forward[offsets[position - 1] :][:batch_size]
        unnormalized = prev_forward[batch] @ transitions * emissions[batch]
        norms[batch] = unnormalized @ np.ones((len(TAGS), 1))
        forward[batch] = unnormalized / norms[batch]

    backward = np.ones_like(emissions)
    messages = emissions / norms
    for position in reversed(range(len(batch_sizes))):
        batch = slice(offsets[position], offsets[position + 1])
        messages[batch] *= backward[batch]
        if position:
            backward[offsets[position - 1] :][: batch_sizes[position]] = (
                messages[batch] @ transitions.T
            )
    return (
        np.log(norms).sum() if norms.all() else np.inf,
        forward * backward,
        prev_forward.T @ messages * transitions,
    )
