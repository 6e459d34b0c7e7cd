"""A document quality classifier trained with positive-unlabeled (PU) learning (Kiryo et al. 2017).

No negative labels are needed. Let p and u be the mean scores of trusted (positive) and unlabeled documents.

1. A ranking model minimizes (1 - p) + u on half of the documents. This ranks positives above negatives
   regardless of class balance.
2. Above a high enough ranking score, nearly all unlabeled documents are positive. On the held-out half, the ratio
   of the unlabeled and trusted fractions above that score estimates the class *prior* (Garg et al. 2021).
3. The classifier minimizes the non-negative risk prior * (1 - p) + max(0, u - prior * p). The second term is an
   unbiased estimate of the loss on negatives, clamped at zero to prevent overfitting.

Features are computed once. Each training step is then one Spark job over the features of all documents.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, floor, greatest, least, lit

from turnwise.llm.tasks import make_arrow_udf, temp_column_name
from turnwise.llm.text import (
    DIGIT,
    LOWER,
    NEWLINE,
    SYMBOL,
    UPPER,
    Scanner,
    Words,
    combine_hashes,
    find_runs,
    to_strings,
)
from turnwise.operators.frames import from_matrix, summarize, to_matrix
from turnwise.operators.sums import VectorSums
from turnwise.storage.scratch import materialize

# Punctuation found in ordinary prose.
_PUNCTUATION = ".,;:'\"()-?’“”«»—。、，"
_SENTENCE_ENDS = ".!?。"

N_FEATURES = 1 + 2 * 12

# Line search step sizes, all evaluated for each direction in a single pass.
_STEP_LENGTHS = np.array([0.05, 0.25, 1.0, 3.0])

# Use few thresholds to estimate the prior, since the minimum of many noisy estimates is biased low.
_BINS_PER_LOGIT, _LARGEST_LOGIT = 2, 30
_PRIOR_CONFIDENCE = 0.1

# Split by text hash so that duplicates land in the same half.
_FIRST_HALF_EXPR = "xxhash64(text) < 0 AS first_half"


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    prior: float

    def logit(self, features: Column) -> Column:
        return sum(features[i] * weight for i, weight in enumerate(self.weights))

    def score(self, features: Column) -> Column:
        """Return a score in [0, 1], where 0.5 or more means high quality. Blank texts score 0."""
        return features[0] / (1 + exp(-self.logit(features)))


def quality_features(text: Column) -> Column:
    """Compute language-agnostic features, such as symbol, capitalization and repetition ratios, without a word list.

    The first feature is 1 if the text has any visible character, and serves as the intercept. Null is treated as empty.
    """

    def make_extractor():
        scanner = Scanner()
        return lambda texts: from_matrix(
            _extract_features(scanner, to_strings(texts)).astype(np.float32)
        )

    return make_arrow_udf(make_extractor, "ARRAY<FLOAT>", row_size=N_FEATURES)(text)


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> tuple[QualityModel, DataFrame]:
    """Train on and score documents (doc_id, text), using those with an id in ``trusted`` as positives.

    Returns the model and a DataFrame with doc_id and score for each row. Every row counts as unlabeled, including
    duplicates, and identical texts get the same score. Texts are never truncated; null, empty and blank texts score 0.
    Rows with a null id are scored but never trusted. Other columns are ignored, and empty input returns no rows.
    If either half of the split has no trusted text, training is skipped and all non-blank texts score 0.5.
    """
    labels = trusted.selectExpr("doc_id", "true AS trusted").distinct()
    featurized = docs.select(
        "doc_id",
        quality_features(col("text")).alias("features"),
        expr(_FIRST_HALF_EXPR),
    )
    examples = materialize(
        featurized.join(labels, "doc_id", "left").fillna(False, "trusted"), "quality"
    )
    model = fit_quality(examples.filter("features[0] > 0"), prior)
    return model, examples.select("doc_id", model.score(col("features")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, preserving all columns. Requires no shuffle."""
    features_col = temp_column_name()
    featurized = docs.withColumn(features_col, quality_features(col("text")))
    return featurized.filter(model.score(col(features_col)) >= threshold).drop(
        features_col
    )


def fit_quality(
    examples: DataFrame, prior: float | None = None, n_steps: int = 6
) -> QualityModel:
    """Train on materialized rows (features, trusted, first_half) in 2 * ``n_steps`` passes plus a few extra."""
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("The prior must lie in (0, 1]")
    train = examples.filter("first_half")
    held_out = examples.filter("NOT first_half")
    counts = (
        summarize(examples, ["first_half"], "count_if(trusted) AS n", "count(*)")
        .filter("n > 0")
        .collect()
    )
    sizes = {is_first: np.array(size) for is_first, *size in counts}
    if len(sizes) < 2:
        return QualityModel((0.0,) * N_FEATURES, prior or 1.0)

    ranking_weights = _minimize_risk(
        train, sizes[True], np.array([[1.0, -1.0, 1.0]]), np.zeros(N_FEATURES), n_steps
    )
    prior = prior or estimate_prior(
        held_out, QualityModel(tuple(ranking_weights.tolist()), 1.0)
    )
    # The non-negative risk is the larger of prior * (1 - p) and prior * (1 - p) + (u - prior * p).
    risk_terms = np.array([[prior, -prior, 0.0], [prior, -2 * prior, 1.0]])
    return QualityModel(
        tuple(
            _minimize_risk(
                examples, sum(sizes.values()), risk_terms, ranking_weights, n_steps
            ).tolist()
        ),
        prior,
    )


def estimate_prior(examples: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the fraction of positive rows at the score threshold that minimizes its upper confidence bound."""
    logit = least(
        greatest(ranking_model.logit(col("features")), lit(-_LARGEST_LOGIT)),
        lit(_LARGEST_LOGIT),
    )
    binned = examples.select(floor(logit * _BINS_PER_LOGIT).alias("bin"), "trusted")
    histogram = sorted(
        summarize(binned, ["bin"], "count_if(trusted)", "count(*)").collect(),
        reverse=True,
    )
    tail_counts = np.cumsum(np.array(histogram)[:, 1:], axis=0)
    margin = np.sqrt(math.log(4 / _PRIOR_CONFIDENCE) / (2 * tail_counts[-1])).sum()
    trusted_rate, unlabeled_rate = (
        tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]
    ).T
    best_idx = np.argmin((unlabeled_rate + margin) / trusted_rate)
    return float(unlabeled_rate[best_idx] / trusted_rate[best_idx])


def _minimize_risk(
    examples: DataFrame,
    sizes: np.ndarray,
    risk_terms: np.ndarray,
    weights: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimize the maximum of a + b * p + c * u over the rows (a, b, c) of ``risk_terms``, plus an L2 penalty.

    Where two terms are equal, the descent direction is a blend of their Gauss-Newton directions. Each pass evaluates
    several blends and step sizes and keeps the best. ``sizes`` holds the trusted and total example counts.
    """
    sums = VectorSums(examples.select("features", "trusted"))
    l2_reg = 1e-5 + 0.02 / sizes[0]
    blends = np.unique(np.linspace(risk_terms[0, 1:], risk_terms[-1, 1:], 5), axis=0)
    candidates = weights[None]
    for _ in range(n_steps + 1):
        shape = (len(candidates), 2, N_FEATURES + 2, N_FEATURES)
        means = (
            sums(partial(_score_sums, candidates=candidates), shape)
            / sizes[:, None, None]
        )
        losses = (risk_terms[:, 0] + means[:, :, 0, 0] @ risk_terms[:, 1:].T).max(
            axis=1
        ) + l2_reg / 2 * (candidates**2).sum(axis=1)
        weights = candidates[losses.argmin()]
        best_means = means[losses.argmin()]
        candidates = [weights[None]]
        for blend in blends:
            curvature = np.tensordot(
                np.abs(blend), best_means[:, 2:], 1
            ) + l2_reg * np.eye(N_FEATURES)
            direction = np.linalg.solve(
                curvature, blend @ best_means[:, 1] + l2_reg * weights
            )
            candidates.append(weights - _STEP_LENGTHS[:, None] * direction)
        candidates = np.concatenate(candidates)
    return weights


def _score_sums(batch: pa.RecordBatch, candidates: np.ndarray) -> np.ndarray:
    """Sum each candidate's score, gradient and curvature, stacked in that order, over trusted rows and all rows."""
    all_features = to_matrix(batch["features"])
    sums = np.zeros((len(candidates), 2, N_FEATURES + 2, N_FEATURES))
    for group, features in enumerate(
        [all_features[batch["trusted"].to_numpy(zero_copy_only=False)], all_features]
    ):
        scores = (1 + np.tanh(candidates @ features.T / 2)) / 2
        slopes = scores * (1 - scores)
        sums[:, group, 0, 0], sums[:, group, 1] = scores.sum(axis=1), slopes @ features
        sums[:, group, 2:] = [(features.T * slope) @ features for slope in slopes]
    return sums


def _extract_features(scanner: Scanner, texts: list[str]) -> np.ndarray:
    chars = scanner.characters(texts)
    words = scanner.words(chars, chars.visible)
    kinds = chars.kinds
    codes = chars.codes
    symbols = np.flatnonzero(kinds == SYMBOL)
    symbol_text_idx = chars.text_of(symbols)

    def sum_by_text(
        text_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts))

    n_words = sum_by_text(words.text)
    n_visible = sum_by_text(words.text, words.ends - words.starts)
    same_text = np.diff(words.text, prepend=-1) == 0
    ends_sentence = np.isin(codes[words.ends - 1], [*map(ord, _SENTENCE_ENDS)])
    char_counts = [
        sum_by_text(
            symbol_text_idx, ~np.isin(codes[symbols], [*map(ord, _PUNCTUATION)])
        ),
        sum_by_text(symbol_text_idx, codes[symbols] == codes[symbols + 1]),
        chars.count(kinds == DIGIT),
        chars.count((kinds == UPPER) & (np.roll(kinds, 1) >= LOWER)),
        chars.count(codes == 0xFFFD),
    ]
    word_counts = [
        sum_by_text(words.text, np.maximum.reduceat(kinds, words.starts) < LOWER),
        sum_by_text(words.text, words.ends - words.starts > 30),
        sum_by_text(words.text, same_text & (words.hashes == np.roll(words.hashes, 1))),
        sum_by_text(words.text, (kinds[words.ends] == NEWLINE) & ~ends_sentence),
        *(sum_by_text(_find_repeated_ngrams(words, n)) for n in (3, 5, 10)),
    ]
    ratios = np.vstack(
        [char_counts / np.maximum(n_visible, 1), word_counts / np.maximum(n_words, 1)]
    )
    return np.vstack([n_words > 0, ratios, np.sqrt(ratios)]).T


def _find_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Return the text index of each word n-gram that repeats an earlier one in the same text."""
    count = max(len(words.hashes) - n + 1, 0)
    ngrams = words.hashes[:count]
    text_idx = words.text[:count]
    for step in range(1, n):
        ngrams = combine_hashes(ngrams, words.hashes[step : step + count])
    keys = np.sort(
        (text_idx << 40 | (ngrams >> 24).view(np.int64))[
            text_idx == words.text[n - 1 :]
        ]
    )
    return np.delete(keys, find_runs(keys)[0]) >> 40
