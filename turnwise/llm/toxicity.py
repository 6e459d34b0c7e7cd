"""Toxicity scoring with two Kneser-Ney bigram models (Kneser and Ney 1995), for toxic and for ordinary text.

A text's score increases with the per-word log-likelihood ratio of the two models.

Toxic words make up a small fraction of a toxic text, so with per-class counts for every word, noise and topic would
dominate the signal. The vocabulary is therefore limited to words, or as a fallback stems (word prefixes), that are
significantly associated with the toxic class. All other words map to one out-of-vocabulary token. A bigram that is
rare in a class backs off to that class's continuation counts, which back off to the pooled counts of both classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline, inline_outer

from turnwise.llm.near_dedup import near_duplicate_clusters
from turnwise.llm.tasks import make_arrow_udf, to_list_array, to_struct_array
from turnwise.llm.text import Scanner, combine_hashes, find, find_runs, to_strings
from turnwise.models.lbfgs import minimize
from turnwise.operators.frames import summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

DISCOUNT = 0.75
STEM_CHARS = 4

_CLASSES = ("toxic", "ordinary")
_LOG_LIKELIHOOD_RATIO = "toxic_log_likelihood - ordinary_log_likelihood"

# A token ID is the hash of its term. These two are reserved for out-of-vocabulary words and the start of a text.
_SHARED, _OPENING = 0, 1

# The vocabulary is broadcast as a sparse bitmap with one bit per term, in at most 2**CELL_BITS 64-bit cells (32 MB
# with their indices) regardless of vocabulary size. A hash collision only gives an extra word its own counts.
CELL_BITS = 21

# Bin width and clipping bound for the histogram of per-word log-likelihood ratios used to calibrate the score.
_BIN, _LARGEST_DIFFERENCE = 0.001, 1


@dataclass(frozen=True)
class VocabularyThresholds:
    """Minimum G statistic and toxic-to-ordinary rate ratio for a term to be included in the vocabulary."""

    g_statistic: float = 14.0
    rate_ratio: float = 8.0


@dataclass(frozen=True)
class KneserNey:
    """Per-class token backoff probabilities, context backoff weights and discounted bigram probabilities.

    ``unseen`` holds each class's backoff probability for tokens not seen in training.
    """

    unigrams: Lookup
    contexts: Lookup
    bigrams: Lookup
    unseen: dict[str, float]

    @staticmethod
    def of(counts: DataFrame) -> "KneserNey":
        """Build the models from materialized bigram counts (context, token, toxic, ordinary)."""
        totals = summarize(
            counts,
            ["context"],
            *_per_class("sum({0}) AS {0}_total", "count_if({0} > 0) AS {0}_kinds"),
        )
        backoff_weight = (
            f"try_divide({DISCOUNT}D * {{0}}_kinds, {{0}}_total) AS {{0}}_rest"
        )
        contexts = Lookup.of(
            totals.selectExpr("context", *_per_class("{0}_total", backoff_weight)),
            "context",
        )
        discounted_prob = (
            f"try_divide(greatest({{0}} - {DISCOUNT}D, 0), {{0}}_total) AS {{0}}_own"
        )
        bigrams = contexts.attach(counts, "token").selectExpr(
            "context", "token", *_per_class(discounted_prob)
        )
        unigrams, unseen = _continuation_probabilities(counts)
        return KneserNey(
            Lookup.of(unigrams, "token"),
            contexts,
            Lookup.of(bigrams, "context", "token"),
            unseen,
        )

    def likelihoods(self, pairs: DataFrame, *group_cols: str) -> DataFrame:
        """Compute n_words and each class's per-word log-likelihood from bigram counts (doc_id, context, token, n)."""
        lookups = (self.unigrams, self.contexts, self.bigrams)
        joined = pairs = (
            pairs
            if all(lookup.is_small for lookup in lookups)
            else materialize(pairs, "pairs")
        )
        for lookup in lookups:
            joined = lookup.attach(joined, "doc_id", "left", log=pairs)

        def log_likelihood_expr(label: str) -> str:
            backoff = f"coalesce({label}_rest, 1) * coalesce({label}_backoff, {self.unseen[label]}D)"
            return f"sum(n * ln(coalesce({label}_own, 0) + {backoff})) / sum(n) AS {label}_log_likelihood"

        return summarize(
            joined,
            group_cols,
            "coalesce(sum(n), 0) AS n_words",
            *map(log_likelihood_expr, _CLASSES),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their log-likelihood ratio to a score."""

    vocabulary: Broadcast
    models: KneserNey
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score (doc_id, text) rows, returning n_words, both per-word log-likelihoods and a 0-1 score per doc_id.

        Texts are never truncated, and nulls are treated as empty. A text with no words has null log-likelihoods
        and scores 0. Identical texts get the same score. Rows with the same doc_id, including null, are scored as
        one text. Other columns are ignored. Empty input gives empty output.
        """
        pairs = docs.select(
            "doc_id", _bigram_counts(col("text"), self.vocabulary).alias("pairs")
        )
        logit = f"{self.intercept}D + {self.slope}D * ({_LOG_LIKELIHOOD_RATIO})"
        return self.models.likelihoods(
            pairs.select("doc_id", inline_outer("pairs")), "doc_id"
        ).selectExpr("*", f"coalesce(1 / (1 + exp(-({logit}))), 0) AS score")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: VocabularyThresholds = VocabularyThresholds(),
) -> ToxicityModel:
    """Fit a toxicity model on all documents (doc_id, text) that have a 0/1 label (doc_id, toxic).

    Null labels are ignored and conflicting labels resolve to toxic. Without toxic examples, all scores are below 0.5.
    """
    doc_labels = summarize(
        labels.select("doc_id", "toxic").dropna(),
        ["doc_id"],
        "max(int(toxic)) > 0 AS toxic",
    )
    doc_labels = Lookup.of(doc_labels, "doc_id")
    labeled_docs = doc_labels.attach(docs.select("doc_id", "text"), "text")
    labeled_docs = (
        labeled_docs if doc_labels.is_small else materialize(labeled_docs, "labeled")
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _to_sparse_bitmap(_select_toxic_terms(labeled_docs, thresholds))
    )

    doc_bigrams = labeled_docs.select(
        "doc_id", "toxic", _bigram_counts(col("text"), vocabulary).alias("pairs")
    )
    pairs = materialize(doc_bigrams.select("doc_id", "toxic", inline("pairs")), "pairs")
    counts = summarize(
        pairs,
        ["context", "token"],
        "sum(if(toxic, n, 0)) AS toxic",
        "sum(if(toxic, 0, n)) AS ordinary",
    )
    models = KneserNey.of(materialize(counts, "bigrams"))
    return ToxicityModel(
        vocabulary, models, *_calibrate(models.likelihoods(pairs, "doc_id", "toxic"))
    )


def _continuation_probabilities(
    counts: DataFrame,
) -> tuple[DataFrame, dict[str, float]]:
    """Return seen and unseen tokens' continuation probabilities, redistributing discounted mass by pooled counts."""
    continuations = summarize(
        counts, ["token"], "count(*) AS shared", *_per_class("count_if({0} > 0) AS {0}")
    )
    agg_exprs = _per_class("sum({0}) AS {0}", "count_if({0} > 0) AS {0}_kinds")
    totals = continuations.selectExpr(
        "coalesce(sum(shared + 0.5D), 0) + 0.5D AS shared", *agg_exprs
    ).first()
    backoff_exprs, unseen = [], {}
    for label in _CLASSES:
        mass_per_count = (
            DISCOUNT * totals[f"{label}_kinds"] / totals[label] if totals[label] else 1
        ) / totals.shared
        discounted_prob = f"greatest({label} - {DISCOUNT}D, 0) / {totals[label] or 1}"
        backoff_exprs.append(
            f"{discounted_prob} + (shared + 0.5D) * {mass_per_count}D AS {label}_backoff"
        )
        unseen[label] = 0.5 * mass_per_count
    return continuations.selectExpr("token", *backoff_exprs), unseen


def _per_class(*templates: str) -> list[str]:
    return [template.format(label) for label in _CLASSES for template in templates]


def _select_toxic_terms(
    labeled_docs: DataFrame, thresholds: VocabularyThresholds
) -> DataFrame:
    """Return the ``hash`` of every word and stem significantly associated with the toxic class.

    Terms are counted by document frequency, and a cluster of exact or near duplicates counts as one document per
    label. This keeps repeated words and heavily duplicated texts from inflating the statistics.
    """
    duplicates = near_duplicate_clusters(labeled_docs).filter("NOT kept OR n_rows > 1")
    cluster_members = duplicates.selectExpr(
        "explode(array(doc_id, class_id)) AS doc_id", "class_id"
    ).distinct()
    # Documents without duplicates get a null class_id, so their counts are partially aggregated before the shuffle.
    clustered_docs = Lookup.of(cluster_members, "doc_id").attach(
        labeled_docs, "text", "left"
    )
    terms = clustered_docs.select(
        "class_id", "toxic", _distinct_terms(col("text")).alias("seen")
    )
    terms = terms.select("class_id", "toxic", explode("seen").alias("hash"))
    counts = summarize(
        terms, ["hash", "class_id"], "count_if(toxic) AS t", "count_if(NOT toxic) AS o"
    )
    doc_freq_template = "sum(if(class_id IS NULL, {0}, least({0}, 1))) AS {0}"
    counts = summarize(
        counts, ["hash"], doc_freq_template.format("t"), doc_freq_template.format("o")
    )
    counts = materialize(counts, "sightings")
    n_toxic, n_ordinary = counts.selectExpr("sum(t)", "sum(o)").first()
    if not n_toxic or not n_ordinary:
        return counts.limit(0)
    base_rate = n_toxic / (n_toxic + n_ordinary)
    g_expr = f"2 * (t * ln(t / (t + o) / {base_rate}D) + if(o > 0, o * ln(o / (t + o) / {1 - base_rate}D), 0)) AS g"
    candidates = counts.filter(
        f"t / {n_toxic} >= {thresholds.rate_ratio}D * (o + 0.5D) / {n_ordinary}"
    ).selectExpr("hash", g_expr)
    return candidates.filter(col("g") >= thresholds.g_statistic)


def _to_sparse_bitmap(terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of non-empty cells and their bitmasks, with a trailing zero mask for lookup misses."""
    cell_expr = f"shiftrightunsigned(hash, {64 - CELL_BITS}) AS cell"
    cells = (
        summarize(terms, [cell_expr], "bit_or(shiftleft(1L, int(hash & 63))) AS bits")
        .toArrow()
        .sort_by("cell")
    )
    return cells["cell"].to_numpy().view(np.uint64), np.append(
        cells["bits"].to_numpy(), 0
    ).view(np.uint64)


def _in_vocabulary(
    hashes: np.ndarray, cells: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    return (bits[find(cells, hashes >> (64 - CELL_BITS))] >> (hashes & 63) & 1).astype(
        bool
    )


def _calibrate(likelihoods: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling (Platt 1999) to a histogram of log-likelihood ratios and return (intercept, slope)."""
    clipped_ratio = f"greatest(least({_LOG_LIKELIHOOD_RATIO}, {_LARGEST_DIFFERENCE}), -{_LARGEST_DIFFERENCE})"
    bins = summarize(
        likelihoods, [f"round({clipped_ratio} / {_BIN})"], "count_if(toxic)", "count(*)"
    ).collect()
    # Add a pseudocount of one ordinary text in bin 0 so the fit is defined for an empty histogram.
    bin_idx, n_toxic, n_docs = np.array([(0, 0, 1), *sorted(bins)], float).T
    features = np.column_stack([np.ones(len(bin_idx)), bin_idx / 100])
    scale = 100 * _BIN

    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        residuals = n_docs * (1 + np.tanh(logits / 2)) / 2 - n_toxic
        loss = n_docs @ np.logaddexp(0, logits) - n_toxic @ logits
        return loss + 0.005 * weights @ weights, residuals @ features + 0.01 * weights

    intercept, slope = minimize(log_loss, np.zeros(2), 200).tolist()
    return intercept, slope / scale


def _hash_terms(
    scanner: Scanner, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word hash and stem hash for each word."""
    chars = scanner.characters(to_strings(texts))
    words = scanner.words(chars, chars.alphanumeric)
    stem_hashes = np.zeros(len(words.starts), np.uint64)
    for positions in words.starts + np.arange(STEM_CHARS)[:, None]:
        stem_hashes = combine_hashes(
            stem_hashes,
            chars.folded.take(positions, mode="clip") * (positions < words.ends),
        )
    return words.text, words.hashes, stem_hashes


def _distinct_terms(text: Column) -> Column:
    """Return the distinct word and stem hashes of each text."""

    def setup():
        scanner = Scanner()

        def extract_terms(texts: pa.Array) -> pa.Array:
            row_idx, word_hashes, stem_hashes = _hash_terms(scanner, texts)
            row_idx = np.tile(row_idx, 2)
            hashes = np.concatenate([word_hashes, stem_hashes])
            order = np.lexsort([hashes, row_idx])
            unique_idx = order[
                find_runs(combine_hashes(hashes[order], row_idx[order]))[0]
            ]
            return to_list_array(
                hashes[unique_idx].view(np.int64), row_idx[unique_idx], len(texts)
            )

        return extract_terms

    return make_arrow_udf(setup, "ARRAY<BIGINT>")(text)


def _bigram_counts(text: Column, vocabulary: Broadcast) -> Column:
    """Count the token bigrams in each text."""

    def setup():
        scanner, bitmap = Scanner(), vocabulary.value

        def count_bigrams(texts: pa.Array) -> pa.Array:
            row_idx, *terms = _hash_terms(scanner, texts)
            tokens = np.select(
                [_in_vocabulary(hashes, *bitmap) for hashes in terms], terms, _SHARED
            ).view(np.int64)
            contexts = np.where(
                np.diff(row_idx, prepend=-1) == 0, np.roll(tokens, 1), _OPENING
            )
            token_ids = np.union1d(tokens[tokens != _SHARED], [_SHARED, _OPENING])
            indices = (
                row_idx,
                np.searchsorted(token_ids, contexts),
                np.searchsorted(token_ids, tokens),
            )
            shape = len(texts), len(token_ids), len(token_ids)
            keys, counts = np.unique(
                np.ravel_multi_index(indices, shape), return_counts=True
            )
            row_idx, context_idx, token_idx = np.unravel_index(keys, shape)
            return to_list_array(
                to_struct_array(
                    {
                        "context": token_ids[context_idx],
                        "token": token_ids[token_idx],
                        "n": counts,
                    }
                ),
                row_idx,
                len(texts),
            )

        return count_bigrams

    return make_arrow_udf(
        setup, "ARRAY<STRUCT<context: BIGINT, token: BIGINT, n: BIGINT>>"
    )(text)
