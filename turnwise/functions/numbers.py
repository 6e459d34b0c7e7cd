"""Validation and math expressions for scores, embeddings and logits."""

# Lower bound on probabilities in the log loss, so a confident misclassification has a finite loss.
MIN_PROBABILITY = 1e-15

# Means and distances are rounded to this many decimals before comparison, so that results do not
# depend on Spark's floating-point summation order.
COMPARISON_DECIMALS = 9


def finite(value: str) -> str:
    """Check that a value is not null, infinite or NaN. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND {value} > double('-inf') AND {value} < double('inf'))"


def round_for_comparison(value: str) -> str:
    """Round a probability to ``COMPARISON_DECIMALS``, avoiding the slow decimal arithmetic of ``bround``."""
    return f"(rint({value} * 1e{COMPARISON_DECIMALS}) / 1e{COMPARISON_DECIMALS})"


def is_valid_vector(vector: str, dim: int) -> str:
    """Check that an array has exactly ``dim`` elements, all finite.

    ``array_contains`` returns null if it finds no match in an array containing a null, so arrays with
    null elements are rejected too.
    """
    return (
        f"((size({vector}) = {dim} AND NOT array_contains({vector}, float('nan'))"
        f" AND array_max({vector}) < float('inf') AND array_min({vector}) > float('-inf')) IS TRUE)"
    )


def softmax(logits: str, max_logit: str) -> str:
    """Convert logits to probabilities, subtracting ``max_logit`` (a DOUBLE) to prevent overflow."""
    return (
        f"aggregate({logits}, 0D, (total, v) -> total + exp(v - {max_logit}),"
        f" total -> transform({logits}, v -> exp(v - {max_logit}) / total))"
    )


def softmax_at(logits: str, max_logit: str, index: str) -> str:
    """Return the ``softmax`` probability at a zero-based index."""
    return f"exp(get({logits}, {index}) - {max_logit}) / aggregate({logits}, 0D, (total, v) -> total + exp(v - {max_logit}))"


def log_loss(probability: str) -> str:
    """Compute the log loss of one prediction from the probability assigned to the true class."""
    return f"-ln(greatest({probability}, {MIN_PROBABILITY}D))"
