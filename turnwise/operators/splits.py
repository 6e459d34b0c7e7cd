"""Exact-size train, test and validation splits.

Splits are defined by two boundaries in hash order. Once these are known, a row's split depends only on its
own key, so assignment needs no join or shuffle, regardless of conversation size.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from turnwise.functions.literals import text, string_array_literal
from turnwise.operators.frames import summarize
from turnwise.operators.sampling import BucketedSampler, ticket
from turnwise.settings import CHUNK_LIMITS, DEFAULT_SEED, HOLDOUT_SEED, SPLITS
from turnwise.storage.scratch import checkpoint

# Number of candidate splits evaluated in a single Spark job.
_ATTEMPTS_PER_JOB = 20

# Maximum number of labels listed in a NoValidSplit message, rarest first.
_MAX_LABELS_IN_ERROR = 100

_CAN_BE_SPLIT = "conversation_id IS NOT NULL AND label IS NOT NULL"


class NoValidSplit(ValueError):
    """Raised when no attempt puts every speaker in all three splits."""


def split_by_file(
    df: DataFrame, key: str, holdout_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, holding out h = ceil(holdout_fraction * n) of n rows: ceil(h / 2) as test, the rest as valid."""
    hash_expr = ticket("file split", seed, key)
    boundaries = _compute_split_boundaries(
        df.select(key), key, hash_expr, holdout_fraction
    ).first()
    return _with_split(
        df, _sort_key_expr(hash_expr, key), boundaries, ("test", "valid", "train")
    )


def count_appearances(chunks: DataFrame) -> DataFrame:
    """Count chunks per conversation and label, and checkpoint the result."""
    return checkpoint(
        chunks.filter(_CAN_BE_SPLIT).groupBy("conversation_id", "label").count()
    )


def split_by_conversation(
    chunks: DataFrame,
    holdout_fraction: float = 0.4,
    draws: int = 100,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add ``split`` so that no conversation spans two splits and every split has every label.

    This prevents data leakage from a model recognizing a microphone or a room. Of n conversations,
    h = ceil(holdout_fraction * n) are held out: ceil(h / 2) as valid, the rest as test. Uses the first of
    up to ``draws`` attempts that succeeds. Rows without a conversation or label are dropped.
    """
    return find_holdout(count_appearances(chunks), holdout_fraction, draws, seed)(
        chunks
    )


def find_holdout(
    chunk_counts: DataFrame, holdout_fraction: float, draws: int, seed: int
) -> Callable[[DataFrame], DataFrame]:
    """Find split boundaries for ``split_by_conversation`` and return a transform that assigns rows to splits."""
    for start in range(0, draws, _ATTEMPTS_PER_JOB):
        valid_attempts = _find_valid_attempts(
            chunk_counts,
            start,
            min(start + _ATTEMPTS_PER_JOB, draws) - 1,
            holdout_fraction,
            seed,
        )
        if valid_attempts:
            boundaries = min(valid_attempts, key=lambda row: row.attempt)
            sort_key = _sort_key_expr(
                _holdout_hash(seed, str(boundaries.attempt)), "conversation_id"
            )
            return lambda df: _with_split(
                df.filter(_CAN_BE_SPLIT),
                sort_key,
                boundaries,
                ("valid", "test", "train"),
            )
    raise NoValidSplit(
        f"None of {draws} draws put every speaker into train, test and valid; annotate more conversations."
        f" Rarest speakers first:\n{_describe_labels(chunk_counts)}"
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    if split not in SPLITS:
        raise ValueError(f"The split must be one of {SPLITS}, got {split!r}")
    return df.filter(f"split = '{split}'")


def split_counts(df: DataFrame) -> DataFrame:
    """Count rows per label as train_counts, test_counts, valid_counts and total_counts."""
    count_exprs = (f"count_if(split = '{name}') AS {name}_counts" for name in SPLITS)
    return summarize(df, ["label"], *count_exprs, "count(*) AS total_counts")


def audio_per_speaker(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each split's mean and standard deviation of audio duration per speaker, assuming full-length chunks."""
    seconds = f"count * {CHUNK_LIMITS.max_ms} / 1000D"
    return summarize(
        df.groupBy(*group_cols, "split", "label").count(),
        [*group_cols, "split"],
        "count(*) AS n_labels",
        "sum(count) AS n_chunks",
        f"avg({seconds}) AS mean_seconds",
        f"stddev_pop({seconds}) AS std_seconds",
    )


def _holdout_hash(seed: int, attempt: str) -> str:
    return ticket("holdout", seed, attempt, "conversation_id")


def _find_valid_attempts(
    chunk_counts: DataFrame, first: int, last: int, holdout_fraction: float, seed: int
) -> list[Row]:
    """Return the boundaries of attempts ``first`` through ``last`` that put every label in all three splits."""
    attempts = f"explode(sequence({first}, {last})) AS attempt"
    hash_expr = _holdout_hash(seed, "attempt")
    conversations = (
        chunk_counts.select("conversation_id").distinct().selectExpr("*", attempts)
    )
    boundaries = broadcast(
        _compute_split_boundaries(
            conversations, "conversation_id", hash_expr, holdout_fraction, "attempt"
        )
    )
    split_index = _split_index_expr(
        _sort_key_expr(hash_expr, "conversation_id"), "first_cut", "second_cut"
    )
    joined = chunk_counts.selectExpr("*", attempts).join(boundaries, "attempt")
    coverage = summarize(
        joined,
        ["attempt", "label"],
        f"bit_count(bit_or(shiftleft(1, {split_index}))) AS n_parts",
    )
    valid_attempts = summarize(coverage, ["attempt"], "min(n_parts) AS fewest").filter(
        "fewest = 3"
    )
    return valid_attempts.join(boundaries, "attempt").collect()


def _compute_split_boundaries(
    keys: DataFrame, key: str, hash_expr: str, holdout_fraction: float, *group_cols: str
) -> DataFrame:
    """Return the last sort key in each of the two holdout splits, per group."""
    if not 0 < holdout_fraction < 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, got {holdout_fraction}"
        )
    n_holdout = f"bigint(ceil(group_size * {Decimal(str(holdout_fraction)):f}BD))"
    end_ranks = {
        "first_cut": f"({n_holdout} + 1) DIV 2 - 1",
        "second_cut": f"{n_holdout} - 1",
    }
    sampler = BucketedSampler(keys, key, hash_expr, group_cols)
    contains_boundary = " OR ".join(
        f"{rank} BETWEEN first_no AND last_no" for rank in end_ranks.values()
    )
    candidates = sampler.number(sampler.buckets.filter(contains_boundary), bounded=True)
    sort_key = _sort_key_expr("ticket", key)
    return summarize(
        candidates,
        group_cols,
        *(
            f"max(IF(draw_no = {rank}, {sort_key}, NULL)) AS {name}"
            for name, rank in end_ranks.items()
        ),
    )


def _sort_key_expr(hash_expr: str, key: str) -> str:
    return f"named_struct('ticket', {hash_expr}, 'key', {key})"


def _split_index_expr(sort_key: str, first_boundary: str, second_boundary: str) -> str:
    return f"CASE WHEN {sort_key} <= {first_boundary} THEN 0 WHEN {sort_key} <= {second_boundary} THEN 1 ELSE 2 END"


def _with_split(
    df: DataFrame, sort_key: str, boundaries: Row, split_names: tuple[str, str, str]
) -> DataFrame:
    def to_literal(boundary: Row | None) -> str:
        if boundary is None:
            return "NULL"
        return _sort_key_expr(
            f"{boundary.ticket}L",
            text(boundary.key) if isinstance(boundary.key, str) else f"{boundary.key}L",
        )

    split_index = _split_index_expr(
        sort_key, to_literal(boundaries.first_cut), to_literal(boundaries.second_cut)
    )
    return df.selectExpr(
        "*", f"{string_array_literal(split_names)}[{split_index}] AS split"
    )


def _describe_labels(chunk_counts: DataFrame) -> str:
    label_counts = summarize(
        chunk_counts, ["label"], "sum(count) AS n_chunks", "count(*) AS n_conversations"
    )
    rarest = label_counts.orderBy("n_conversations", "label").take(_MAX_LABELS_IN_ERROR)
    return "\n".join(
        f"  {label}: {n} chunks in {n_conversations} conversations"
        for label, n, n_conversations in rarest
    )
