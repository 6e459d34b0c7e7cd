"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram
is small. Totals, quantiles and truncation statistics for any context limit are derived from its suffix sums.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from turnwise.llm.bpe import Tokenizer
from turnwise.operators.frames import explode_range, summarize
from turnwise.storage.scratch import materialize

# Suffix sums are computed within blocks of this many lengths, then across blocks. A text has fewer than 2**31
# bytes, and hence tokens, so there are at most 2**17 blocks.
BLOCK_LENGTHS = 1 << 14

REPORTED_QUANTILES = (*(percent / 100 for percent in range(101)), 0.999)


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build a histogram with one row per distinct token count of the ``text`` column.

    n_tokens, n_docs        document length and the number of documents with that length
    docs_at_least           number of documents of this length or longer
    tokens_at_least         total tokens in those documents
    truncated_tokens        total corpus tokens if every document is truncated to this length
    first_limit             next shorter length plus one; the row covers context limits from here to n_tokens
    total_docs, total_tokens

    Duplicate rows are counted, and documents of equal length are aggregated into one row. Texts are tokenized in
    full, and null or empty texts have zero tokens. Other columns are ignored. Empty input gives empty output.
    """
    lengths = docs.select(tokenizer.count(col("text")).alias("n_tokens"))
    return with_suffix_sums(
        materialize(summarize(lengths, ["n_tokens"], "count(*) AS n_docs"), "lengths")
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build the histogram from (n_tokens, n_docs) counts, which may be merged from several corpora."""
    counts = counts.selectExpr(
        "n_tokens", "n_docs", f"n_tokens DIV {BLOCK_LENGTHS} AS block"
    )
    block_totals = summarize(
        counts,
        ["block"],
        "sum(n_docs) AS docs",
        "sum(n_docs * n_tokens) AS tokens",
        "max(n_tokens) AS top",
    )
    later_blocks_window = (
        "OVER (ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    block_offsets = block_totals.selectExpr(
        "block",
        f"coalesce(sum(docs) {later_blocks_window}, 0) AS later_docs",
        f"coalesce(sum(tokens) {later_blocks_window}, 0) AS later_tokens",
        "lead(top, 1, -1) OVER (ORDER BY block DESC) AS earlier_top",
        "sum(docs) OVER () AS total_docs",
        "sum(tokens) OVER () AS total_tokens",
    )
    in_block_window = "OVER (PARTITION BY block ORDER BY n_tokens DESC)"
    suffix_sums = counts.join(broadcast(block_offsets), "block").selectExpr(
        "*",
        f"later_docs + sum(n_docs) {in_block_window} AS docs_at_least",
        f"later_tokens + sum(n_docs * n_tokens) {in_block_window} AS tokens_at_least",
        f"coalesce(lead(n_tokens) {in_block_window}, earlier_top) + 1 AS first_limit",
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        f"{_tokens_within('n_tokens')} AS truncated_tokens",
        "first_limit",
        "total_docs",
        "total_tokens",
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with total_docs and total_tokens (both 0 for an empty corpus) and the maximum length."""
    return histogram.selectExpr(
        "coalesce(max(total_docs), 0) AS total_docs",
        "coalesce(max(total_tokens), 0) AS total_tokens",
        "max(n_tokens) AS longest",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return exact quantiles (share, n_tokens): the smallest length covering at least that fraction of documents."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Give at least one share, each from 0 to 1")
    fractions = (Fraction(p).limit_denominator(10**9) for p in probabilities)
    fractions_sql = ", ".join(f"({p.numerator}L, {p.denominator}L)" for p in fractions)
    ranked = histogram.selectExpr(
        "*", f"inline(array({fractions_sql})) AS (above, below)"
    ).selectExpr(
        "*",
        "greatest((CAST(total_docs AS DECIMAL(19)) * above + below - 1) DIV below, 1) AS place",
    )
    quantiles = ranked.filter(
        "place - (total_docs - docs_at_least) BETWEEN 1 AND n_docs"
    )
    return quantiles.selectExpr("above / below AS share", "n_tokens")


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Return (context_limit, kept_tokens, lost_tokens, cut_docs) per limit, by default all up to the max length."""
    if limits is None:
        limit_rows = explode_range(
            histogram, "first_limit", "n_tokens", "context_limit"
        )
    else:
        exploded = histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        limit_rows = exploded.filter(
            "context_limit >= first_limit AND (context_limit <= n_tokens OR docs_at_least = n_docs)"
        )
    return limit_rows.selectExpr(*_truncation_exprs())


def length_report(
    histogram: DataFrame, probabilities: Sequence[float] = REPORTED_QUANTILES
) -> DataFrame:
    """Return the histogram with two additional columns.

    quantiles               the probabilities whose quantile equals this length
    context_limits          the ``truncated_totals`` for every limit from first_limit to n_tokens
    """
    quantiles = summarize(
        length_quantiles(histogram, probabilities),
        ["n_tokens"],
        "sort_array(collect_list(share)) AS shares",
    )
    truncation_lambda = f"context_limit -> struct({', '.join(_truncation_exprs())})"
    return histogram.join(broadcast(quantiles), "n_tokens", "left").selectExpr(
        "* EXCEPT (shares)",
        "coalesce(shares, array()) AS quantiles",
        f"transform(sequence(first_limit, n_tokens), {truncation_lambda}) AS context_limits",
    )


def _truncation_exprs() -> list[str]:
    kept_tokens = _tokens_within("least(context_limit, n_tokens)")
    return [
        "context_limit AS context_limit",
        f"{kept_tokens} AS kept_tokens",
        f"total_tokens - {kept_tokens} AS lost_tokens",
        "docs_at_least - if(context_limit < n_tokens, 0, n_docs) AS cut_docs",
    ]


def _tokens_within(limit: str) -> str:
    return f"(total_tokens - tokens_at_least + {limit} * docs_at_least)"
