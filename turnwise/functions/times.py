"""Time offsets within a recording. Jobs use integer milliseconds so that adjacency checks are exact."""

from turnwise.settings import ChunkLimits

# Above this many seconds, a DOUBLE loses millisecond precision.
_MAX_SECONDS = 2**53 // 1000


def rounded_ms(seconds: str) -> str:
    """Convert seconds to milliseconds, rounding half to even."""
    return f"try_cast(rint({seconds} * 1000) AS BIGINT)"


def truncated_ms(seconds: str) -> str:
    """Convert seconds to milliseconds, truncating toward zero to match clip file names."""
    return f"try_cast({seconds} * 1000 AS BIGINT)"


def is_valid_span(start_s: str, end_s: str, allow_empty: bool = False) -> str:
    """Check that offsets in seconds are finite and 0 <= start < end (start <= end with ``allow_empty``)."""
    comparison_op = "<=" if allow_empty else "<"
    not_null = f"{start_s} IS NOT NULL AND {end_s} IS NOT NULL"
    return f"({not_null} AND {start_s} >= 0 AND {start_s} {comparison_op} {end_s} AND {end_s} <= {_MAX_SECONDS})"


def chunk_count(length_ms: str, limits: ChunkLimits) -> str:
    """Count the chunks in a span of this length, excluding a final chunk shorter than the minimum."""
    min_chunk_ms = max(limits.min_ms, 1)
    return f"(({length_ms} + {limits.max_ms - min_chunk_ms}) DIV {limits.max_ms})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
