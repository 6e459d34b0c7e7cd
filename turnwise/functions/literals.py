"""Convert Python values to SQL literals."""

from collections.abc import Iterable


def text(value: str) -> str:
    """Return a string literal, hex-encoded so that labels and paths need no escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_array_literal(values: Iterable[str]) -> str:
    """Return an array of string literals."""
    return f"array({', '.join(map(text, values))})"


def double_literal(value: float) -> str:
    """Return a DOUBLE literal. Without the ``D`` suffix, Spark would parse it as a DECIMAL."""
    return f"{float(value)!r}D"
