"""Helpers for building small synthetic corpora."""

import random
from collections import Counter

from turnwise.llm.tables import SCHEMAS

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el ör ün".split()

# Null, empty, blank, a single character, punctuation only, non-BMP characters, and one very long line.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "?!",
    "naïve 𝒳 😀 İstanbul 漢字\r\n\0",
    "long line " * 60_000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "score",
    "kept",
    "row",
    "salt",
    "digest",
    "features",
    "redacted",
    "count",
    "n_tokens",
    "a.b",
)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n_words: int = 100) -> str:
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(spark, texts, ids=None):
    """Build a documents DataFrame from the texts, with IDs starting at 0 unless ``ids`` is given."""
    rows = [
        (i, text, None, "web", text and len(text) or None)
        for i, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, column, key="doc_id"):
    return dict(df.select(key, column).collect())


def to_multiset(rows):
    return Counter(map(repr, map(tuple, rows)))


def reference_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, propagating labels until convergence."""
    labels = {i: i for i in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
