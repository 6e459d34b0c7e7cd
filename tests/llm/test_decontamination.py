"""Test the q-gram filter and banded alignment against a full edit-distance matrix."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from turnwise.llm import decontamination, queries
from turnwise.llm.decontamination import (
    EditBudget,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from turnwise.llm.tables import SCHEMAS

BENCHMARK_ITEMS = [
    prose(1, 40),
    prose(2, 13),
    prose(3, 6),
    "long line " * 10,
    "too short",
    None,
    "",
]


def plain(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def fewest_edits(patterns, text):
    """Return each pattern's minimum edit distance to any substring of ``text``. Patterns must have equal length."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(patterns), len(text) + 1), int)
    for pattern_codes in np.array([[*map(ord, pattern)] for pattern in patterns]).T:
        substitution_costs = costs[:, :-1] + (code_points != pattern_codes[:, None])
        costs += 1
        costs[:, 1:] = np.minimum(costs[:, 1:], substitution_costs)
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1).tolist()


def find_leaks_brute_force(texts):
    for item_id, item in enumerate(map(plain, BENCHMARK_ITEMS)):
        size = min(len(item), 80)
        windows = [item[start : start + size] for start in range(len(item) - size + 1)]
        for doc_id, text in enumerate(map(plain, texts)):
            if size >= 24:
                for window_no, edits in enumerate(fewest_edits(windows, text)):
                    if edits <= min(size // 10, size // 8 - 1):
                        yield doc_id, item_id, window_no, edits


def corrupt_text(text, error_rate, rng):
    """Generate synthetic corrupted text by randomly deleting, substituting or inserting characters."""
    edit_templates = rng.choice([("", "x", "{}y"), ("",), ("{}y",)])
    return "".join(
        rng.choice(edit_templates).format(char) if rng.random() < error_rate else char
        for char in text
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [*enumerate(BENCHMARK_ITEMS), (0, BENCHMARK_ITEMS[0])], SCHEMAS["benchmark"]
    )


@pytest.mark.parametrize("huge", [False, True])
def test_finds_exactly_the_windows_within_edit_budget(
    spark, benchmark, huge, monkeypatch
):
    if huge:
        monkeypatch.setattr(decontamination, "SHARD_CHARS", 160)
        monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 50)
        monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 50)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "long line " * 40,
        BENCHMARK_ITEMS[1][:40],
        BENCHMARK_ITEMS[1][40:],
    ]
    for i in range(150):
        leak = corrupt_text(rng.choice(BENCHMARK_ITEMS[:3]), rng.uniform(0, 0.16), rng)
        texts.append(prose(10 + i, i % 7) + leak + prose(500 + i, i % 5))
    actual = (
        find_leaks(documents(spark, texts), benchmark)
        .select("doc_id", "item_id", "window_no", "edits")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(find_leaks_brute_force(texts))
    assert {row.edits for row in actual} == set(range(9))


def test_finds_excerpt_at_any_item_offset(spark, benchmark):
    item = plain(BENCHMARK_ITEMS[0])
    docs = documents(
        spark,
        [
            f"{'0' * 30}{item[start : start + 80]}{'0' * 30}"
            for start in range(len(item) - 79)
        ],
    )
    exact_matches = find_leaks(docs, benchmark).filter("edits = 0")
    assert collect_by_id(exact_matches, "window_no") == {
        start: start for start in range(len(item) - 79)
    }
    assert drop_contaminated(docs, benchmark).count() == 0


def test_short_items_require_exact_whole_word_match(spark):
    # The questions are synthetic test data.
    question = "这座虚构的城市里最高的那座塔叫什么名字呢"
    items = spark.createDataFrame(
        [*enumerate([question, "Too short?", "too short", "pi", "?!"])],
        SCHEMAS["benchmark"],
    )
    contaminated = ["Pi", f"请问{question}谢谢", "It is TOO -- short, too short."]
    clean = [
        "tattoo short",
        "too shorty",
        "too shirt",
        "spin too",
        "short",
        question[1:],
        *EDGE_CASE_TEXTS[:-1],
    ]
    docs = documents(spark, contaminated + clean)
    report = contamination_report(docs, items).filter("contaminated")
    assert collect_by_id(report, "short_item_ids") == {0: [3], 1: [0], 2: [1, 2]}
    assert [row.text for row in drop_contaminated(docs, items).collect()] == clean


def test_locates_leak_at_end_of_long_text(spark, benchmark):
    leak = BENCHMARK_ITEMS[1][:60].upper().replace(" ", " --\n")
    text = prose(8, 60_000) + " 😀 " + leak
    items = spark.createDataFrame(
        [(None, BENCHMARK_ITEMS[1][:60])], SCHEMAS["benchmark"]
    )
    (row,) = find_leaks(documents(spark, [text]), items).collect()
    assert row.edits == 0 and text[row.start : row.end] == leak.strip(". -\n")


@pytest.mark.parametrize("shard_chars", [decontamination.SHARD_CHARS, 160])
def test_report_and_filter_handle_edge_case_rows(
    spark, benchmark, shard_chars, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", shard_chars)
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[0][50:180],
        prose(9),
    ]
    ids = [*range(7), 7, 7, None, 8]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    report = contamination_report(docs, benchmark)
    assert (
        collect_by_id(report.filter("contaminated"), "item_ids")
        == {6: [3], 7: [1], None: [0]}
        and report.count() == 10
    )
    assert to_multiset(drop_contaminated(docs, benchmark).collect()) == to_multiset(
        docs.filter("doc_id NOT IN (6, 7)").collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert contamination_report(docs.limit(0), benchmark).count() == 0


def test_sample_document_leaks_match_substring_search(spark, data_dir, duck):
    items = [
        plain(text)
        for (text,) in duck.sql(
            f"SELECT text FROM '{data_dir}/benchmark.parquet'"
        ).fetchall()
    ]
    texts = duck.sql(
        f"SELECT doc_id, text FROM '{data_dir}/documents.parquet'"
    ).fetchall()
    expected = {
        doc_id: any(map(plain(text).__contains__, items)) for doc_id, text in texts
    }
    assert (
        collect_by_id(queries.find_benchmark_leaks(spark, data_dir), "contaminated")
        == expected
    )


def test_rejects_edit_budget_too_large_for_qgram_lemma():
    with pytest.raises(ValueError, match="shorter q-grams"):
        EditBudget(error_rate=0.2)
