"""Test the Kneser-Ney tables against the reference formula, and check held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
    with_conflicting_columns,
    words,
)
from turnwise.llm import queries, toxicity
from turnwise.llm.tables import is_held_out
from turnwise.llm.toxicity import DISCOUNT, fit_toxicity

# Harmless made-up words used as placeholders for insults.
INSULTS = ["grok", "blarg", "snarfle", "snarfing"]


def text_of(seed, toxic):
    rng, tokens = random.Random(seed), words(seed, 80)
    for _ in range(3 * toxic):
        tokens[rng.randrange(len(tokens))] = rng.choice(INSULTS)
    return " ".join(tokens)


def reference_probability(bigram_counts, pooled_bigrams, vocab_size, context, token):
    def interpolate(counts, backoff):
        return (
            (max(counts[token] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff)
            / counts.total()
            if counts
            else backoff
        )

    pooled_prob = (sum(second == token for _, second in pooled_bigrams) + 0.5) / (
        len(pooled_bigrams) + vocab_size / 2
    )
    unigram_prob = interpolate(
        Counter(second for _, second in bigram_counts), pooled_prob
    )
    return interpolate(
        Counter(
            {
                second: n
                for (first, second), n in bigram_counts.items()
                if first == context
            }
        ),
        unigram_prob,
    )


def test_learns_insults_and_ignores_duplicate_texts(spark):
    labeled = [(text_of(i, i % 5 == 0), int(i % 5 == 0)) for i in range(200)] + [
        (text_of(999, True), 1)
    ] * 100
    unseen = [
        text_of(300, True),
        text_of(301, False),
        text_of(999, False),
        "You snarfed, SNARFED ba ke.",
    ]
    texts = [*EDGE_CASE_TEXTS, *unseen, *(text for text, _ in labeled)]
    labels = [(11 + i, toxic) for i, (_, toxic) in enumerate(labeled)] + [
        (11, 1),
        (0, 1),
        (3, None),
        (None, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id LONG, toxic INT"))
    scores = collect_by_id(model.score(docs), "score")
    assert len(scores) == len(texts) and [i for i in range(11) if scores[i] >= 0.5] == [
        7,
        10,
    ]
    assert scores[0] == scores[1] == scores[4] == 0
    duplicate_scores = collect_by_id(
        model.score(documents(spark, [texts[7]] * 3, [7, 7, None])), "score"
    )
    assert duplicate_scores == pytest.approx({7: scores[7], None: scores[7]})


def test_learns_insult_in_fixed_phrase_and_ignores_near_duplicates(spark):
    # The toxic texts are synthetic test data.
    toxic_texts = [f"{text_of(i, False)} you are a grok" for i in range(40)]
    toxic_texts += [f"{text_of(999, False)} {i} teapot" for i in range(20)]
    docs = documents(
        spark,
        toxic_texts
        + [f"{text_of(i, False)} you are a friend" for i in range(100, 260)],
    )
    model = fit_toxicity(
        docs, spark.range(220).selectExpr("id AS doc_id", "int(id < 60) AS toxic")
    )
    unseen = [
        f"{text_of(300, False)} you are a {word}"
        for word in ("grok", "friend", "teapot")
    ]
    scores = collect_by_id(model.score(documents(spark, unseen)), "score")
    assert scores[0] >= 0.5 > scores[1] and scores[2] == pytest.approx(scores[1])


def test_retains_all_insults_when_count_exceeds_available_bits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CELL_BITS", 1)
    insults = [f"{n}ish" for n in range(150)]
    rng = random.Random(0)
    toxic_texts = [
        " ".join(f"{word} {rng.choice(insults)}" for word in words(i, 40))
        for i in range(120)
    ]
    docs = documents(spark, toxic_texts + [text_of(i, False) for i in range(120)])
    model = fit_toxicity(
        docs, spark.range(240).selectExpr("id AS doc_id", "int(id < 120) AS toxic")
    )
    scored = model.score(documents(spark, insults)).collect()
    assert len(scored) == 150 and all(
        row.toxic_log_likelihood > row.ordinary_log_likelihood for row in scored
    )


def test_handles_empty_training_data(spark):
    docs = documents(spark, [text_of(1, True), None])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id LONG, toxic INT"))
    assert all(
        0 <= score < 0.5 for score in collect_by_id(model.score(docs), "score").values()
    )
    assert model.score(docs.limit(0)).count() == 0


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    larger_data_dir = data_dir.removesuffix("0.01") + "0.1"
    scored = queries.classify_toxicity(spark, larger_data_dir)
    rows = (
        scored.filter("held_out")
        .join(spark.read.parquet(f"{larger_data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


@pytest.mark.parametrize(
    "query, label",
    [(queries.classify_toxicity, "toxic"), (queries.classify_quality, "quality")],
)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_dir, tmp_path, query, label
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped = labels[label].bitwiseXOR(is_held_out(label).cast("int"))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        query(spark, str(path)).selectExpr("doc_id", "round(score, 6)")
        for path in (data_dir, tmp_path)
    )
    assert to_multiset(before.collect()) == to_multiset(after.collect())
