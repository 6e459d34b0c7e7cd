"""Test the positive-unlabeled (PU) quality classifier, which trains without negative labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from turnwise.llm import queries
from turnwise.llm.quality import (
    N_FEATURES,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from turnwise.operators.frames import from_matrix


def make_low_quality_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(seed, 60)
    variants = [
        " <> ".join(tokens),
        "~~ ".join(tokens).upper(),
        " ".join(tokens[:3] * 20),
        " ".join(map(str, range(seed, 999))),
    ]
    return variants[seed % len(variants)]


@pytest.mark.parametrize("n_good", [150, 340])
def test_estimates_prior_and_rejects_low_quality_text(spark, n_good):
    texts = [
        prose(i, 20 + i % 90) if i < n_good else make_low_quality_text(i)
        for i in range(400)
    ]
    model, scores = score_quality(
        documents(spark, texts), spark.range(0, n_good, 2).toDF("doc_id")
    )
    assert model.prior == pytest.approx(n_good / 400, abs=0.04)
    assert sum((score >= 0.5) == (i < n_good) for i, score in scores.collect()) >= 392


def test_decision_boundary_is_near_optimal_for_overlapping_classes(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(20_000) < 0.6
    features = np.zeros((len(is_positive), N_FEATURES), np.float32)
    features[:, 0], features[:, 1] = 1, rng.normal(np.where(is_positive, 1.5, -1.5))
    table = pa.table(
        {
            "features": from_matrix(features),
            "trusted": is_positive & (rng.random(len(is_positive)) < 0.3),
        }
    )
    model = fit_quality(
        spark.createDataFrame(table).selectExpr(
            "*", "xxhash64(features) < 0 AS first_half"
        )
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert ((features @ model.weights > 0) == is_positive).mean() > 0.92


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    scored = queries.classify_quality(spark, data_dir)
    rows = (
        scored.filter("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )


def test_scores_and_filters_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0), prose(1)]
    ids = [*range(47), 7, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    model, scored = score_quality(
        docs,
        spark.createDataFrame([(i,) for i in (*range(7, 40), 7, None)], "doc_id LONG"),
    )
    scores = collect_by_id(scored, "score")
    assert scored.count() == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] == 0 and scores[None] == scores[8] > 0.5
    assert to_multiset(drop_low_quality(docs, model).collect()) == to_multiset(
        row for row in docs.collect() if scores[row[0]] >= 0.5
    )


def test_handles_empty_training_data(spark):
    docs = documents(spark, [prose(1), None])
    assert collect_by_id(score_quality(docs, docs.limit(0))[1], "score") == {
        0: 0.5,
        1: 0,
    }
    assert score_quality(docs.limit(0), docs)[1].count() == 0
