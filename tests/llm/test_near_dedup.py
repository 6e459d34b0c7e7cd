"""Test DartMinHash and near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    reference_components,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from turnwise.llm import queries
from turnwise.llm.darts import DartMinHash, WeightedSets
from turnwise.llm.near_dedup import SimilarityConfig, drop_near_duplicates


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (left.total() + right.total() - intersection)


def count_shingles(text):
    tokens = (text or "").lower().split()
    return (
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        if tokens
        else Counter([text or ""])
    )


def cluster_brute_force(texts):
    sets = {i: count_shingles(text) for i, text in texts.items()}
    return reference_components(
        sets,
        [
            (a, b)
            for a, b in combinations(sets, 2)
            if weighted_jaccard(sets[a], sets[b]) >= 0.8
        ],
    )


def apply_random_edits(tokens, n_edits, rng):
    tokens = list(tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return tokens


def to_weighted_sets(*counters):
    rows = [
        (i, element, weight)
        for i, counter in enumerate(counters)
        for element, weight in counter.items()
    ]
    set_ids, elements, weights = np.array(rows).T
    return WeightedSets(set_ids, elements.astype(np.uint64), weights, len(counters))


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 2}),
        ({1: 1000, 2: 1}, {1: 600, 3: 50}),
        (dict.fromkeys(range(3000), 1), dict.fromkeys(range(500, 3200), 1)),
        ({i: 1 + i % 7 for i in range(200)}, {i: 1 + i % 4 for i in range(200)}),
        ({1: 3}, {2: 3}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    sig_a, sig_b = DartMinHash(4096).signatures(to_weighted_sets(one, other))
    assert (sig_a == sig_b).mean() == pytest.approx(
        weighted_jaccard(Counter(one), Counter(other)), abs=0.03
    )


def test_signature_is_independent_of_batch():
    sets = [{i * 100 + j: 1 + j % 3 for j in range(i + 1)} for i in range(60)]
    minhash = DartMinHash(32)
    assert np.array_equal(
        minhash.signatures(to_weighted_sets(*sets)),
        [minhash.signatures(to_weighted_sets(s))[0] for s in sets],
    )


@pytest.fixture
def tangled_texts():
    """Build variants on both sides of the threshold, a transitive chain, exact duplicates and overlapping texts."""
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "spam " * 100,
        "spam " * 84,
        "spam " * 40,
    ]
    for seed in range(4):
        texts += [
            " ".join(apply_random_edits(words(seed, 150), rng.randint(0, 5), rng))
            for _ in range(25)
        ]
    chain_tokens = words(9, 120)
    for _ in range(20):
        texts.append(" ".join(chain_tokens := apply_random_edits(chain_tokens, 2, rng)))
    texts += [
        prose(77, 80) + " " + prose(100 + i, rng.randint(4, 40)) for i in range(40)
    ]
    # This pair shares four of five shingles, so its similarity is exactly at the threshold.
    texts += [" ".join(words(50, 8)), " ".join(words(50, 9))]
    rng.shuffle(texts)
    return texts


def test_sample_document_clusters_match_brute_force(spark, data_dir, duck):
    texts = dict(
        duck.sql(f"SELECT doc_id, text FROM '{data_dir}/documents.parquet'").fetchall()
    )
    assert collect_by_id(
        queries.group_near_duplicates(spark, data_dir), "class_id"
    ) == cluster_brute_force(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1).upper(),
        prose(2),
        prose(2),
        prose(3),
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [4, 4, 9, None, 2, 3, 7, 6])
    )
    rows = docs.collect()
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and to_multiset(
        deduped.collect()
    ) == to_multiset(rows[i] for i in (0, 3, 4, 5, 7))


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
