"""Tests for shuffling, sampling and row numbering, using a plain sort as the reference."""

import numpy as np
import pytest

from tests.helpers import to_pandas, to_sorted_tuples
from turnwise.operators.sampling import equalize, shuffle, ticket
from turnwise.operators.skew import shard_groups
from turnwise.plans import datasets


@pytest.fixture
def skewed(spark):
    """Return 2,000 rows with skewed labels, including a hot label and a rare one with only three rows."""
    label_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id % 5 = 0 THEN 'émile' ELSE 'hot' END AS label"
    return spark.range(2000, numPartitions=3).selectExpr("id", label_expr)


def test_shuffle_follows_sort_key_regardless_of_partitioning(skewed):
    sorted_rows = to_sorted_tuples(skewed.selectExpr(ticket("shuffle", 0, "id"), "id"))
    expected = [(position, row_id) for position, (_, row_id) in enumerate(sorted_rows)]
    assert (
        to_sorted_tuples(
            shuffle(skewed.repartition(5, "label"), "id", 0), "draw_no", "id"
        )
        == expected
    )
    assert (
        to_sorted_tuples(shuffle(skewed, "id", 0, limit=77), "draw_no", "id")
        == expected[:77]
    )
    assert (
        to_sorted_tuples(shuffle(skewed, "id", 1, limit=5000), "draw_no", "id")
        != expected
    )


def test_equalize_returns_no_rows_for_empty_input(skewed):
    assert equalize(skewed.where("id < 0"), "id", 1).count() == 0


def test_large_group_is_split_into_bounded_shards(skewed):
    shards_pdf = to_pandas(
        shard_groups(skewed, "label", "id", 100).selectExpr("members.id AS ids")
    )
    assert sorted(np.concatenate(shards_pdf.ids)) == list(range(2000))
    assert shards_pdf.ids.map(len).max() < 150


def test_sample_chunks(spark, data_dir, duck):
    samples_pdf = to_pandas(datasets.sample_chunks(spark, data_dir))
    chunks_pdf = duck.sql(
        "SELECT chunk_id, conversation_id, label FROM chunk_dataset"
    ).df()
    for size, n in [("15-minutes", 450), ("30-minutes", 900)]:
        sample_pdf = samples_pdf[samples_pdf.dataset_size == size]
        assert sorted(sample_pdf.draw_no) == list(range(n))
        assert len(sample_pdf.merge(chunks_pdf)) == sample_pdf.chunk_id.nunique() == n
        assert (
            sample_pdf.chunk_id < chunks_pdf.chunk_id.median()
        ).mean() == pytest.approx(0.5, abs=0.1)


def test_equalize_labels(spark, data_dir, duck):
    balanced_pdf = to_pandas(datasets.equalize_labels(spark, data_dir))
    chunks_pdf = duck.sql(
        "SELECT chunk_id, conversation_id, label FROM chunk_dataset WHERE label IS NOT NULL"
    ).df()
    label_counts = chunks_pdf.label.value_counts()
    assert balanced_pdf.groupby("label").draw_no.apply(
        sorted
    ).to_dict() == dict.fromkeys(label_counts.index, [*range(label_counts.min())])
    assert (
        len(balanced_pdf.merge(chunks_pdf))
        == balanced_pdf.chunk_id.nunique()
        == len(balanced_pdf)
    )


def test_shuffle_corpus(spark, data_dir, duck):
    shuffled_pdf = to_pandas(datasets.shuffle_corpus(spark, data_dir)).sort_values(
        "path"
    )
    clips_pdf = duck.sql(
        "SELECT path FROM corpus_files WHERE regexp_matches(path, '_[^/]*[.](wav|flac)$')"
    ).df()
    assert shuffled_pdf.path.tolist() == sorted(clips_pdf.path)
    assert sorted(shuffled_pdf.row_no) == list(range(len(clips_pdf)))
    assert abs(np.corrcoef(shuffled_pdf.row_no, range(len(clips_pdf)))[0, 1]) < 0.06
