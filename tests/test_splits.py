"""Tests for holdout and file-level splits, and the datasets saved from them."""

import json
import math
from fractions import Fraction

import pytest

from tests.helpers import to_pandas, make_dataframe, to_sorted_tuples
from turnwise.operators.sampling import ticket
from turnwise.operators.splits import NoValidSplit, split_by_conversation, split_by_file
from turnwise.plans import datasets, evaluation
from turnwise.sources.chunks import read_chunk_dataset
from turnwise.sources.tables import read_table


def make_chunks_df(spark, conversation_labels):
    rows = [
        (n, conv_id, label, f"{n}.wav", None, 2.0, None)
        for n, (conv_id, label) in enumerate(conversation_labels)
    ]
    return make_dataframe(spark, "chunk_dataset", rows)


def expected_split_sizes(n, holdout_fraction):
    n_holdout = math.ceil(Fraction(holdout_fraction) * n)
    return n - n_holdout, n_holdout // 2, n_holdout - n_holdout // 2


def has_dense_ids(pdf):
    return dict(zip(pdf.label, pdf.label_id)) == {
        label: n for n, label in enumerate(sorted(set(pdf.label)))
    }


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    return to_pandas(datasets.prepare_holdout_dataset(spark, data_dir))


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return to_pandas(datasets.prepare_corpus_dataset(spark, data_dir))


@pytest.mark.parametrize("n, sizes", [(3, (1, 1, 1)), (7, (4, 1, 2)), (10, (6, 2, 2))])
def test_holdout_split_sizes(spark, n, sizes):
    chunks_df = make_chunks_df(
        spark,
        [(f"it's ${{{conv_id}}}", "ada") for conv_id in range(n)]
        + [(None, "bo"), ("x", None)],
    )
    counts = to_pandas(split_by_conversation(chunks_df)).split.value_counts()
    assert (counts.train, counts.test, counts.valid) == sizes


def test_first_split_covering_all_speakers_is_selected_even_on_final_attempt(spark):
    conversations = {"ada": range(20), "bo": (0, 1, 2), "émile": (3, 4, 5)}
    chunks_df = make_chunks_df(
        spark,
        [
            (str(conv_id), label)
            for label in conversations
            for conv_id in conversations[label]
        ],
    )
    attempts_df = (
        chunks_df.select("conversation_id")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 199)) AS attempt")
    )
    sort_keys_df = attempts_df.selectExpr(
        "attempt", ticket("holdout", 1, "attempt", "conversation_id"), "conversation_id"
    )
    sorted_rows = to_sorted_tuples(sort_keys_df)
    for attempt in range(200):
        shuffled_ids = [
            conv_id for attempt_no, _, conv_id in sorted_rows if attempt_no == attempt
        ]
        expected = dict(
            zip(shuffled_ids, ["valid"] * 4 + ["test"] * 4 + ["train"] * 12)
        )
        if all(
            len({expected[str(conv_id)] for conv_id in conv_ids}) == 3
            for conv_ids in conversations.values()
        ):
            break
    assert attempt > 0
    split_df = split_by_conversation(
        chunks_df.repartition(3), draws=attempt + 1, seed=1
    )
    assert dict(to_sorted_tuples(split_df, "conversation_id", "split")) == expected
    with pytest.raises(NoValidSplit):
        split_by_conversation(chunks_df, draws=attempt, seed=1)


def test_duplicate_rows_get_unique_ids_when_id_column_is_missing(spark, tmp_path):
    no_ids_df = make_chunks_df(spark, [("a", "ada"), ("a", None)]).select(
        "conversation_id", "label", "audio", "duration"
    )
    no_ids_df.union(no_ids_df).write.parquet(str(tmp_path / "chunks"))
    chunks_pdf = to_pandas(read_chunk_dataset(spark, str(tmp_path / "chunks")))
    assert sorted(chunks_pdf.audio) == ["0.wav", "0.wav", "1.wav", "1.wav"]
    assert chunks_pdf.chunk_id.nunique() == 4


@pytest.mark.parametrize("n", [0, 1, 2, 15, 101])
def test_split_by_file_sizes(spark, n):
    counts = to_pandas(split_by_file(spark.range(n), "id")).split.value_counts()
    assert tuple(
        counts.get(name, 0) for name in ("train", "valid", "test")
    ) == expected_split_sizes(n, "0.2")


def test_prepare_holdout_dataset(holdout, duck):
    source_pdf = (
        duck.sql("SELECT chunk_id, conversation_id, label FROM chunk_dataset")
        .df()
        .dropna()
    )
    assert len(holdout) == len(source_pdf) == len(holdout.merge(source_pdf))
    counts = holdout.groupby("split").conversation_id.nunique()
    assert (counts.train, counts.test, counts.valid) == expected_split_sizes(
        source_pdf.conversation_id.nunique(), "0.4"
    )
    assert (
        holdout.groupby("split").label.nunique() == source_pdf.label.nunique()
    ).all()
    assert has_dense_ids(holdout)


def test_prepare_equalized_dataset(spark, data_dir, holdout):
    equalized_pdf = to_pandas(datasets.prepare_equalized_dataset(spark, data_dir))
    assert len(equalized_pdf) == len(holdout) == len(equalized_pdf.merge(holdout))
    sizes = equalized_pdf.groupby(["split", "label"]).kept.agg(["size", "sum"])
    assert (sizes["sum"] == sizes.groupby("split")["size"].transform("min")).all()


def test_value_counts_and_audio_stats_match_holdout(spark, data_dir, holdout):
    expected = holdout.groupby(["label", "split"]).size().unstack()
    assert to_sorted_tuples(datasets.split_value_counts(spark, data_dir)) == [
        (label, row.train, row.test, row.valid, row.sum())
        for label, row in expected.iterrows()
    ]
    assert to_sorted_tuples(datasets.audio_per_person(spark, data_dir)) == [
        (
            split,
            len(counts),
            pytest.approx(2 * counts.mean()),
            pytest.approx(2 * counts.std(ddof=0)),
        )
        for split, counts in expected.items()
    ]


def test_prepare_corpus_dataset(corpus, duck):
    clips_pdf = duck.sql(
        "SELECT path FROM corpus_files WHERE regexp_matches(path, '_[^/]*[.](wav|flac)$')"
    ).df()
    counts = corpus.split.value_counts()
    assert sorted(corpus.path) == sorted(clips_pdf.path)
    assert (counts.train, counts.valid, counts.test) == expected_split_sizes(
        len(clips_pdf), "0.2"
    )
    assert has_dense_ids(corpus)
    filename_parts = corpus.path.str.split("/").str[-1].str.split("_")
    assert (filename_parts.str[0] == corpus.label).all() and (
        filename_parts.str[1] == corpus.conversation_id
    ).all()


def test_prepare_capped_corpus_filters_speakers_after_capping(spark, data_dir):
    sample_pdf = to_pandas(datasets.prepare_capped_corpus(spark, data_dir))
    eligible = sample_pdf.groupby("label").conversation_id.transform("nunique") >= 2
    counts = sample_pdf.split.value_counts()
    assert sorted(sample_pdf.draw_no) == list(range(300)) and sample_pdf.path.is_unique
    assert (
        (sample_pdf.split.notna() == eligible).all()
        and (sample_pdf.label_id.notna() == eligible).all()
        and not eligible.all()
    )
    assert (counts.train, counts.valid, counts.test) == expected_split_sizes(
        eligible.sum(), "0.2"
    )
    assert has_dense_ids(sample_pdf[eligible])


def test_archived_model_is_evaluated_on_rebuilt_splits(spark, data_dir, duck, corpus):
    actual = to_pandas(
        evaluation.evaluate_archived_corpus_model(spark, data_dir)
    ).sort_values("path")
    expected = duck.sql("""
        WITH logits AS (
            SELECT path, label, class_no, list_dot_product(weights::DOUBLE[], embedding::DOUBLE[]) + bias AS logit
            FROM (SELECT *, 'corpus' AS model_name FROM corpus_files
                  WHERE len(list_filter(embedding, lambda v: isfinite(v))) = 16) JOIN model_classes USING (model_name))
        SELECT path, first(label ORDER BY logit DESC, class_no) AS pred_label,
               sum(if(parse_filename(path) ^@ (label || '_'), exp(logit), 0)) / sum(exp(logit)) AS p_true
        FROM logits GROUP BY path ORDER BY path""").df().merge(corpus.path)
    assert len(actual) == len(corpus) == len(actual.merge(corpus))
    assert actual.pred_label.dropna().tolist() == expected.pred_label.tolist()
    assert actual.p_true.dropna().tolist() == pytest.approx(expected.p_true.tolist())
