"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from turnwise.operators.audio import as_wav, window_audio
from turnwise.operators.splits import split_by_conversation
from turnwise.plans import annotations, evaluation, turns
from turnwise.sources.tables import read_table


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_score_aggregation_and_join_share_one_shuffle_and_sort(
    spark, data_dir, explain, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain(turns.vote_turn_speakers(spark, data_dir))
    after_join = plan.split("SortMergeJoin")[0]
    score_side = plan.split("FileScan")[1]
    assert re.findall("Exchange|Sort ", score_side) == ["Sort ", "Exchange"]
    assert re.findall("Exchange|Sort ", after_join) == ["Sort ", "Exchange"]


def test_audio_windowing_does_not_shuffle(spark, data_dir, explain):
    assert "Exchange" not in explain(
        as_wav(window_audio(read_table(spark, data_dir, "recordings")))
    )


def test_split_assignment_does_not_join_or_shuffle(spark, data_dir, explain):
    assert not re.search(
        "Exchange|Join",
        explain(split_by_conversation(read_table(spark, data_dir, "chunk_dataset"))),
    )


def test_scoring_prunes_unused_columns(spark, data_dir, explain):
    plan = explain(evaluation.score_chunks(spark, data_dir))
    assert (
        "ReadSchema: struct<chunk_id:bigint,label:string,embedding:array<float>>"
        in plan
    )
    assert "Exchange" not in plan


def test_time_and_score_filters_are_pushed_down(spark, data_dir, explain, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[(.*?)\]",
            explain(turns.vote_turn_speakers(spark, data_dir)),
        )
    )
    assert (
        "GreaterThanOrEqual(start_s,0.0)" in pushed_filters
        and "LessThan(score,Infinity)" in pushed_filters
    )
