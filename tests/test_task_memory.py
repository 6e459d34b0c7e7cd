"""Tests that a task's Python memory usage does not grow with partition size."""

import importlib
import tracemalloc
import uuid

import numpy as np
import pytest

from tests.helpers import make_wav
from turnwise.operators import audio
from turnwise.operators.clustering import cluster_voices
from turnwise.operators.diarization import diarize
from turnwise.operators.waveforms import Filterbank, with_features

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def peak_mb(spark, tmp_path_factory, monkeypatch, settings):
    """Return a function reporting peak task memory so far in MB: largest batch plus Python and NumPy allocations."""
    folder = tmp_path_factory.mktemp("peaks")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def profiled_map_in_arrow(df, func, schema):
        def measure_memory(batches):
            # Arrow imports pandas lazily; import it first to exclude it from the measurement.
            importlib.import_module("pandas")
            batch_sizes = [0]
            tracemalloc.start()
            try:
                yield from func(
                    batch_sizes.append(batch.nbytes) or batch for batch in batches
                )
                (folder / uuid.uuid4().hex).write_text(
                    str(max(batch_sizes) + tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, measure_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", profiled_map_in_arrow)
    settings({"spark.sql.shuffle.partitions": "1"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    return lambda: max(int(file.read_text()) for file in folder.iterdir()) / 1e6


@pytest.fixture
def recordings(spark, monkeypatch):
    """Return 32 MB of random audio in one partition, treated as if it came from a scan with many tasks."""
    monkeypatch.setattr(audio, "TASKS_PER_CORE", 0)
    noise_df = spark.createDataFrame(
        [(make_wav(np.random.default_rng(0).bytes(320_000), 16_000, bits=16),)],
        "content BINARY",
    )
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "id AS recording_id", "concat(id, '.wav') AS path"
    )
    return files_df.crossJoin(noise_df.hint("broadcast"))


def test_clustering_memory_is_bounded(spark, peak_mb):
    embedding_expr = "transform(sequence(0, 255), i -> float(i = id % 2)) AS embedding"
    chunks_df = spark.range(24_000).selectExpr(
        "id DIV 40 AS talk", "id", embedding_expr
    )
    assert (
        cluster_voices(chunks_df, "talk", "id").where("cluster_no = id % 2").count()
        == 24_000
    )
    assert peak_mb() < 50


def test_diarization_memory_is_bounded(recordings, peak_mb):
    assert diarize(recordings).where("start_s = 0 AND end_s = 10").count() == 100
    assert peak_mb() < 50


def test_feature_extraction_memory_is_bounded(spark, peak_mb):
    clips_df = spark.range(4000, numPartitions=1).selectExpr(
        "binary(repeat('az', 1000)) AS pcm",
        "1000 AS sample_rate",
        "1 AS channels",
        "8 AS sample_bits",
    )
    assert (
        with_features(clips_df, Filterbank()).where("array_max(embedding) > 0").count()
        == 4000
    )
    assert peak_mb() < 50
