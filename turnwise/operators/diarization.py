"""Speaker diarization with the built-in diarizer or a custom model."""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.operators.audio import (
    PCM_COLUMNS,
    rebalance_cuts,
    page_audio,
    extract_readable_pcm,
)
from turnwise.operators.clustering import cluster_voices, cluster_voices_locally
from turnwise.operators.frames import map_columns
from turnwise.operators.segments import merge_adjacent_spans
from turnwise.operators.waveforms import Filterbank, Waveform, iter_waveforms
from turnwise.storage.scratch import materialize

# Maps a full recording to its turns as (start seconds, end seconds, speaker).
Diarizer = Callable[[Waveform], Iterable[tuple[float, float, str]]]

# Maps a recordings DataFrame to a turns DataFrame, like ``diarize`` and ``diarize_with``.
TurnDetector = Callable[[DataFrame], DataFrame]

# Level below which a step is silence, and the minimum mean cosine similarity between spectra of the same speaker.
SILENCE_DB = -40.0
SPECTRAL_SIMILARITY_THRESHOLD = 0.82

# Steps per page. Each page is clustered locally in the task that reads it.
PAGE_STEPS = 600
_STEPS_PER_BATCH = 128

_DIARIZATION_SCHEMA = "voices ARRAY<ARRAY<FLOAT>>, turns ARRAY<STRUCT<start_ms: BIGINT, end_ms: BIGINT, voice: BIGINT>>"
_TURNS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start_ms", "end_ms", "voice"], pa.int64()))
)


def diarize(
    recordings: DataFrame,
    filterbank: Filterbank = Filterbank(),
    step_ms: int = 500,
    silence_db: float = SILENCE_DB,
    similarity: float = SPECTRAL_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Detect turns with anonymous speaker labels: turn_id, recording_id, start_s, end_s, speaker.

    No pretrained model is required. Recordings are processed in full, in steps of ``step_ms``. Steps below
    ``silence_db`` dBFS are treated as silence, and the rest are clustered by spectral similarity. Speakers are
    numbered in order of appearance. Turns never overlap: a step with overlapping speech is assigned to a single
    speaker. Each recording is diarized independently.

    The audio is read once. Single-page recordings are diarized within one task. For longer ones, only each
    page's turns and per-speaker mean spectra are passed downstream to link speakers across pages.
    """

    def diarize_page(
        waveform: Waveform, start_ms: int, end_ms: int
    ) -> tuple[list, list]:
        window_size = max(waveform.rate * step_ms // 1000, 1)
        bounds = [*range(start_ms, end_ms, step_ms), end_ms]
        # The last step may be too short to identify a speaker, so its window includes the preceding samples.
        ends = [
            min(
                (ms + step_ms - start_ms) * waveform.rate // 1000, len(waveform.samples)
            )
            for ms in bounds[:-1]
        ]
        windows = [
            Waveform(waveform.samples[max(end - window_size, 0) : end], waveform.rate)
            for end in ends
        ]
        power = np.array(
            [
                samples @ samples / max(len(samples), 1)
                for samples in np.split(waveform.samples, ends)[:-1]
            ]
        )
        speech_indices = np.flatnonzero(power >= 10 ** (silence_db / 10))
        if not len(speech_indices):
            return [], []
        batches = np.array_split(
            speech_indices, len(speech_indices) // _STEPS_PER_BATCH + 1
        )
        labels = np.full(len(windows), -1)
        centroids, labels[speech_indices] = cluster_voices_locally(
            np.vstack(
                [filterbank([windows[i] for i in indices]) for indices in batches]
            ),
            similarity,
        )
        change_points = [0, *np.flatnonzero(np.diff(labels)) + 1, len(labels)]
        return list(centroids), [
            (bounds[a], bounds[b], labels[a])
            for a, b in pairwise(change_points)
            if labels[a] >= 0
        ]

    def diarize_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        bounds = (batch[name].to_pylist() for name in ("start_ms", "end_ms"))
        centroids, turns = zip(*map(diarize_page, iter_waveforms(batch), *bounds))
        return [
            pa.array(centroids, pa.list_(pa.list_(pa.float32()))),
            pa.array(turns, _TURNS_ARROW_TYPE),
        ]

    page_ms = PAGE_STEPS * step_ms
    pages = page_audio(
        recordings.select("recording_id", "content"), page_ms=page_ms
    ).selectExpr(
        "recording_id",
        f"page_no * {PAGE_STEPS} AS first_voice",
        f"length_ms > {page_ms} AS is_long",
        "start_ms",
        "least(end_ms, length_ms) AS end_ms",
        *PCM_COLUMNS,
    )
    pages = rebalance_cuts(pages, recordings, "recording_id", "first_voice")
    diarized = materialize(
        map_columns(
            pages,
            [*PCM_COLUMNS, "start_ms", "end_ms"],
            _DIARIZATION_SCHEMA,
            lambda: diarize_batch,
        ),
        "pages",
    )
    turns = diarized.filter("NOT is_long").selectExpr("recording_id", "inline(turns)")
    if not (multi_page := diarized.filter("is_long")).isEmpty():
        turns = turns.unionByName(_link_speakers_across_pages(multi_page, similarity))
    return turns.selectExpr(
        "xxhash64(recording_id, start_ms) AS turn_id",
        "recording_id",
        "start_ms / 1000 AS start_s",
        "end_ms / 1000 AS end_s",
        "format_string('SPEAKER_%02d', voice) AS speaker",
    )


def diarize_with(
    recordings: DataFrame, load_diarizer: Callable[[], Diarizer]
) -> DataFrame:
    """Detect turns like ``diarize``, using a custom model that ``load_diarizer`` initializes once per task."""
    turns_type = pa.list_(
        pa.struct(
            {"start_s": pa.float64(), "end_s": pa.float64(), "speaker": pa.string()}
        )
    )

    def make_batch_fn() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        diarizer = load_diarizer()
        return lambda batch: [
            pa.array(
                [list(diarizer(waveform)) for waveform in iter_waveforms(batch)],
                turns_type,
            )
        ]

    readable = extract_readable_pcm(recordings.select("recording_id", "content"))
    output_schema = (
        "turns ARRAY<STRUCT<start_s: DOUBLE, end_s: DOUBLE, speaker: STRING>>"
    )
    turns = map_columns(readable, PCM_COLUMNS, output_schema, make_batch_fn).selectExpr(
        "recording_id", "posexplode(turns)"
    )
    return turns.selectExpr(
        "xxhash64(recording_id, pos) AS turn_id", "recording_id", "col.*"
    )


def _link_speakers_across_pages(pages: DataFrame, similarity: float) -> DataFrame:
    """Return the turns of multi-page recordings, with speakers numbered consistently across pages."""
    centroids = pages.selectExpr("*", "posexplode(voices) AS (voice, embedding)")
    turns = pages.selectExpr("recording_id", "first_voice", "inline(turns)")
    centroids, turns = (
        df.selectExpr("*", "first_voice + voice AS voice_id")
        for df in (centroids, turns)
    )
    clustered_turns = turns.join(
        cluster_voices(centroids, "recording_id", "voice_id", similarity),
        ["recording_id", "voice_id"],
    )
    merged = merge_adjacent_spans(clustered_turns, "start_ms", "cluster_no")
    return merged.selectExpr("recording_id", "start_ms", "end_ms", "label AS voice")
