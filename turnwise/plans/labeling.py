"""Queries that label recordings by speaker and analyze or evaluate the resulting segments."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.jobs.labeling import (
    label_from_audio,
    label_from_scores,
    with_segment_start,
)
from turnwise.jobs.training import train_on_all_clips
from turnwise.models.scoring import Classifier
from turnwise.models.speaker_model import SpeakerModel
from turnwise.operators.agreement import (
    compare_modes,
    label_instants,
    match_annotations,
)
from turnwise.operators.audio import ids_by_file, recording_formats
from turnwise.operators.diarization import diarize
from turnwise.operators.dynamics import time_per_speaker, transitions
from turnwise.operators.voting import turn_segments, window_segments
from turnwise.plans.annotations import LATEST_MONOLOGUES_SQL
from turnwise.plans.clips import read_clips
from turnwise.plans.recordings import READABLE_RECORDINGS_SQL
from turnwise.plans.turns import MERGED_RUNS_SQL, VOTED_TURNS_SQL
from turnwise.session import run_concurrently
from turnwise.sources.annotations import (
    SPEECH_SCHEMA,
    TRANSCRIPT_SCHEMA,
    latest_documents,
    explode_timed_words,
    usable_monologues,
)
from turnwise.sources.tables import read_table, stream_table
from turnwise.storage.folders import Folder
from turnwise.storage.scratch import checkpoint, scratch_folder
from turnwise.streaming.monitoring import current_metrics, follow_confidence
from turnwise.streaming.windows import read_current_segments, follow_window_scores

_WINDOW_SEGMENT_COLUMNS = (
    "recording_id",
    "start_ms",
    "end_ms",
    "label",
    "n_parts AS n_windows",
)


def label_recordings_by_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build speaker segments by voting on each turn's logged chunk scores, then merging contiguous turns."""
    turns = read_table(spark, data_dir, "diarized_turns")
    scores = read_table(spark, data_dir, "turn_scores")
    segments = label_from_scores(
        scores, scratch_folder(spark, "labels"), "diarize", turns=turns
    )
    return segments.selectExpr(
        "first_id AS first_turn_id",
        "recording_id",
        "start_ms",
        "end_ms",
        "label",
        "n_parts AS n_turns",
    )


def label_recordings_by_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build speaker segments without diarization by merging consecutive confident fixed-window predictions."""
    recordings = read_table(spark, data_dir, "recordings")
    scores = read_table(spark, data_dir, "window_scores")
    segments = label_from_scores(
        scores, scratch_folder(spark, "labels"), "naive", recordings=recordings
    )
    return segments.selectExpr(*_WINDOW_SEGMENT_COLUMNS)


def stream_window_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update segments from a stream of new and revised window predictions and return the current segments."""
    output = scratch_folder(spark, "labels")
    follow_window_scores(
        stream_table(spark, data_dir, "window_scores"), output
    ).awaitTermination()
    return read_current_segments(spark, output).selectExpr(*_WINDOW_SEGMENT_COLUMNS)


def stream_daily_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deployed model's score stream into daily confidence metrics per speaker."""
    output = scratch_folder(spark, "confidence")
    follow_confidence(
        stream_table(spark, data_dir, "window_scores"), output
    ).awaitTermination()
    return current_metrics(spark, output)


def identify_turn_speakers_from_audio(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Identify each turn's speaker from its audio, using ``classifier`` or a model trained on the clips."""
    output = scratch_folder(spark, "labels")
    recordings = read_table(spark, data_dir, "recordings")
    turns = read_table(spark, data_dir, "diarized_turns")
    _, votes = label_from_audio(
        recordings,
        classifier or _train_clip_model(spark, data_dir, output),
        output,
        "diarize",
        turns,
    )
    return votes.selectExpr(
        "turn_id", "recording_id", "start_ms", "end_ms", "label", "score"
    )


def identify_window_speakers_from_audio(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Identify each window's speaker from its audio, using ``classifier`` or a model trained on the clips."""
    output = scratch_folder(spark, "labels")
    recordings = read_table(spark, data_dir, "recordings")
    segments, windows = label_from_audio(
        recordings,
        classifier or _train_clip_model(spark, data_dir, output),
        output,
        "naive",
    )
    windows_with_segment = with_segment_start(windows, segments)
    return windows_with_segment.selectExpr(
        "recording_id", "start_ms", "end_ms", "label", "score", "segment_start_ms"
    )


def label_recordings_from_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build speaker segments from raw audio: train on the labeled clips, diarize, vote within turns, and merge."""
    output = scratch_folder(spark, "labels")
    recordings = read_table(spark, data_dir, "recordings")
    model, turns = run_concurrently(
        spark,
        lambda: _train_clip_model(spark, data_dir, output),
        lambda: checkpoint(diarize(recordings)),
    )
    segments, _ = label_from_audio(recordings, model, output, "diarize", turns)
    return segments.selectExpr(
        "recording_id", "start_ms", "end_ms", "label", "n_parts AS n_turns"
    )


def speaking_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speaking time of each identified speaker per recording."""
    return time_per_speaker(_load_turn_segments(spark, data_dir))


def speaker_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions and interruptions for each ordered pair of speakers."""
    return transitions(_load_turn_segments(spark, data_dir))


def attribute_transcript_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each timestamped transcript word with the speaker predicted at its midpoint."""
    words = explode_timed_words(
        _load_documents(spark, data_dir, TRANSCRIPT_SCHEMA)
    ).selectExpr(
        "annotation_file", "monologue_no", "term_no", "recording_id", "word", "mid_ms"
    )
    return label_instants(words, "mid_ms", _load_turn_segments(spark, data_dir))


def score_labels_against_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each speaker's manually annotated time is labeled correctly, mislabeled or unlabeled."""
    return match_annotations(
        usable_monologues(_load_documents(spark, data_dir, SPEECH_SCHEMA)),
        _load_turn_segments(spark, data_dir),
    )


def compare_labeling_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between window-based and turn-based labeling per recording."""
    formats = recording_formats(read_table(spark, data_dir, "recordings"))
    window_based_segments = window_segments(
        read_table(spark, data_dir, "window_scores"), formats
    )
    return compare_modes(_load_turn_segments(spark, data_dir), window_based_segments)


def _load_turn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return turn_segments(
        read_table(spark, data_dir, "diarized_turns"),
        read_table(spark, data_dir, "turn_scores"),
    )


def _load_documents(
    spark: SparkSession, data_dir: str, monologue_schema: str
) -> DataFrame:
    """Load the latest documents that reference a known recording, with its ``recording_id``."""
    versions = read_table(spark, data_dir, "annotation_files")
    recordings = read_table(spark, data_dir, "recordings")
    return ids_by_file(recordings).attach(
        latest_documents(versions, monologue_schema), "annotation_file", log=versions
    )


def _train_clip_model(
    spark: SparkSession, data_dir: str, output: Folder
) -> SpeakerModel:
    train_on_all_clips(read_clips(spark, data_dir), output / "model")
    return SpeakerModel.load(output / "model")


TURN_SEGMENTS_SQL = MERGED_RUNS_SQL.format(turns=VOTED_TURNS_SQL, name="label")

CONFIDENT_WINDOWS_SQL = """
SELECT recording_id, window_no, label, window_no * 2000 AS start_ms, window_no * 2000 + 2000 AS end_ms
FROM window_scores
QUALIFY row_number() OVER (PARTITION BY recording_id, window_no ORDER BY scored_at DESC) = 1
    AND label IS NOT NULL AND isfinite(score) AND score >= 0.85
"""

# Merges consecutive windows with the same label in the {windows} subquery (gaps and islands).
WINDOW_RUNS_SQL = """
SELECT recording_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms, label, count(*) AS n_windows
FROM (
    SELECT *, window_no - row_number() OVER (PARTITION BY recording_id, label ORDER BY window_no) AS run
    FROM ({windows})
) GROUP BY recording_id, label, run
"""

WINDOWS_WITHIN_AUDIO_SQL = f"""
SELECT recording_id, window_no, label, start_ms, least(end_ms, length_ms) AS end_ms
FROM ({CONFIDENT_WINDOWS_SQL}) LEFT JOIN ({READABLE_RECORDINGS_SQL}) USING (recording_id)
WHERE window_no >= 0 AND least(end_ms, length_ms) - start_ms >= 500
"""

WINDOW_SEGMENTS_SQL = WINDOW_RUNS_SQL.format(windows=WINDOWS_WITHIN_AUDIO_SQL)

LIVE_SEGMENTS_SQL = WINDOW_RUNS_SQL.format(windows=CONFIDENT_WINDOWS_SQL)

DAILY_CONFIDENCE_SQL = """
SELECT make_timestamp(epoch_us(scored_at))::DATE AS scored_day, label, count(*) AS n_scored,
       count(*) FILTER (score >= 0.85) AS n_confident, avg(score) AS mean_score
FROM (SELECT DISTINCT * FROM window_scores WHERE label IS NOT NULL AND isfinite(score)) GROUP BY ALL
"""

SPEAKING_TIME_SQL = f"""
SELECT recording_id, label, count(*) AS n_segments, sum(end_ms - start_ms)::BIGINT AS speaking_ms,
       max(end_ms - start_ms) AS longest_ms,
       speaking_ms / nullif(sum(speaking_ms) OVER (PARTITION BY recording_id), 0) AS speaking_share
FROM ({TURN_SEGMENTS_SQL}) GROUP BY recording_id, label QUALIFY label IS NOT NULL
"""

TRANSITIONS_SQL = f"""
SELECT from_label, label AS to_label, count(*) AS n_transitions, count(*) FILTER (gap < 0) AS n_interruptions,
       count(DISTINCT recording_id) AS n_recordings, avg(gap) AS mean_gap_ms
FROM (
    SELECT recording_id, label, lag(label) OVER w AS from_label, start_ms - lag(end_ms) OVER w AS gap
    FROM ({TURN_SEGMENTS_SQL}) WHERE label IS NOT NULL
    WINDOW w AS (PARTITION BY recording_id ORDER BY start_ms, end_ms, first_turn_id)
) WHERE from_label <> label GROUP BY ALL
"""

WORD_SPEAKERS_SQL = f"""
WITH terms AS (
    SELECT annotation_file, monologue_no, recording_id, unnest(json_extract(item, '$.terms[*]')) AS term,
           (generate_subscripts(json_extract(item, '$.terms[*]'), 1) - 1)::INT AS term_no
    FROM ({LATEST_MONOLOGUES_SQL}) JOIN recordings ON path = audio_file
), timed AS (
    SELECT *, try_cast(json_extract(term, '$.start')::VARCHAR AS DOUBLE) AS start_s,
           try_cast(json_extract(term, '$.end')::VARCHAR AS DOUBLE) AS end_s
    FROM terms WHERE (term ->> '$.type') = 'WORD'
), words AS (
    SELECT annotation_file, monologue_no, term_no, recording_id, term ->> '$.text' AS word,
           (round_even(start_s * 1000, 0)::BIGINT + round_even(end_s * 1000, 0)::BIGINT) // 2 AS mid_ms
    FROM timed WHERE start_s >= 0 AND start_s <= end_s AND isfinite(end_s)
)
SELECT words.*, first(s.label ORDER BY s.start_ms DESC, s.first_turn_id DESC) AS label
FROM words LEFT JOIN (SELECT * FROM ({TURN_SEGMENTS_SQL}) WHERE label IS NOT NULL) s
    ON s.recording_id = words.recording_id AND s.start_ms <= mid_ms AND mid_ms < s.end_ms
GROUP BY ALL
"""

ANNOTATION_MATCH_SQL = f"""
WITH spoken AS (
    SELECT recording_id, label, from_ms, to_ms
    FROM ({LATEST_MONOLOGUES_SQL}) JOIN recordings ON path = audio_file WHERE usable
), pairs AS (
    SELECT m.label, s.label AS heard, greatest(least(to_ms, end_ms) - greatest(from_ms, start_ms), 0) AS ms
    FROM spoken m JOIN ({TURN_SEGMENTS_SQL}) s USING (recording_id)
)
SELECT label, annotated_ms, coalesce(sum(ms) FILTER (heard = label), 0)::BIGINT AS right_ms,
       coalesce(sum(ms) FILTER (heard <> label), 0)::BIGINT AS wrong_ms,
       coalesce(sum(ms) FILTER (heard IS NULL), 0)::BIGINT AS unlabeled_ms
FROM (SELECT label, sum(to_ms - from_ms)::BIGINT AS annotated_ms FROM spoken GROUP BY label)
LEFT JOIN pairs USING (label) GROUP BY ALL
"""

MODE_AGREEMENT_SQL = f"""
WITH t AS (SELECT * FROM ({TURN_SEGMENTS_SQL}) WHERE label IS NOT NULL), w AS ({WINDOW_SEGMENTS_SQL}),
pairs AS (
    SELECT recording_id, t.label = w.label AS agree,
           greatest(least(t.end_ms, w.end_ms) - greatest(t.start_ms, w.start_ms), 0) AS ms
    FROM t JOIN w USING (recording_id)
), totals AS (
    SELECT recording_id,
           (SELECT coalesce(sum(end_ms - start_ms), 0) FROM t WHERE recording_id = r.recording_id)::BIGINT AS turn_ms,
           (SELECT coalesce(sum(end_ms - start_ms), 0) FROM w WHERE recording_id = r.recording_id)::BIGINT AS window_ms,
           coalesce(sum(ms) FILTER (agree), 0)::BIGINT AS agree_ms,
           coalesce(sum(ms) FILTER (NOT agree), 0)::BIGINT AS disagree_ms
    FROM (SELECT recording_id FROM t UNION SELECT recording_id FROM w) r LEFT JOIN pairs USING (recording_id)
    GROUP BY recording_id
)
SELECT *, agree_ms / nullif(agree_ms + disagree_ms, 0) AS agreement FROM totals
"""
