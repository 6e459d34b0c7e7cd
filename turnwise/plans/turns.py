"""Queries over diarized turns and their chunk scores."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.operators.dynamics import find_crosstalk, label_clusters
from turnwise.operators.segments import chunk_spans, merge_adjacent_spans, valid_turns
from turnwise.operators.sketches import quantiles, speaker_reach
from turnwise.operators.voting import score_vectors, top_speakers, vote_turns
from turnwise.plans.evaluation import MEETING_CLASSES_SQL, read_model
from turnwise.sources.tables import read_table, stream_table
from turnwise.storage.scratch import scratch_folder
from turnwise.streaming.votes import read_current_votes, follow_turn_scores


def chunk_diarized_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each turn into chunks for the classifier to score."""
    chunks = chunk_spans(_load_valid_turns(spark, data_dir))
    return chunks.selectExpr(
        "turn_id", "chunk_no", "recording_id", "speaker", "start_ms", "end_ms"
    )


def merge_adjacent_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contiguous turns from the same diarized speaker into one segment."""
    segments = merge_adjacent_spans(
        _load_valid_turns(spark, data_dir), "turn_id", "speaker"
    )
    return segments.selectExpr(
        "first_id AS first_turn_id",
        "recording_id",
        "start_ms",
        "end_ms",
        "label AS speaker",
        "n_parts AS n_turns",
    )


def find_overlapping_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping turns from different speakers, whose clips need cleaning."""
    return find_crosstalk(_load_valid_turns(spark, data_dir))


def top_chunk_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring speaker for each scored chunk."""
    return top_speakers(read_table(spark, data_dir, "turn_scores"), k=1).drop("rank")


def chunk_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each chunk's logged scores into a vector in the meeting model's class order."""
    return score_vectors(
        read_table(spark, data_dir, "turn_scores"), read_model(spark, data_dir).labels
    )


def vote_turn_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each turn a speaker by mean chunk score; ``label`` is null below the confidence threshold."""
    return _load_turn_votes(spark, data_dir).selectExpr(
        "turn_id", "recording_id", "n_chunks", "best_label", "score", "label"
    )


def name_diarized_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a speaker label for each diarization cluster so its clip directory can be renamed."""
    return label_clusters(_load_turn_votes(spark, data_dir))


def stream_turn_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each turn's speaker from the score stream and return the current votes."""
    output_dir = scratch_folder(spark, "votes")
    scores_stream = stream_table(spark, data_dir, "turn_scores")
    follow_turn_scores(
        scores_stream, lambda: read_table(spark, data_dir, "diarized_turns"), output_dir
    ).awaitTermination()
    return read_current_votes(spark, output_dir).selectExpr(
        "turn_id", "recording_id", "label", "score", "n_scores"
    )


def approx_turn_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of turn length to help tune the chunk limits."""
    lengths = _load_valid_turns(spark, data_dir).selectExpr(
        "end_ms - start_ms AS length_ms"
    )
    return quantiles(lengths, "length_ms", (1, 5, 25, 50, 75, 95, 99), "n_turns")


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of top-1 chunk scores, grouped by speaker."""
    top_scores = top_speakers(read_table(spark, data_dir, "turn_scores"), k=1)
    return quantiles(top_scores, "score", (5, 25, 50, 75, 95), "n_chunks", "label")


def approx_speaker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recordings and turns in which each speaker is confidently detected."""
    return speaker_reach(read_table(spark, data_dir, "turn_scores"))


def _load_valid_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_turns(read_table(spark, data_dir, "diarized_turns"))


def _load_turn_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_turns(
        _load_valid_turns(spark, data_dir), read_table(spark, data_dir, "turn_scores")
    )


VALID_TURNS_SQL = """
SELECT DISTINCT turn_id, recording_id, speaker,
       round_even(start_s * 1000, 0)::BIGINT AS start_ms, round_even(end_s * 1000, 0)::BIGINT AS end_ms
FROM diarized_turns WHERE isfinite(start_s) AND isfinite(end_s) AND start_s >= 0 AND start_s < end_s
"""

TURN_CHUNKS_SQL = f"""
SELECT turn_id, ((cut - t.start_ms) // 2000)::INT AS chunk_no, recording_id, speaker,
       cut AS start_ms, least(cut + 2000, t.end_ms) AS end_ms
FROM (SELECT *, unnest(range(start_ms, end_ms - 499, 2000)) AS cut FROM ({VALID_TURNS_SQL})) t
"""

# Template that merges contiguous turns from the {turns} subquery when they share the same {name} value.
MERGED_RUNS_SQL = """
WITH marked AS (
    SELECT *, coalesce(lag(end_ms) OVER w <> start_ms OR lag({name}) OVER w IS DISTINCT FROM {name}, true) AS opens
    FROM ({turns}) WINDOW w AS (PARTITION BY recording_id ORDER BY start_ms, end_ms, turn_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY recording_id ORDER BY start_ms, end_ms, turn_id) AS run FROM marked
)
SELECT min(turn_id) FILTER (opens) AS first_turn_id, recording_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
       {name}, count(*) AS n_turns
FROM numbered GROUP BY recording_id, run, {name}
"""

MERGED_TURNS_SQL = MERGED_RUNS_SQL.format(turns=VALID_TURNS_SQL, name="speaker")

OVERLAPPING_TURNS_SQL = f"""
WITH turns AS ({VALID_TURNS_SQL})
SELECT a.turn_id, b.turn_id AS other_turn_id, recording_id,
       greatest(a.start_ms, b.start_ms) AS start_ms, least(a.end_ms, b.end_ms) AS end_ms
FROM turns a JOIN turns b USING (recording_id)
WHERE a.turn_id < b.turn_id AND replace(a.speaker, ' ', '_') <> replace(b.speaker, ' ', '_')
  AND greatest(a.start_ms, b.start_ms) < least(a.end_ms, b.end_ms)
"""

FINITE_SCORES_SQL = "SELECT DISTINCT turn_id, chunk_no, label, score FROM turn_scores WHERE isfinite(score)"

TOP_SPEAKERS_SQL = f"""
SELECT turn_id, chunk_no, first(label ORDER BY score DESC, label) AS label, max(score) AS score, count(*) AS n_labels
FROM ({FINITE_SCORES_SQL}) GROUP BY turn_id, chunk_no
"""

SCORE_VECTORS_SQL = f"""
WITH cells AS (
    SELECT *, unnest((SELECT list(label) FROM ({MEETING_CLASSES_SQL}))) AS label
    FROM (SELECT DISTINCT turn_id, chunk_no FROM turn_scores)
)
SELECT turn_id, chunk_no, list(coalesce(score, 0) ORDER BY class_no) AS pred_scores,
       count(*) FILTER (score IS NULL)::INT AS n_filled
FROM cells JOIN ({MEETING_CLASSES_SQL}) USING (label) LEFT JOIN ({FINITE_SCORES_SQL}) USING (turn_id, chunk_no, label)
GROUP BY turn_id, chunk_no
"""

VOTED_TURNS_SQL = f"""
WITH counting AS (SELECT * FROM ({FINITE_SCORES_SQL}) SEMI JOIN ({TURN_CHUNKS_SQL}) USING (turn_id, chunk_no)),
means AS (SELECT turn_id, label, round(avg(score), 9) AS mean FROM counting GROUP BY ALL),
winners AS (
    SELECT turn_id, first(label ORDER BY mean DESC, label) AS best_label, max(mean) AS score
    FROM means GROUP BY turn_id
), sizes AS (SELECT turn_id, count(DISTINCT chunk_no) AS chunks, count(*) AS n_scores FROM counting GROUP BY ALL)
SELECT *, coalesce(chunks, 0) AS n_chunks, if(score >= 0.85, best_label, NULL) AS label
FROM ({VALID_TURNS_SQL}) LEFT JOIN winners USING (turn_id) LEFT JOIN sizes USING (turn_id)
"""

TURN_VOTES_SQL = f"SELECT turn_id, recording_id, n_chunks, best_label, score, label FROM ({VOTED_TURNS_SQL})"

SCORED_TURN_VOTES_SQL = f"""
SELECT turn_id, recording_id, label, score, n_scores FROM ({VOTED_TURNS_SQL}) WHERE score IS NOT NULL
"""

CLUSTER_NAMES_SQL = f"""
WITH turns AS (
    SELECT recording_id, replace(speaker, ' ', '_') AS cluster_name, label, end_ms - start_ms AS ms
    FROM ({VOTED_TURNS_SQL}) WHERE speaker IS NOT NULL
), best AS (
    SELECT recording_id, cluster_name, label, sum(ms)::BIGINT AS label_ms
    FROM turns WHERE label IS NOT NULL GROUP BY recording_id, cluster_name, label
    QUALIFY row_number() OVER (PARTITION BY recording_id, cluster_name ORDER BY label_ms DESC, label) = 1
)
SELECT recording_id, cluster_name, count(*) AS n_turns, sum(ms)::BIGINT AS total_ms, best.label,
       coalesce(best.label_ms, 0) AS label_ms, count(*) FILTER (turns.label <> best.label) AS n_dissenting
FROM turns LEFT JOIN best USING (recording_id, cluster_name) GROUP BY ALL
"""
