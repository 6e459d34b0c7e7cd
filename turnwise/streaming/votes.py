"""Update each turn's predicted speaker as its chunk scores arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.numbers import finite
from turnwise.functions.times import chunk_count
from turnwise.operators.frames import summarize
from turnwise.operators.segments import valid_turns
from turnwise.operators.skew import Lookup
from turnwise.operators.voting import vote_turns
from turnwise.settings import CHUNK_LIMITS, CONFIDENCE_THRESHOLD, ChunkLimits
from turnwise.storage.folders import Location
from turnwise.storage.scratch import materialize
from turnwise.storage.tables import Output
from turnwise.streaming.runner import start_foreach_batch_query, retry_pending

# Split each turn's state into blocks of this many chunks to bound the size of a state entry.
CHUNKS_PER_BLOCK = 64


def follow_turn_scores(
    scores: DataFrame,
    read_turns: Callable[[], DataFrame],
    output: Location,
    limits: ChunkLimits = CHUNK_LIMITS,
    threshold: float = CONFIDENCE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``votes`` table. Each micro-batch calls ``read_turns`` and recomputes votes for its scored turns.

    The state is the set of scores per turn and block. Nearly all turns fit in one block and are resolved
    from state alone. Blocks of longer turns are also written to ``long_turns`` and read back from there.
    Blocks whose turn does not exist yet are stored in ``pending`` and retried on every batch and restart.
    """
    out = Output.at(scores.sparkSession, output)
    long_turns = out.table("long_turns")
    pending = out.table("pending")
    key = ["turn_id", "block"]
    is_long = expr(f"{chunk_count('end_ms - start_ms', limits)} > {CHUNKS_PER_BLOCK}")

    def upsert_votes(
        blocks: DataFrame, affected_turns: DataFrame, has_long_turns: bool
    ) -> None:
        if has_long_turns:
            long_turn_lookup = Lookup.of(
                affected_turns.filter(is_long).select("turn_id"), "turn_id"
            )
            long_turns.upsert(long_turn_lookup.attach(blocks, "block"), key)
            blocks = blocks.unionByName(
                long_turn_lookup.attach(long_turns.read(), "block")
            )
        votes = vote_turns(
            affected_turns,
            blocks.selectExpr("turn_id", "inline(scores)"),
            limits,
            threshold,
        )
        out.table("votes").upsert(votes.filter("n_scores > 0"), ["turn_id"])

    def process_batch(blocks: DataFrame) -> None:
        if pending.exists():
            blocks = blocks.unionByName(pending.read().join(blocks, key, "left_anti"))
        # Observe turn counts during the write to skip the lookups for long or missing turns when there are none.
        expected_obs = Observation()
        matched_obs = Observation()
        n_turns = count("*").alias("n_turns")
        scored_lookup = Lookup.of(
            blocks.select("turn_id").distinct().observe(expected_obs, n_turns),
            "turn_id",
        )
        validated_df = valid_turns(
            scored_lookup.attach(read_turns(), "turn_id"), keep_ids=True
        ).drop("speaker")
        turns = materialize(
            validated_df.observe(
                matched_obs, n_turns, count_if(is_long).alias("n_long")
            ),
            "turns",
        )
        upsert_votes(
            blocks, turns.filter("start_ms IS NOT NULL"), matched_obs.get["n_long"] > 0
        )
        if matched_obs.get["n_turns"] == expected_obs.get["n_turns"]:
            pending.replace(blocks.limit(0))
        else:
            pending.replace(
                _filter_pending_blocks(
                    blocks, scored_lookup.table.join(turns, "turn_id", "left_anti")
                )
            )

    block_scores = summarize(
        scores.filter(f"chunk_no >= 0 AND {finite('score')}"),
        ["turn_id", f"chunk_no DIV {CHUNKS_PER_BLOCK} AS block"],
        "collect_set(struct(chunk_no, label, score)) AS scores",
    )
    retry_pending(block_scores, process_batch, out)
    return start_foreach_batch_query(
        block_scores, process_batch, out, every, cached=True
    )


def read_current_votes(spark: SparkSession, output: Location) -> DataFrame:
    """Return the votes written by ``follow_turn_scores``."""
    return Output.at(spark, output).table("votes").read()


def _filter_pending_blocks(blocks: DataFrame, missing_ids: DataFrame) -> DataFrame:
    """Return the blocks whose ``turn_id`` is null or appears in ``missing_ids``."""
    missing_lookup = Lookup.of(missing_ids.withColumn("waits", lit(True)), "turn_id")
    return (
        missing_lookup.attach(blocks, "block", "left")
        .filter("waits OR turn_id IS NULL")
        .drop("waits")
    )
