"""Speaker label encoding and coverage statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame

from turnwise.functions.numbers import finite
from turnwise.operators.frames import summarize
from turnwise.operators.ranking import positions_by_range
from turnwise.operators.skew import Lookup
from turnwise.settings import SPLITS


def label_dictionary(df: DataFrame) -> Lookup:
    """Build a lookup from each distinct label to a zero-based ``label_id``, assigned in code-point order."""
    labels = Lookup.of(
        df.select("label").filter("label IS NOT NULL").distinct(), "label"
    )
    if labels.is_small:
        indexed = labels.table.selectExpr(
            "posexplode(sort_array(collect_list(label))) AS (position, label)"
        )
    else:
        indexed = positions_by_range(labels.table, [], "label")
    return replace(
        labels, table=indexed.selectExpr("label", "CAST(position AS INT) AS label_id")
    )


def filter_recurring_speakers(
    clips: DataFrame, key: str, min_conversations: int
) -> DataFrame:
    """Keep clips whose speaker appears in at least ``min_conversations`` conversations, adding ``n_conversations``."""
    conversation_counts = summarize(
        clips, ["label"], "count(DISTINCT conversation_id) AS n_conversations"
    )
    return Lookup.of(
        conversation_counts.filter(f"n_conversations >= {min_conversations}"), "label"
    ).attach(clips, key)


def summarize_label_coverage(chunks: DataFrame) -> DataFrame:
    """Total the chunks, conversations and seconds per speaker, and flag whether each split could get a conversation."""
    conversation_totals = summarize(
        chunks.filter("label IS NOT NULL"),
        ["label", "conversation_id"],
        "count(*) AS n_chunks",
        f"sum(IF({finite('duration')}, duration, 0D)) AS seconds",
    )
    return summarize(
        conversation_totals,
        ["label"],
        "sum(n_chunks) AS n_chunks",
        "count(conversation_id) AS n_conversations",
        "sum(seconds) AS seconds",
        f"count(conversation_id) >= {len(SPLITS)} AS can_hold_out",
    )
