"""Track the latest monologues of annotation files that are saved repeatedly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnwise.sources.annotations import latest_documents, usable_monologues
from turnwise.storage.folders import Location
from turnwise.storage.tables import Output
from turnwise.streaming.runner import start_upsert_query


def follow_saves(
    saves: DataFrame, output: Location, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``documents`` table: one row per file, with the monologues from its latest save."""
    return start_upsert_query(
        latest_documents(saves), "documents", ["annotation_file"], output, every
    )


def current_monologues(spark: SparkSession, output: Location) -> DataFrame:
    """Return the usable monologues written by ``follow_saves``, one per row."""
    return usable_monologues(_read_documents(spark, output))


def malformed_documents(spark: SparkSession, output: Location) -> DataFrame:
    """Return the files whose latest save is invalid JSON or has no list of monologues."""
    malformed_df = _read_documents(spark, output).filter("monologues IS NULL")
    return malformed_df.selectExpr(
        "annotation_file", "saved_at", "IF(valid_json, 'no_list', 'bad_json') AS status"
    )


def _read_documents(spark: SparkSession, output: Location) -> DataFrame:
    return Output.at(spark, output).table("documents").read()
