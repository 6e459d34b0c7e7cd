"""Speech corpora with file names of the form ``{speaker}_{conversation}_...``."""

from pyspark.sql import DataFrame

from turnwise.functions.names import file_name

IS_AUDIO_FILE = "(endswith(path, '.wav') OR endswith(path, '.flac'))"


def corpus_clips(files: DataFrame) -> DataFrame:
    """Parse ``label`` and ``conversation_id`` from audio file names, skipping names without an underscore.

    The audio is not read, so ``duration`` is a placeholder of one second.
    """
    name_expr = file_name("path")
    return files.filter(f"{IS_AUDIO_FILE} AND contains({name_expr}, '_')").selectExpr(
        "*",
        f"split_part({name_expr}, '_', 1) AS label",
        f"split_part({name_expr}, '_', 2) AS conversation_id",
        "1D AS duration",
    )
