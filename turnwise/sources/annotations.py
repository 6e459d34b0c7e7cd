"""Parsing of annotation documents: JSON lists of monologues, with a new version for each save."""

from pyspark.sql import DataFrame

from turnwise.functions.names import stem
from turnwise.functions.times import rounded_ms, is_valid_span
from turnwise.operators.frames import summarize

# Monologue schemas, pruned to the fields each job needs. All other fields are skipped during parsing.
SPEECH_SCHEMA = "STRUCT<speaker: STRUCT<id: STRING>, start: DOUBLE, end: DOUBLE>"
TRANSCRIPT_SCHEMA = "STRUCT<terms: ARRAY<STRING>>"

# Terms are parsed individually so that one malformed value does not null out the whole array.
_TERM_SCHEMA = "STRUCT<start: DOUBLE, end: DOUBLE, text: STRING, type: STRING>"


def latest_documents(
    versions: DataFrame, monologue_schema: str = SPEECH_SCHEMA
) -> DataFrame:
    """Return each file's latest version: annotation_file, saved_at, audio_file, valid_json, monologues.

    ``monologues`` is null for a malformed document, with no fallback to earlier versions.
    Also supports streaming DataFrames.
    """
    latest = summarize(
        _parse(versions, monologue_schema),
        ["annotation_file"],
        "max_by(struct(saved_at, audio_file, valid_json, monologues), saved_at) AS save",
    )
    return latest.selectExpr("annotation_file", "save.*")


def earliest_saves(versions: DataFrame) -> DataFrame:
    """Return each file's earliest version, unparsed."""
    earliest_expr = "min_by(struct(audio_file, saved_at, body), saved_at) AS save"
    return summarize(versions, ["annotation_file"], earliest_expr).selectExpr(
        "annotation_file", "save.*"
    )


def is_usable(
    label: str = "label", start_s: str = "start_s", end_s: str = "end_s"
) -> str:
    """Return a SQL predicate that checks a monologue has a speaker and a valid time span."""
    return f"({label} IS NOT NULL AND {is_valid_span(start_s, end_s)})"


def explode_monologues(documents: DataFrame) -> DataFrame:
    """Return one row per monologue, including unusable ones, preserving the other document columns."""
    return documents.selectExpr(
        "*", "posexplode(monologues) AS (monologue_no, monologue)"
    ).selectExpr(
        "* EXCEPT (monologues, monologue)",
        f"{stem('annotation_file')} AS conversation_id",
        "lower(monologue.speaker.id) AS label",
        "monologue.start AS start_s",
        "monologue.end AS end_s",
    )


def usable_monologues(documents: DataFrame) -> DataFrame:
    """Return usable monologues with ``start_ms`` and ``end_ms``. Dropped rows leave gaps in ``monologue_no``."""
    usable = explode_monologues(documents).filter(is_usable())
    return usable.selectExpr(
        "* EXCEPT (start_s, end_s)",
        f"{rounded_ms('start_s')} AS start_ms",
        f"{rounded_ms('end_s')} AS end_ms",
    )


def explode_timed_words(documents: DataFrame) -> DataFrame:
    """Explode documents parsed with ``TRANSCRIPT_SCHEMA`` into timed words, each with its midpoint as ``mid_ms``."""
    monologues = documents.selectExpr(
        "* EXCEPT (monologues)", "posexplode(monologues) AS (monologue_no, monologue)"
    )
    terms_expr = (
        f"transform(monologue.terms, term -> from_json(term, '{_TERM_SCHEMA}'))"
    )
    terms = monologues.selectExpr(
        "* EXCEPT (monologue)", f"posexplode({terms_expr}) AS (term_no, term)"
    )
    words = terms.filter(
        f"term.type = 'WORD' AND {is_valid_span('term.start', 'term.end', allow_empty=True)}"
    )
    return words.selectExpr(
        "* EXCEPT (term)",
        "term.text AS word",
        f"({rounded_ms('term.start')} + {rounded_ms('term.end')}) DIV 2 AS mid_ms",
    )


def _parse(versions: DataFrame, monologue_schema: str) -> DataFrame:
    # from_json tolerates syntax errors in requested fields and ignores trailing text. To validate a document,
    # wrap it and request only a sentinel field placed after it. Check it both as an object value and as an array
    # element: trailing text could parse as extra fields or as extra elements, but not as both.
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    well_formed = " AND ".join(
        f"""from_json(concat('{{"body": {opening}', body, '{closing}, "end": true}}'), 'end BOOLEAN', {strict_options}).end"""
        for opening, closing in [("", ""), ("[", "]")]
    )
    validated = versions.selectExpr(
        "*", rf"({well_formed} AND body RLIKE r'^\s*[{{]') IS TRUE AS valid_json"
    )

    # A single non-object element nulls out the whole array, so fall back to parsing each element separately.
    whole_array_expr = (
        f"from_json(body, 'monologues ARRAY<{monologue_schema}>').monologues"
    )
    per_element_expr = f"transform(from_json(body, 'monologues ARRAY<STRING>').monologues, m -> from_json(m, '{monologue_schema}'))"
    monologues_expr = (
        f"IF(valid_json, coalesce({whole_array_expr}, {per_element_expr}), NULL)"
    )
    return validated.selectExpr("* EXCEPT (body)", f"{monologues_expr} AS monologues")
