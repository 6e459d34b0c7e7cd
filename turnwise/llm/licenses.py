"""Which license each file is under: TF-IDF cosines to templates, then inheritance down the directory tree.

Notices are looked for in whole texts, as they stand at the end as often as at the head. A *sentence* ends at
a line break or a full stop. Those made mostly of the templates' words are compared with the templates, singly and
joined with their like neighbours, which is how a wrapped header comes together. A license file is also
compared as a whole. All of it runs as built-in expressions.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from turnwise.llm.license_templates import STOP_WORDS, TEMPLATES
from turnwise.operators.frames import create_local_dataframe, summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

UNKNOWN_LICENSE = "NOASSERTION"

# The templates go to every executor, and may have this many different words.
MAX_TERMS = 200_000

_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.[0-9]+)?"
_SENTENCE_BREAK_PATTERN = r"\n|\. "
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]*|\.lesser|\.lib)?(\.(txt|md|rst))?\z"
)

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.7
) -> DataFrame:
    """For each row of (doc_id, path, text): doc_id, path, license, origin, license_path and cosine.

    A file's own notice comes first, with the origin "own". Otherwise it takes the license file (LICENSE, COPYING
    and the like) of the nearest directory above it, as "inherited"; of several there, the best match and then the
    last name. Otherwise the origin is "none" and the rest is null. A license file that matches no template has
    the license NOASSERTION, and hides those further up like any other.

    Texts of any length are searched whole. A null or empty one has no notice, and a file without a path inherits
    nothing. Rows that are equal in doc_id and path, nulls included, count as one file. Other columns are
    ignored, and an empty table gives no rows.
    """
    files = files.select("doc_id", "path", "text").withColumns(
        {
            "file": struct("doc_id", "path"),
            "is_license_file": coalesce(
                col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)
            ),
            "directory": regexp_extract("path", r"(?s)^(.*/)?", 0),
        }
    )
    notices = materialize(match_notices(files, templates, threshold), "notices")
    own = materialize(
        files.drop("text").join(notices, "file", "left").drop("file"), "files"
    )
    own = own.withColumn(
        "license", coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE))
    )
    own = own.withColumn(
        "notice", expr("if(license IS NULL, NULL, struct(cosine, path, license))")
    )

    inherited = _nearest_license_files(own).attach(own, "doc_id", "left")
    return inherited.selectExpr("*", "coalesce(notice, above) AS found").selectExpr(
        "doc_id",
        "path",
        "found.license",
        "CASE WHEN notice IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin",
        "found.path AS license_path",
        "found.cosine",
    )


def match_notices(
    files: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    """(file, license, cosine) for the rows of (file, is_license_file, text) that hold a notice.

    A passage stands for the template closest to it, if their cosine reaches the threshold and they share more
    than one word. Of several passages, that with the most matching weight counts: a full license text beats the
    "All rights reserved" above it.
    """
    index, rarest = _build_term_index(templates)
    schema = "term STRING, idf DOUBLE, postings ARRAY<STRUCT<template: INT, license: STRING, share: DOUBLE>>"
    terms = broadcast(create_local_dataframe(files.sparkSession, index, schema))
    words = _split_passages(files, [entry["term"] for entry in index]).selectExpr(
        "file", "passage", "explode(words) AS term"
    )
    weighted = (
        summarize(words, ["file", "passage", "term"], "count(*) AS n")
        .join(terms, "term", "left")
        .selectExpr(
            "file",
            "passage",
            "postings",
            f"(1 + ln(n)) * coalesce(idf, {rarest}D) AS weight",
        )
    )
    normed = weighted.selectExpr(
        "*", "sqrt(sum(weight * weight) OVER (PARTITION BY file, passage)) AS norm"
    )
    products = summarize(
        normed.selectExpr("* EXCEPT (postings)", "inline(postings)"),
        ["file", "passage", "template", "license"],
        "count(*) AS n_terms",
        "round(sum(weight * share), 9) AS matched",
        "round(sum(weight * share / norm), 9) AS cosine",
    )
    close = products.filter(f"cosine >= {threshold}D AND n_terms > 1")
    best = summarize(close, ["file"], "max(struct(matched, cosine, license)) AS best")
    return best.select("file", "best.license", "best.cosine")


def _build_term_index(templates: Templates) -> tuple[list[dict], float]:
    """Each term's inverse frequency among the licenses and share in the unit vectors; and that of unknown terms."""
    counted = [
        (
            name,
            Counter(
                word
                for word in regex.findall(_WORD_PATTERN, text.lower())
                if word not in STOP_WORDS
            ),
        )
        for name, texts in templates.items()
        for text in texts
    ]
    n_licenses = Counter(
        term
        for _, term in {(name, term) for name, counts in counted for term in counts}
    )
    if not 0 < len(n_licenses) <= MAX_TERMS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TERMS} different words"
        )
    rarest = 1 + math.log(1 + len(templates))
    index = {
        term: {"term": term, "idf": rarest - math.log(1 + n), "postings": []}
        for term, n in sorted(n_licenses.items())
    }
    for number, (name, counts) in enumerate(counted):
        vector = {
            term: (1 + math.log(n)) * index[term]["idf"] for term, n in counts.items()
        }
        norm = math.hypot(*vector.values())
        for term, weight in vector.items():
            index[term]["postings"].append(
                {"template": number, "license": name, "share": weight / norm}
            )
    return list(index.values()), rarest


def _split_passages(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(file, passage, words): a row per sentence and passage that it belongs to. Only these rows are shuffled."""
    pieces = files.select(
        "file",
        "is_license_file",
        F.split(lower("text"), _SENTENCE_BREAK_PATTERN).alias("pieces"),
    )
    split = transform(
        "pieces",
        lambda piece: F.filter(
            regexp_extract_all(piece, lit(_WORD_PATTERN), 0),
            lambda word: ~word.isin(*STOP_WORDS),
        ),
    )
    sentences = pieces.select(
        "file",
        "is_license_file",
        posexplode(F.filter(split, lambda words: size(words) > 0)).alias("no", "words"),
    )
    n_known = size(F.filter("words", lambda word: word.isin(vocabulary)))
    kept = sentences.withColumn("familiar", 2 * n_known > size("words")).filter(
        "familiar OR is_license_file"
    )
    runs = (
        kept.repartition("file")
        .distinct()
        .selectExpr(
            "*",
            "no - row_number() OVER (PARTITION BY file, familiar ORDER BY no, words) AS run",
        )
    )
    passages = "if(familiar, 'sentence' || no, NULL), if(familiar, 'run' || run, NULL), if(is_license_file, '', NULL)"
    return runs.selectExpr(
        "file", "words", f"explode(array({passages})) AS passage"
    ).filter("passage IS NOT NULL")


def _nearest_license_files(files: DataFrame) -> Lookup:
    """Per directory, as ``above``, the notice of the nearest license file. Directories are joined, not files."""
    declared = summarize(
        files.filter("is_license_file"),
        ["directory AS ancestor"],
        "max(notice) AS above",
    )
    depths = "sequence(0, size(split(directory, '/')) - 1)"
    ancestors = f"transform({depths}, n -> if(n = 0, '', substring_index(directory, '/', n) || '/'))"
    chains = (
        files.select("directory")
        .distinct()
        .selectExpr("directory", f"explode({ancestors}) AS ancestor")
    )
    reached = Lookup.of(declared, "ancestor").attach(chains, "directory")
    return Lookup.of(
        summarize(reached, ["directory"], "max_by(above, length(ancestor)) AS above"),
        "directory",
    )
