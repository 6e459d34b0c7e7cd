"""Finding and redacting credentials. Fixed patterns find the common forms, and a trained tagger adds the rest."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from turnwise.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from turnwise.llm.secret_examples import Example, make_synthetic_example
from turnwise.llm.secret_features import FeatureExtractor, Tokens
from turnwise.llm.tasks import make_arrow_udf
from turnwise.llm.text import Scanner, lengths_to_offsets, to_strings

# Per kind: its pattern, the group that is the secret, and the fewest characters that this group must have.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
TAGGED = "tagged"

# Every match holds one of these. Arrow looks for them far faster than the patterns can be run.
_PREFILTER_PATTERN = "(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}"

# A long text is tagged in sections, each seen with some context on both sides.
SECTION_CHARS, _CONTEXT_CHARS = 1 << 18, 1 << 14

_LEXICON_SIZE = 400
_EXCERPT_CHARS = 200
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretTagger:
    """Column functions of a text and, if known, its file's path.

    Texts of any length are scanned whole. Null is empty, and an empty text has no secrets. Each row is judged by
    itself, so repeated rows get the same spans.
    """

    features: FeatureExtractor
    chain: LinearChainCRF

    def spans(
        self, text: Column, path: Column | None = None, whole_matches: bool = False
    ) -> Column:
        """An array of (kind, start, end) in code points, by start and then in the order of ``PATTERNS``.

        All matches of the patterns are in it. The tagger's spans have the kind "tagged", and are left out
        where matches cover them already. The span of an assignment is its value; with ``whole_matches`` it
        starts at the keyword.
        """
        returns = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
        return self._scan(
            text,
            path,
            lambda _, spans: pa.array(spans, _SPANS_TYPE),
            returns,
            whole_matches,
        )

    def redacted(
        self, text: Column, path: Column | None = None, mask: str = "[SECRET]"
    ) -> Column:
        """The text with the mask for each stretch of overlapping spans, or null if it has no secret."""

        def redact(texts: list[str], spans: list[list[Span]]) -> pa.Array:
            return pa.array(
                [
                    _mask_spans(*found, mask) if found[1] else None
                    for found in zip(texts, spans)
                ],
                pa.string(),
            )

        return self._scan(text, path, redact, "STRING")

    def find(
        self,
        scanner: Scanner,
        texts: list[str],
        paths: list[str],
        whole_matches: bool = False,
    ) -> list[list[Span]]:
        """The spans of some texts, inside a task."""
        hinted = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _PREFILTER_PATTERN
        ).to_pylist()
        found = [
            find_pattern_spans(text, whole_matches) if hint else []
            for text, hint in zip(texts, hinted)
        ]
        bounds = lengths_to_offsets([len(text) for text in texts])
        matched = _coverage_mask(
            [[span[1:] for span in spans] for spans in found], bounds
        )
        for first in range(0, max(map(len, texts)), SECTION_CHARS):
            rows, offset = np.flatnonzero(np.diff(bounds) > first), max(
                first - _CONTEXT_CHARS, 0
            )
            sections = [
                texts[row][offset : first + SECTION_CHARS + _CONTEXT_CHARS]
                for row in rows
            ]
            for section, start, end in self._tag(
                scanner, sections, [paths[row] for row in rows]
            ):
                row, start, end = rows[section], start + offset, end + offset
                if (
                    first <= start < first + SECTION_CHARS
                    and not matched[bounds[row] :][start:end].all()
                ):
                    found[row].append((TAGGED, start, end))
        return [sorted(spans, key=lambda span: span[1]) for spans in found]

    def _tag(
        self, scanner: Scanner, texts: list[str], paths: list[str]
    ) -> list[list[int]]:
        """The text, start and end of each stretch that the chain tags as a secret."""
        tokens = Tokens.of(scanner, texts)
        words = tokens.words
        tags = self.chain.decode(self.features(tokens, paths)[0], tokens.is_break)
        firsts = np.flatnonzero(tags == BEGIN)
        lasts = np.flatnonzero((tags[:-1] != OUTSIDE) & (tags[1:] != INSIDE))
        origins = tokens.chars.bounds[words.text[firsts]]
        return np.transpose(
            [
                words.text[firsts],
                words.starts[firsts] - origins,
                words.ends[lasts] - origins,
            ]
        ).tolist()

    def _scan(
        self,
        text: Column,
        path: Column | None,
        convert: Callable[..., pa.Array],
        returns: str,
        whole: bool = False,
    ) -> Column:
        def prepare():
            scanner = Scanner()

            def scan(column: pa.Array, paths: pa.Array) -> pa.Array:
                texts = to_strings(column)
                return convert(
                    texts, self.find(scanner, texts, to_strings(paths), whole)
                )

            return scan

        return make_arrow_udf(prepare, returns)(text, lit("") if path is None else path)


def train_tagger(
    docs: DataFrame, n_examples: int = 2000, seed: int = 0
) -> SecretTagger:
    """Train on ``n_examples`` made-up files, whose words come from a sample of at most as many documents.

    The tagger thereby learns what ordinary text looks like in this corpus. An empty corpus will do too.
    """
    texts = docs.filter("text <> ''").select(
        "text", xxhash64(lit(seed), "text").alias("ticket")
    )
    start = expr(f"int(pmod(ticket, greatest(length(text) - {_EXCERPT_CHARS}, 1))) + 1")
    # Only a few times the wanted number of rows pass the filter and have to be ordered.
    lucky = texts.filter(
        pmod(shiftright("ticket", 20), lit(max(docs.count() // (4 * n_examples), 1)))
        == 0
    )
    sample = (
        lucky.select("ticket", substring("text", start, _EXCERPT_CHARS))
        .distinct()
        .orderBy("ticket")
    )
    excerpts = [
        excerpt
        for _, excerpt in sample.take(n_examples)
        if not find_pattern_spans(excerpt)
    ] or [""]
    return fit_tagger(
        [
            make_synthetic_example(excerpts[i % len(excerpts)], seed * n_examples + i)
            for i in range(n_examples)
        ]
    )


def fit_tagger(
    examples: Sequence[Example], ridge: float = 0.3, n_calls: int = 60
) -> SecretTagger:
    """Train on examples in memory, which may include texts that were labeled by hand."""
    tokens = Tokens.of(Scanner(), [example.text for example in examples])
    words, bounds = tokens.words, tokens.chars.bounds
    secret = (
        _coverage_mask([example.spans for example in examples], bounds)[words.starts]
        & ~tokens.is_break
    )
    tags = np.where(
        secret, np.where(np.append(False, secret[:-1]), INSIDE, BEGIN), OUTSIDE
    )

    hashes, counts = np.unique(words.hashes, return_counts=True)
    features = FeatureExtractor(
        hashes[np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]]
    )
    numbers, n_features = features(tokens, [example.path for example in examples])
    return SecretTagger(
        features, fit_crf(numbers, tokens.is_break, tags, n_features, ridge, n_calls)
    )


def redact_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """All rows, with secrets masked in ``text`` and ``n_chars`` to match.

    Rows without secrets stay as they are, nulls included, and so do other columns, whatever their names. An empty
    table stays empty.
    """
    marked = docs.select(
        struct("*").alias("row"), tagger.redacted(col("text")).alias("redacted")
    )
    changed = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        changed = changed.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return marked.select(
        when(isnull("redacted"), col("row")).otherwise(changed).alias("row")
    ).select("row.*")


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """The leftmost matches of each pattern that do not overlap one another, less those whose secret is too short.

    A span is that of the secret alone, or with ``whole_matches`` that of all the pattern matched.
    """
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, shortest) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= shortest
    ]


def _coverage_mask(
    spans: list[list[tuple[int, int]]], bounds: np.ndarray
) -> np.ndarray:
    """Marks the characters, of texts laid end to end, that lie in their spans."""
    covered = np.zeros(bounds[-1], bool)
    for first, own in zip(bounds, spans):
        for start, end in own:
            covered[first + start : first + end] = True
    return covered


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start > done or not parts:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
