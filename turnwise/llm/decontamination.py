"""Detect benchmark contamination in documents using q-gram filtering (Rasmussen, Stoye and Myers 2006).

Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to a single space.
A window starts at every character of a benchmark item, so both partial and full copies are detected.

By the q-gram lemma, a window of m characters that occurs with at most k edits retains m + 1 - q (k + 1) of its
q-grams, and they lie on k + 1 adjacent diagonals. Each item's q-grams are indexed with their offsets. Hits are
counted in overlapping diagonal bands, over a sliding window on the item, and only windows that reach this
threshold are aligned. The filter has no false negatives.

Items too short for fuzzy matching are matched exactly, on word boundaries, by an Aho-Corasick automaton.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline_outer, size

from turnwise.llm.tasks import make_arrow_udf, to_list_array, to_struct_array
from turnwise.llm.text import (
    Scanner,
    expand_counts,
    lengths_to_offsets,
    find_runs,
    to_strings,
)
from turnwise.operators.frames import summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

# Target number of characters per broadcast index shard. The documents are scanned once per shard.
SHARD_CHARS = 1_000_000

# Long items are split into overlapping pieces of this many windows so they can be distributed across shards.
PIECE_WINDOWS = 1024

# Batch sizes within a task: q-gram hits to process, and bands to align.
HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 4096

_LEAK_SCHEMA = "item_id BIGINT, window_no INT, start BIGINT, end BIGINT, edits INT, short_item BOOLEAN"

# Start and end code points of scripts written without spaces: Thai to Myanmar, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = np.array(
    [
        0xE00,
        0x10A0,
        0x1780,
        0x1800,
        0x2E80,
        0xA000,
        0xF900,
        0xFB00,
        0xFF66,
        0xFFA0,
        0x20000,
        0x40000,
    ]
)


@dataclass(frozen=True)
class EditBudget:
    """Fuzzy matching settings. A leak is an item window found with at most ``error_rate`` edits per character.

    A window starts at every offset. An item shorter than a window is matched in full, and is allowed fewer edits
    if the lemma would not otherwise guarantee a shared q-gram. Items under ``min_chars`` characters must match
    exactly and on word boundaries, since edits would cause false positives. In scripts written without spaces,
    every position counts as a word boundary.
    """

    window: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.window <= 4096:
            raise ValueError("Sizes must satisfy 0 < q <= min_chars <= window <= 4096")
        if (
            self.error_rate < 0
            or self.q * (int(self.error_rate * self.window) + 1) > self.window
        ):
            raise ValueError("This error rate needs shorter q-grams")

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(self.error_rate * lengths + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Return the best match of each benchmark (item_id, text) window in each document row (doc_id, text).

    The output columns are doc_id, item_id, window_no, start, end, edits and short_item. window_no is the window's
    offset in the normalized item. Positions are code point offsets in the original text, and start may be off by
    the number of edits. Ties in edit distance go to the earliest match.

    Texts are never truncated. Null texts on either side are treated as empty and match nothing, while null ids
    are passed through. Duplicate documents produce duplicate matches, and benchmark items are deduplicated. Other
    columns are ignored. If either input is empty, there are no matches.
    """
    return _scan(docs, benchmark, budget).filter("window_no IS NOT NULL")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Return one row per doc_id, including null, with contaminated, item_ids, n_windows matched and fewest_edits.

    short_item_ids lists the matched items under ``min_chars``. Very short items may be false positives.
    """
    per_item = summarize(
        _scan(docs, benchmark, budget),
        ["doc_id", "item_id"],
        "size(collect_set(window_no)) AS n_windows",
        "min(edits) AS edits",
        "bool_or(short_item) AS short_item",
    )
    return summarize(
        per_item,
        ["doc_id"],
        "sum(n_windows) > 0 AS contaminated",
        "sort_array(collect_list(item_id)) AS item_ids",
        "sum(n_windows) AS n_windows",
        "min(edits) AS fewest_edits",
        "sort_array(collect_list(if(short_item, item_id, NULL))) AS short_item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Return the rows that have no ``find_leaks`` match, preserving all columns.

    The first benchmark shard is applied as a map-side filter. Any remaining shards build a lookup table of
    contaminated text digests, and texts are shuffled only if that table is too large to broadcast.
    """
    first_predicate, *other_predicates = (
        size(_leaks_column(col("text"), index, budget)) > 0
        for index in _build_qgram_indexes(benchmark, budget)
    )
    if other_predicates:
        digest_exprs = "xxhash64(text) AS key", "sha2(text, 256) AS digest"
        contaminated = reduce(
            DataFrame.union,
            (
                docs.filter(has_leak).selectExpr(*digest_exprs)
                for has_leak in other_predicates
            ),
        )
        digest_lookup = Lookup.of(
            summarize(contaminated, ["key"], "collect_set(digest) AS leaky"), "key"
        )
        joined = digest_lookup.attach(
            docs.selectExpr("struct(*) AS row", *digest_exprs), "to_json(row)", "left"
        )
        docs = joined.filter("array_contains(leaky, digest) IS NOT TRUE").select(
            "row.*"
        )
    return docs.filter(~first_predicate)


def _scan(docs: DataFrame, benchmark: DataFrame, budget: EditBudget) -> DataFrame:
    leak_columns = (
        _leaks_column(col("text"), index, budget).alias("leaks")
        for index in _build_qgram_indexes(benchmark, budget)
    )
    matches = reduce(
        DataFrame.union, (docs.select("doc_id", leaks) for leaks in leak_columns)
    )
    return matches.select("doc_id", inline_outer("leaks"))


@dataclass(frozen=True)
class _Plain:
    """Normalized texts. ``origin`` holds each character's input offset, and ``starts`` each text's input offset."""

    codes: np.ndarray
    bounds: np.ndarray
    origin: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(scanner: Scanner, texts: pa.Array) -> "_Plain":
        chars = scanner.characters(to_strings(texts))
        is_alnum = chars.alphanumeric
        keep_mask = is_alnum.copy()
        keep_mask[1:] |= is_alnum[:-1]
        origin = np.flatnonzero(keep_mask)
        codes = np.maximum(chars.folded * is_alnum, ord(" "))[origin]
        return _Plain(
            codes, np.searchsorted(origin, chars.bounds), origin, chars.bounds[:-1]
        )

    @property
    def ends(self) -> np.ndarray:
        """End offset of each text, excluding the trailing space."""
        return np.maximum(self.bounds[1:] - 1, self.bounds[:-1])

    def is_boundary(self, positions: np.ndarray) -> np.ndarray:
        """Check for a word boundary before each position. Position 0 wraps to the last text's trailing space."""
        adjacent = self.codes[np.stack([positions - 1, positions])]
        return (
            (adjacent == ord(" "))
            | (np.searchsorted(_UNSPACED_SCRIPT_RANGES, adjacent, "right") % 2 == 1)
        ).any(axis=0)


def _build_qgram_indexes(
    benchmark: DataFrame, budget: EditBudget
) -> Iterator[Broadcast]:
    """Yield one or more broadcast q-gram indexes, each covering about ``SHARD_CHARS`` benchmark characters."""

    def make_splitter():
        scanner = Scanner()

        def split_items(texts: pa.Array) -> pa.Array:
            normalized = _Plain.of(scanner, texts)
            lengths = normalized.ends - normalized.bounds[:-1]
            last_window = np.maximum(lengths - budget.window, 0)
            item, piece_no = expand_counts(
                np.where(lengths > 0, last_window // PIECE_WINDOWS + 1, 0)
            )
            first_window = piece_no * PIECE_WINDOWS
            piece, offset = expand_counts(
                np.minimum(
                    lengths[item] - first_window, PIECE_WINDOWS + budget.window - 1
                )
            )
            codes = normalized.codes[
                (normalized.bounds[item] + first_window)[piece] + offset
            ].astype(np.int32)
            fields = {
                "first_window": first_window.astype(np.int32),
                "codes": to_list_array(codes, piece, len(item)),
            }
            return to_list_array(to_struct_array(fields), item, len(texts))

        return split_items

    pieces_column = make_arrow_udf(
        make_splitter, "ARRAY<STRUCT<first_window: INT, codes: ARRAY<INT>>>"
    )(col("text"))
    pieces = benchmark.select("item_id", pieces_column.alias("pieces")).selectExpr(
        "bigint(item_id)", "inline(pieces)"
    )
    pieces = materialize(pieces.distinct(), "benchmark")
    n_shards = -(
        -(pieces.selectExpr("sum(size(codes))").first()[0] or 1) // SHARD_CHARS
    )
    for shard in range(n_shards):
        table = pieces.filter(
            f"pmod(xxhash64(item_id, first_window, codes), {n_shards}) = {shard}"
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(_index(table, budget))


def _index(pieces: pa.Table, budget: EditBudget) -> dict:
    """Build a hash index of the pieces' q-grams. Collisions only add hits, so they cause no false negatives."""
    code_lists = pieces["codes"].combine_chunks()
    codes = code_lists.flatten().to_numpy().view(np.uint32)
    lengths = code_lists.value_lengths().to_numpy().astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    is_short = lengths < budget.min_chars
    piece, offset = expand_counts(np.where(is_short, 0, lengths - budget.q + 1))
    bits = min(len(piece).bit_length() + 4, 23)
    slots = _hash_qgrams(codes, budget.q, bits)[starts[piece] + offset]
    order = np.argsort(slots, kind="stable")
    slot_offsets = np.searchsorted(
        slots[order], np.arange((1 << bits) + 1, dtype=np.uint32)
    ).astype(np.int32)
    return {
        "names": to_struct_array(
            {
                name: pieces[name].combine_chunks()
                for name in ("item_id", "first_window")
            }
        ),
        "codes": codes,
        "starts": starts,
        "lengths": lengths,
        "short": is_short,
        "bits": bits,
        "firsts": slot_offsets,
        "used": slot_offsets[1:] > slot_offsets[:-1],
        "piece": piece[order].astype(np.int32),
        "offset": offset[order].astype(np.int16),
    }


def _hash_qgrams(codes: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram starting at each position."""
    n_qgrams = max(len(codes) - q + 1, 0)
    hashes = np.zeros(n_qgrams, np.uint32)
    for step in range(q):
        hashes += codes[step : step + n_qgrams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (32 - bits)


def _leaks_column(text: Column, index: Broadcast, budget: EditBudget) -> Column:
    def make_matcher():
        scanner = Scanner()
        matcher = _Matcher(index.value, budget)
        return lambda texts: matcher.leaks(_Plain.of(scanner, texts))

    return make_arrow_udf(make_matcher, f"ARRAY<STRUCT<{_LEAK_SCHEMA}>>")(text)


def _codes_to_string(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


class _ShortItemMatcher:
    """Exact matcher for short items. Duplicates share an automaton entry that maps to their range in ``_pieces``."""

    def __init__(self, index: dict) -> None:
        pieces = np.flatnonzero(index["short"])
        self._automaton = ahocorasick.Automaton()
        entries = []
        for start, length in zip(index["starts"][pieces], index["lengths"][pieces]):
            item = _codes_to_string(index["codes"][start : start + length])
            entries.append(self._automaton.get(item, len(self._automaton)))
            self._automaton.add_word(item, entries[-1])
        self._automaton.make_automaton()
        self._pieces = pieces[np.argsort(entries)]
        self._firsts, self._counts = find_runs(np.sort(entries))
        self._lengths = index["lengths"][self._pieces[self._firsts]]

    def matches(self, normalized: _Plain) -> np.ndarray:
        """Return (text, piece, window, edits, end) rows for the first whole-word match of each item in each text."""
        if not len(self._pieces):
            return np.empty((0, 5), np.int64)
        last, entry = np.fromiter(
            self._automaton.iter(_codes_to_string(normalized.codes)), (np.int64, 2)
        ).T
        start = last + 1 - self._lengths[entry]
        text = np.searchsorted(normalized.bounds, last, "right") - 1
        word_hits = np.flatnonzero(
            (start >= normalized.bounds[text])
            & normalized.is_boundary(start)
            & normalized.is_boundary(last + 1)
        )
        word_hits = word_hits[
            np.unique(text[word_hits] << 32 | entry[word_hits], return_index=True)[1]
        ]
        hit, duplicate_no = expand_counts(self._counts[entry[word_hits]])
        hit, zeros = word_hits[hit], np.zeros_like(hit)
        piece = self._pieces[self._firsts[entry[hit]] + duplicate_no]
        return np.column_stack([text[hit], piece, zeros, zeros, last[hit] + 1])


class _Matcher:
    """Matcher that filters candidates by q-gram count and verifies them by banded alignment.

    A diagonal is the text position at which a piece would start. A band is two cells of k + 1 diagonals.
    """

    def __init__(self, index: dict, budget: EditBudget) -> None:
        self._index = index
        self._q = budget.q
        self._short_items = _ShortItemMatcher(index)
        self._sizes = np.minimum(index["lengths"], budget.window)
        self._edits = budget.edits(self._sizes)
        self._needed = self._sizes + 1 - budget.q * (self._edits + 1)
        self._cell = int(budget.edits(budget.window)) + 1
        self._reach = budget.window + 2 * self._cell
        self._group = max(budget.window // 2, 1)
        self._longest = int(index["lengths"].max(initial=1))
        # Pad the diagonal numbering by this many positions before each text so that no band spans two texts.
        self._gap = self._longest + 2 * self._cell

    def leaks(self, normalized: _Plain) -> pa.Array:
        match_batches = [self._short_items.matches(normalized)]
        for positions, slots in self._shared_grams(normalized):
            for groups in _iter_batches(
                self._full_windows(*self._full_bands(normalized, positions, slots))
            ):
                match_batches.append(self._matches(normalized, groups))
        text, piece, window, edits, end = _best_matches(np.concatenate(match_batches)).T
        start = np.maximum(end - self._sizes[piece], normalized.bounds[text])
        item_id, first_window = self._index["names"].take(piece).flatten()
        fields = {
            "item_id": item_id,
            "window_no": (first_window.to_numpy() + window).astype(np.int32),
            "start": normalized.origin[start] - normalized.starts[text],
            "end": normalized.origin[end - 1] + 1 - normalized.starts[text],
            "edits": edits.astype(np.int32),
            "short_item": self._index["short"][piece],
        }
        return to_list_array(to_struct_array(fields), text, len(normalized.starts))

    def _shared_grams(
        self, normalized: _Plain
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and hash slots of q-gram hits, in batches that overlap by the length of a match."""
        index = self._index
        slots = _hash_qgrams(normalized.codes, self._q, index["bits"]).astype(np.intp)
        positions = np.flatnonzero(index["used"][slots])
        slots = slots[positions]
        cumulative_hits = np.cumsum(
            index["firsts"][slots + 1] - index["firsts"][slots], dtype=np.int64
        )
        for start, count in zip(*find_runs(cumulative_hits // HITS_AT_ONCE)):
            end = np.searchsorted(positions, positions[start + count - 1] + self._reach)
            yield positions[start:end], slots[start:end]

    def _full_bands(
        self, normalized: _Plain, positions: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (text, piece, lowest diagonal) rows for the bands that reach a piece's q-gram threshold.

        Also returns the band index and offset of each q-gram hit in those bands, in ascending order.
        """
        index = self._index
        shifts = (np.arange(len(normalized.starts)) + 1) * self._gap
        shifted = positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, normalized.bounds))
        )
        n_cells = shifted[-1] // self._cell + 2
        slot_starts = index["firsts"][slots]
        qgram, entry = expand_counts(index["firsts"][slots + 1] - slot_starts)
        entry += slot_starts[qgram]
        offset = index["offset"][entry]
        cell = index["piece"][entry] * n_cells + (shifted[qgram] - offset) // self._cell
        # Deduplicate a piece's q-gram hits per cell, or repetitive text would push every band over the threshold.
        hits = _distinct(cell * self._longest + offset)
        cell = hits // self._longest
        starts, counts = find_runs(cell)
        cell = cell[starts]
        counts[:-1] += counts[1:] * (cell[1:] == cell[:-1] + 1)

        candidates = np.flatnonzero(counts >= self._needed[cell // n_cells])
        piece, cell = np.divmod(cell[candidates], n_cells)
        text = (
            np.searchsorted(
                normalized.bounds[:-1] + shifts - self._gap, cell * self._cell, "right"
            )
            - 1
        )
        band, hit = expand_counts(counts[candidates])
        hits = _distinct(
            band * self._longest + hits[starts[candidates][band] + hit] % self._longest
        )
        return np.column_stack(
            [text, piece, cell * self._cell - shifts[text]]
        ), *np.divmod(hits, self._longest)

    def _full_windows(
        self, bands: np.ndarray, band: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        """Group nearby windows that reach the threshold into (text, piece, diagonal, first, last window) rows."""
        piece = bands[band, 1]
        # A window reaches the threshold if it covers a hit in the band through the hit that completes the count.
        end_hit = np.arange(len(band)) + self._needed[piece] - 1
        first = np.maximum(
            offset.take(end_hit, mode="clip") + self._q - self._sizes[piece], 0
        )
        last = np.minimum(offset, self._index["lengths"][piece] - self._sizes[piece])
        is_candidate = (
            (end_hit < len(band))
            & (band.take(end_hit, mode="clip") == band)
            & (first <= last)
        )
        band = band[is_candidate]
        first = first[is_candidate]
        last = last[is_candidate]

        first[1:] = np.maximum(first[1:], (last[:-1] + 1) * (band[1:] == band[:-1]))
        span, step = expand_counts(last - first + 1)
        band, window = band[span], first[span] + step
        starts, counts = find_runs(band * self._longest + window // self._group)
        return np.column_stack(
            [bands[band[starts]], window[starts], window[starts + counts - 1]]
        )

    def _matches(self, normalized: _Plain, groups: np.ndarray) -> np.ndarray:
        """Return (text, piece, window, edits, end) rows for the matching windows in the candidate groups."""
        text, piece, diagonal, first, last = groups.T
        # A group's common substring gives a lower bound on each window's edits, so one alignment can prune them all.
        edits, _ = self._align(
            normalized, text, piece, diagonal, last, first + self._sizes[piece] - last
        )
        group, step = expand_counts((last - first + 1) * (edits <= self._edits[piece]))
        match_batches = [np.empty((0, 5), np.int64)]
        for windows in _iter_batches(
            np.column_stack([groups[group, :3], first[group] + step])
        ):
            text, piece, diagonal, window = windows.T
            edits, end = self._align(
                normalized, text, piece, diagonal, window, self._sizes[piece]
            )
            match_batches.append(
                np.column_stack([text, piece, window, edits, end])[
                    edits <= self._edits[piece]
                ]
            )
        return _best_matches(np.concatenate(match_batches))

    def _align(
        self, normalized: _Plain, *segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end position of each (text, piece, diagonal, offset, length) segment.

        Each segment is aligned within its band, widened by k.
        """
        text, piece, diagonal, offset, lengths = segments
        last_rows = set(lengths.tolist())
        rows = np.arange(lengths.max())
        width = 4 * self._cell
        band_start = diagonal + offset - self._cell
        positions = band_start + np.arange(width + len(rows))[:, None]
        in_bounds = (positions >= normalized.bounds[text]) & (
            positions < normalized.ends[text]
        )
        text_codes = normalized.codes.take(positions, mode="clip") * in_bounds
        pattern_codes = self._index["codes"].take(
            self._index["starts"][piece] + offset + rows[:, None], mode="clip"
        )
        # These powers of two combine to cover any run of up to k insertions, the longest a match can contain.
        strides = [1 << power for power in range((self._cell - 1).bit_length())]

        costs, final_costs = np.zeros((2, width, len(piece)), np.int16)
        for row in rows.tolist():
            deletion_costs = costs[1:] + 1
            costs += text_codes[row : row + width] != pattern_codes[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for stride in strides:
                np.minimum(costs[stride:], costs[:-stride] + stride, out=costs[stride:])
            if row + 1 in last_rows:
                np.copyto(final_costs, costs, where=lengths == row + 1)
        return final_costs.min(axis=0), np.minimum(
            band_start + final_costs.argmin(axis=0) + lengths, normalized.ends[text]
        )


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BAND_BATCH_SIZE]
        for start in range(0, len(rows), _BAND_BATCH_SIZE)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_runs(values)[0]]


def _best_matches(matches: np.ndarray) -> np.ndarray:
    """Return the match with the fewest edits per (text, piece, window), breaking ties by earliest position."""
    matches = matches[np.lexsort(matches.T[::-1])]
    return matches[np.diff(matches[:, :3], axis=0, prepend=-1).any(axis=1)]
