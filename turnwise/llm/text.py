"""Vectorized tokenization and hashing. A batch of texts is stored as one code point array to avoid per-word loops."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Character classes. Letters from caseless scripts are classified as LOWER.
SPACE, NEWLINE, SYMBOL, DIGIT, LOWER, UPPER = range(6)

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_HASH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Characters:
    """Concatenated texts, each terminated by a newline. Text i spans ``bounds[i]`` to ``bounds[i + 1]``."""

    codes: np.ndarray
    folded: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def visible(self) -> np.ndarray:
        return self.kinds >= SYMBOL

    @property
    def alphanumeric(self) -> np.ndarray:
        return self.kinds >= DIGIT

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.bounds))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)


@dataclass(frozen=True)
class Words:
    """Ordered word spans, each with its text index and a case-insensitive 64-bit hash."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


class Scanner:
    """Tokenizer that caches character tables and hash powers. These grow on demand, so reuse one scanner per task."""

    def __init__(self) -> None:
        self._folded, self._kinds = _character_tables(256)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def characters(self, texts: list[str]) -> Characters:
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        if (max_code := int(codes.max(initial=0))) >= len(self._kinds):
            self._folded, self._kinds = _character_tables(
                min(1 << max_code.bit_length(), sys.maxunicode + 1)
            )
        indices = codes.astype(np.intp)
        bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        return Characters(codes, self._folded[indices], self._kinds[indices], bounds)

    def words(
        self, chars: Characters, word_mask: np.ndarray, alone: np.ndarray | None = None
    ) -> Words:
        """Tokenize into maximal runs of ``word_mask``, plus a single-character token wherever ``alone`` is true."""
        is_first = word_mask.copy()
        is_last = word_mask.copy()
        is_first[1:] &= ~word_mask[:-1]
        is_last[:-1] &= ~word_mask[1:]
        if alone is not None:
            is_first = is_first | alone
            is_last = is_last | alone
            word_mask = word_mask | alone
        starts = np.flatnonzero(is_first)
        ends = np.flatnonzero(is_last) + 1

        hashes = np.empty(len(starts), np.uint64)
        for word_idx, n in zip(*find_runs(starts // _HASH_BATCH_SIZE)):
            span = slice(starts[word_idx], ends[word_idx + n - 1])
            values = (chars.folded[span] + 1) * word_mask[span]
            hashes[word_idx : word_idx + n] = self._hashes(
                values, starts[word_idx : word_idx + n] - span.start
            )
        return Words(starts, ends, chars.text_of(starts), hashes)

    def _hashes(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash for each segment of ``values`` delimited by ``starts``."""
        if len(self._powers) < len(values):
            self._powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(len(values), _INVERSE_HASH_BASE, np.uint64)
            )
        return mix64(
            np.add.reduceat(values * self._powers[: len(values)], starts)
            * self._inverse_powers[starts]
        )


def to_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert an Arrow text column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine existing hashes with new values element-wise. The result is order-sensitive."""
    return mix64(hashes * np.uint64(_HASH_BASE) + np.asarray(values).astype(np.uint64))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two parallel arrays enumerating the pairs (i, 0) to (i, counts[i] - 1) for every i."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if the key is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.intp)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, len(sorted_keys))


def _character_tables(n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and character class lookup tables for the first ``n_codes`` code points."""
    folded = np.arange(n_codes, dtype=np.uint32)
    chars = folded.copy().view("U1")
    is_upper = np.strings.isupper(chars) & np.strings.isalpha(chars)
    folded[is_upper] = [ord(letter.lower()[0]) for letter in chars[is_upper].tolist()]
    kinds = np.full(n_codes, SYMBOL, np.uint8)
    kinds[np.strings.isspace(chars)] = SPACE
    kinds[np.strings.isalnum(chars)] = LOWER
    kinds[is_upper] = UPPER
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[ord("\n")] = NEWLINE
    return folded, kinds
