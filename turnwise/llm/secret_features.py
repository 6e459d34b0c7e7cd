"""Token features for the secret tagger: token shape, context words and file type."""

import re
from dataclasses import dataclass

import numpy as np

from turnwise.llm.text import (
    DIGIT,
    LOWER,
    NEWLINE,
    SYMBOL,
    UPPER,
    Characters,
    Scanner,
    Words,
)

# File types by extension: config, source code and documentation.
_FILE_TYPE_PATTERN = re.compile(
    r"(?:(\.env|\.ini|\.cfg|\.conf|\.properties|\.toml|\.ya?ml|\.json)"
    r"|(\.py|\.js|\.ts|\.java|\.go|\.rb|\.php|\.sh)"
    r"|(\.md|\.rst|\.txt|\.html?))$",
    re.IGNORECASE,
)
_N_FILE_TYPES = 4

# The fraction of these characters classifies a text as prose, mixed or code.
_CODE_CHARACTERS = "=_{}<>\\"
_CODE_SHARES = (0.005, 0.03)

# A token shape encodes character flags, a length bin and the binned number of character class transitions.
_HAS_LOWER, _HAS_UPPER, _HAS_DIGIT, _BEYOND_HEX, _BEYOND_ASCII, _IS_CODE = (
    1 << bit for bit in range(6)
)
_LENGTH_BINS = np.digitize(np.arange(41), (2, 4, 6, 9, 13, 18, 24, 32, 40))
_N_SHAPES = _IS_CODE * 10 * 4

_WORD_HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts. Each token is an alphanumeric run, a single symbol or a line break."""

    chars: Characters
    words: Words
    is_word: np.ndarray
    is_break: np.ndarray

    @staticmethod
    def of(scanner: Scanner, texts: list[str]) -> "Tokens":
        chars = scanner.characters(texts)
        words = scanner.words(
            chars,
            chars.alphanumeric,
            alone=(chars.kinds == SYMBOL) | (chars.kinds == NEWLINE),
        )
        first_char_kinds = chars.kinds[words.starts]
        return Tokens(
            chars, words, first_char_kinds >= DIGIT, first_char_kinds == NEWLINE
        )


class FeatureExtractor:
    """Maps tokens to feature indices using a small vocabulary. All out-of-vocabulary words share one id."""

    def __init__(self, vocab: np.ndarray) -> None:
        """Index the token hashes in ``vocab``. On a bucket collision, the earlier entry is kept."""
        self._hashes = np.append(np.uint64(0), vocab)
        buckets, first_indices = np.unique(
            vocab % _WORD_HASH_BUCKETS, return_index=True
        )
        self._numbers = np.zeros(_WORD_HASH_BUCKETS, np.int16)
        self._numbers[buckets] = first_indices + 1

    def __call__(
        self, tokens: Tokens, paths: list[str]
    ) -> tuple[list[np.ndarray], int]:
        """Return per-token feature indices for each feature template, and the size of the feature space."""
        chars, words = tokens.chars, tokens.words
        adjoins_prev = (
            np.append(
                False, (words.starts[1:] == words.ends[:-1]) & ~tokens.is_break[:-1]
            )
            & ~tokens.is_break
        )
        char_flags = _char_flags(chars)
        shape, chunk_shape = _token_shapes(tokens, char_flags, adjoins_prev)
        word_ids = self._numbers[words.hashes.astype(np.uint16)].astype(np.intp)
        word_ids *= self._hashes[word_ids] == words.hashes

        positions = np.arange(len(word_ids))
        line_start = np.maximum.accumulate(
            positions * np.append(True, tokens.is_break[:-1])
        )
        prev_word_idx = np.append(
            -1, np.maximum.accumulate((positions + 1) * tokens.is_word)[:-1] - 1
        )
        second_prev_word_idx = prev_word_idx[np.maximum(prev_word_idx, 0)]

        def take_within_line(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return values.take(indices, mode="clip") * (indices >= line_start)

        style = np.digitize(
            chars.count(char_flags >= _IS_CODE) / np.diff(chars.bounds), _CODE_SHARES
        )
        file_type = np.array(
            [
                match.lastindex if (match := _FILE_TYPE_PATTERN.search(path)) else 0
                for path in paths
            ]
        )
        vocab_size = len(self._hashes)
        templates = [
            (2 * _N_SHAPES, 2 * shape + adjoins_prev),
            (2 * _N_SHAPES, 2 * chunk_shape + tokens.is_word),
            (_N_SHAPES, np.roll(shape, 1) * adjoins_prev),
            (_N_SHAPES, np.roll(shape * adjoins_prev, -1)),
            (2 * vocab_size, 2 * word_ids + adjoins_prev),
            (
                2 * vocab_size,
                2 * take_within_line(word_ids, positions - 1) + adjoins_prev,
            ),
            (vocab_size, take_within_line(word_ids, positions - 2)),
            (2 * vocab_size, np.roll(2 * word_ids + adjoins_prev, -1)),
            (vocab_size, take_within_line(word_ids, prev_word_idx)),
            (vocab_size, take_within_line(word_ids, second_prev_word_idx)),
            (
                (len(_CODE_SHARES) + 1) * _N_FILE_TYPES,
                (style * _N_FILE_TYPES + file_type)[words.text],
            ),
        ]
        features, n_features = [], 0
        for size, values in templates:
            features.append(values + n_features)
            n_features += size
        return features, n_features


def _char_flags(chars: Characters) -> np.ndarray:
    table = np.zeros(129, np.uint8)
    for first, last, flag in [
        ("0", "9", _HAS_DIGIT),
        ("a", "z", _HAS_LOWER),
        ("A", "Z", _HAS_UPPER),
        ("g", "z", _BEYOND_HEX),
        ("G", "Z", _BEYOND_HEX),
    ]:
        table[ord(first) : ord(last) + 1] |= flag
    table[[*map(ord, _CODE_CHARACTERS)]] = _IS_CODE
    table[-1] = _BEYOND_ASCII
    return table.take(chars.codes, mode="clip")


def _token_shapes(
    tokens: Tokens, char_flags: np.ndarray, adjoins_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shape of each token and of its chunk, the enclosing run of tokens not separated by whitespace."""
    kinds = tokens.chars.kinds
    starts = tokens.words.starts
    prev_kind, next_kind = kinds[:-1], kinds[1:]
    # Ignore uppercase-to-lowercase transitions: they are normal in capitalized words and do not indicate randomness.
    transitions = (
        (prev_kind != next_kind)
        & (prev_kind >= DIGIT)
        & (next_kind >= DIGIT)
        & ~((prev_kind == UPPER) & (next_kind == LOWER))
    )
    n_transitions = np.bincount(
        np.searchsorted(starts, np.flatnonzero(transitions), "right") - 1,
        minlength=len(starts),
    )
    flags = np.bitwise_or.reduceat(char_flags, starts) % _IS_CODE
    lengths = (tokens.words.ends - starts) * tokens.is_word

    def encode_shape(
        flags: np.ndarray, lengths: np.ndarray, n_transitions: np.ndarray
    ) -> np.ndarray:
        return (
            _LENGTH_BINS.take(lengths, mode="clip") * 4
            + np.minimum((n_transitions + 1) >> 1, 3)
        ) * _IS_CODE + flags

    chunk_starts = np.flatnonzero(~adjoins_prev)
    chunk_shapes = encode_shape(
        np.bitwise_or.reduceat(flags, chunk_starts),
        *(np.add.reduceat(n, chunk_starts) for n in (lengths, n_transitions)),
    )
    return (
        encode_shape(flags, lengths, n_transitions),
        chunk_shapes[np.cumsum(~adjoins_prev) - 1],
    )
