"""Vectorised tokenisation and word hashing for the text classifiers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfwise.llm.arrays import split_batches, lengths_to_offsets

DECODE_CHUNK_BYTES = 2**18
# Odd hash multipliers: 2^64 divided by the golden ratio, and by the square root of two.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xB504F333F9DE6485)

# Character classes. The first three are word characters.
LOWER, UPPER, DIGIT, SPACE, LINE_BREAK, PUNCTUATION, SYMBOL = KINDS = range(7)
PUNCTUATION_CHARS = ".,;:?'\"()-–—‘’“”«»¿…。，、"


def decode_in_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode binary UTF-8 texts to strings in chunks of bounded size."""
    for chunk in split_batches(
        [pa.record_batch({"utf8": texts})], "utf8", DECODE_CHUNK_BYTES
    ):
        yield [text.decode(errors="replace") for text in chunk["utf8"].to_pylist()]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return _mix_hashes(first * HASH_BASE + second)


class TokenisedTexts:
    """A batch of texts tokenised into words (runs of letters and digits). `text_of` maps each word to its text's index.

    `kinds` holds the class of every character, with a space appended to each text. `offsets` marks where each text starts.
    """

    def __init__(self, texts: Sequence[str]):
        codes = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.int32
        ).astype(np.intp)
        # Look up Unicode properties only once per distinct code point.
        distinct_codes = np.flatnonzero(np.bincount(codes))
        class_lookup = np.zeros(codes.max(initial=0) + 1, np.uint8)
        lower_lookup = np.zeros(codes.max(initial=0) + 1, np.uint64)
        class_lookup[distinct_codes] = [
            _classify_character(chr(code)) for code in distinct_codes
        ]
        lower_lookup[distinct_codes] = [
            ord(chr(code).lower()[0]) for code in distinct_codes
        ]

        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.kinds = class_lookup[codes]
        boundaries = np.flatnonzero(np.diff(self.kinds <= DIGIT, prepend=False))
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self._starts, self.offsets))
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        # Polynomial rolling hash: prefix sums give the hash of any substring once its positional factor is divided out.
        powers = np.cumprod(np.broadcast_to(HASH_BASE, len(codes)))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(lower_lookup[codes] * powers)]
        )
        self._scales = powers[::-1][self._starts] * np.uint64(
            pow(int(HASH_BASE), -len(codes), 2**64)
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return the hash of each lowercased word, or of its first `prefix_length` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return _mix_hashes(
            (self._sums[self._starts + lengths] - self._sums[self._starts])
            * self._scales
        )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return LINE_BREAK if character == "\n" else SPACE
    return PUNCTUATION if character in PUNCTUATION_CHARS else SYMBOL


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * HASH_MIX_MULTIPLIER
