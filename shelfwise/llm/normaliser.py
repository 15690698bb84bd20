"""SentencePiece text normalisation with byte-level alignment to the source text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁".encode()
REPLACEMENT = "�".encode()

# Maps the start offset of each rule match to (match length in bytes, replacement).
Rewrites = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's precompiled rules, stored as the trie size, a double-array trie and null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each trie unit.
        self._labels = units & (1 << 31 | 0xFF)
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._offsets = (units >> 10) << ((units & 1 << 9) >> 6)
        self._values = units & (1 << 31) - 1
        self._replacements = charsmap[4 + trie_size :]

    def longest_matches(self, text: bytes) -> Rewrites:
        """Find the longest matching rule at every offset with one vectorised trie traversal."""
        byte_values = np.append(np.frombuffer(text, np.uint8), -1)
        starts = np.arange(len(text))
        nodes = np.full(len(text), self._offsets[0])
        matches, depth = {}, 0
        while len(starts):
            next_bytes = byte_values[starts + depth]
            children = nodes ^ (next_bytes & 0xFF)
            has_transition = self._labels[children] == next_bytes
            starts = starts[has_transition]
            children = children[has_transition]
            depth = depth + 1
            nodes = children ^ self._offsets[children]
            is_terminal = self._ends_rule[children]
            for start, value in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
        return matches


@dataclass(frozen=True)
class Normaliser:
    """Normalises text using a model's character map and whitespace settings. `protected` symbols bypass the map."""

    character_map: CharacterMap | None
    protected: Sequence[bytes]
    squeeze_spaces: bool
    escape_spaces: bool
    space_before: bool
    space_after: bool

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its alignment: an offset into `source` for each byte, plus an end offset.

        All bytes produced by one rule or character map to the source offset where that match or character starts.
        """
        rewrites = self._rewrites(source)
        content_start = 0
        text, alignment = _apply_rewrites(source, rewrites)
        if self.squeeze_spaces:
            text, alignment = _collapse_spaces(text, alignment)
            content_start = _skip_leading_spaces(source, rewrites)
        if content_start == len(source):
            return b"", alignment[-1:]
        if self.space_before:
            text = b" " + text
            alignment = np.insert(alignment, 0, content_start)
        space = SPACE_MARK if self.escape_spaces else b" "
        widths = np.where(np.frombuffer(text + b"\0", np.uint8) == SPACE, len(space), 1)
        text = text.replace(b" ", space)
        alignment = np.repeat(alignment, widths)
        if self.squeeze_spaces:
            text = text.decode().rstrip(space.decode()).encode()
            alignment = alignment[: len(text) + 1]
        if self.space_after:
            text = text + space
            alignment = np.append(alignment, [alignment[-1]] * len(space))
        return text, alignment

    def _rewrites(self, source: bytes) -> Rewrites:
        rewrites = dict.fromkeys(_find_invalid_utf8(source), (1, REPLACEMENT))
        if self.character_map:
            rewrites |= self.character_map.longest_matches(source)
            for symbol in sorted(self.protected, key=len):
                match_starts = (
                    match.start()
                    for match in re.finditer(b"(?=%b)" % re.escape(symbol), source)
                )
                rewrites |= dict.fromkeys(match_starts, (len(symbol), symbol))
        return rewrites


def _find_invalid_utf8(source: bytes) -> list[int]:
    """Return the offsets of bytes that are not part of a valid UTF-8 character."""
    text = source.decode(errors="surrogateescape")
    sanitised = text.encode(errors="replace")
    if sanitised == source:
        return []
    return np.flatnonzero(
        np.frombuffer(sanitised, np.uint8) != np.frombuffer(source, np.uint8)
    ).tolist()


def _apply_rewrites(source: bytes, rewrites: Rewrites) -> tuple[bytes, np.ndarray]:
    """Apply rewrites from left to right, skipping any that overlap one already applied."""
    is_lead_byte = np.frombuffer(source + b"\0", np.uint8) & 0xC0 != 0x80
    character_starts = np.maximum.accumulate(
        np.arange(len(source) + 1, dtype=np.int32) * is_lead_byte
    )
    chunks, alignments, cursor = [], [], 0
    for start, (length, replacement) in sorted(rewrites.items()):
        if start >= cursor:
            chunks += [source[cursor:start], replacement]
            alignments += [
                character_starts[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = start + length
    return b"".join([*chunks, source[cursor:]]), np.concatenate(
        [*alignments, character_starts[cursor:]]
    )


def _collapse_spaces(text: bytes, alignment: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse consecutive spaces into one."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (byte_values[1:] != SPACE) | (byte_values[:-1] != SPACE)
    return byte_values[1:][keep_mask].tobytes(), alignment[np.append(keep_mask, True)]


def _skip_leading_spaces(source: bytes, rewrites: Rewrites) -> int:
    """Return the offset of the first byte or rule match that does not normalise to a space."""
    offset = 0
    while (rewrite := rewrites.get(offset, (1, source[offset : offset + 1])))[
        1
    ] == b" ":
        offset += rewrite[0]
    return offset
