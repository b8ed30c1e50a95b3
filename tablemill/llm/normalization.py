"""SentencePiece text normalization that tracks the source offset of every output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tablemill.llm.arrays import sizes_to_offsets, ranges

SPACE_MARK = "▁".encode()


class CharacterMap:
    """A precompiled character map: a double-array trie over UTF-8 strings whose leaves point to replacements.

    User-defined ``symbols`` take precedence over the map and pass through unchanged.
    """

    def __init__(self, precompiled_map: bytes, symbols: Sequence[bytes] = ()):
        trie_end = 4 + int.from_bytes(precompiled_map[:4], "little")
        self._units = np.frombuffer(precompiled_map[4:trie_end], "<u4").astype(np.int64)
        replacements = [
            precompiled_map[trie_end:],
            *(symbol + b"\0" for symbol in symbols),
        ]
        self._replacements = np.frombuffer(b"".join(replacements), np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._symbol_targets = dict(
            zip(
                symbols,
                sizes_to_offsets([len(part) for part in replacements])[1:].tolist(),
            )
        )
        longest_first = sorted(symbols, key=len, reverse=True)
        self._symbol_starts = re.compile(
            b"(?=(%s))" % b"|".join(map(re.escape, longest_first))
        )

    def rewrite(
        self, data: np.ndarray, source_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace leftmost-longest matches. Replacement bytes inherit the source offset of the start of the match."""
        if not len(self._units):
            return data, source_offsets
        match_starts, match_lengths, replacement_offsets = self._longest_prefixes(data)
        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        repeats = np.ones(len(data), np.int64)
        repeats[ranges(match_starts, match_lengths)] = 0
        repeats[match_starts] = replacement_lengths
        rewritten = np.repeat(data, repeats)
        rewritten[
            ranges(sizes_to_offsets(repeats)[match_starts], replacement_lengths)
        ] = self._replacements[ranges(replacement_offsets, replacement_lengths)]
        return rewritten, np.repeat(source_offsets, repeats)

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        units = self._units[nodes]
        return nodes ^ (units >> 10 << ((units & 0x200) >> 6))

    def _longest_prefixes(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all positions at once, then drop matches that overlap an earlier selected match."""
        match_lengths = np.zeros(len(data), np.int64)
        replacement_offsets = np.zeros(len(data), np.int64)
        active_starts, depth = np.arange(len(data)), 0
        bases = np.repeat(self._children(np.zeros(1, np.int64)), len(data))
        while len(active_starts := active_starts[active_starts + depth < len(data)]):
            labels = data[active_starts + depth]
            nodes = bases[: len(active_starts)] ^ labels
            has_transition = (self._units[nodes] & 0x800000FF == labels) & (labels != 0)
            active_starts = active_starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            bases = self._children(nodes)
            has_leaf = self._units[nodes] & 0x100 != 0
            match_lengths[active_starts[has_leaf]] = depth
            replacement_offsets[active_starts[has_leaf]] = (
                self._units[bases[has_leaf]] & 0x7FFFFFFF
            )

        if self._symbol_targets:
            for match in self._symbol_starts.finditer(data.tobytes()):
                match_lengths[match.start()], replacement_offsets[match.start()] = (
                    len(match[1]),
                    self._symbol_targets[match[1]],
                )

        match_starts, previous_end = [], 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= previous_end:
                match_starts.append(start)
                previous_end = start + match_lengths[start]
        return (
            np.array(match_starts, np.int64),
            match_lengths[match_starts],
            replacement_offsets[match_starts],
        )


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map and whitespace settings."""

    character_map: CharacterMap
    leading_space: bool
    squeeze_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalize valid UTF-8 and return the bytes with their offsets in ``text``, followed by an end offset.

        The SentencePiece whitespace marker is indistinguishable from a space, so both are output as a plain space.
        """
        data = np.frombuffer(text, np.uint8)
        character_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        data, source_offsets = self.character_map.rewrite(data, character_starts)
        if self.squeeze_spaces:
            is_space = data == ord(" ")
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]

        normalized = data.tobytes()
        if SPACE_MARK in normalized:
            marker_starts = np.flatnonzero(
                (
                    np.lib.stride_tricks.sliding_window_view(data, 3)
                    == list(SPACE_MARK)
                ).all(axis=1)
            )
            normalized = normalized.replace(SPACE_MARK, b" ")
            source_offsets = np.delete(
                source_offsets, np.append(marker_starts + 1, marker_starts + 2)
            )
        source_offsets = np.concatenate(
            [[0], source_offsets, [len(text)]], dtype=np.int32
        )
        if self.squeeze_spaces:
            normalized = normalized.rstrip(b" ")
            source_offsets = source_offsets[: len(normalized) + 2]
            source_offsets[0] = source_offsets[1]
        if self.leading_space and (normalized if self.squeeze_spaces else text):
            return b" " + normalized, source_offsets
        return normalized, source_offsets[1:]
