"""Byte-level pre-tokenizer, vectorized over a batch of texts.

A pre-token is an English contraction; a run of letters, numbers or other symbols, with an optional
leading space; or a run of whitespace, excluding its last character if more text follows.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from quartermill.llm.arrays import run_starts

UNKNOWN, LETTER, NUMBER, SIGN, SPACE = range(5)

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LOOKAHEAD = 4


class PreTokenizer:
    """Finds pre-token boundaries. Each `special` token always forms its own pre-token."""

    def __init__(self, special: Collection[bytes] = ()):
        longest_first = sorted(special, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first))) if special else None
        )
        self._kinds = np.zeros(1 << 21, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(
            [SIGN] * 128
        )

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token boundary offsets for the UTF-8 texts delimited by `offsets`."""
        size = len(data)
        raw = data.tobytes() + b" " * _LOOKAHEAD
        data = np.frombuffer(raw, np.uint8)
        special = (
            [match.span() for match in self._special.finditer(raw)]
            if self._special
            else []
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[offsets] = True
        special = [
            (start, end)
            for start, end in special
            if not is_boundary[start + 1 : end].any()
        ]
        is_boundary[np.array(special, np.int64).ravel()] = True

        kinds = self._byte_kinds(raw)
        is_start = run_starts(kinds) | is_boundary
        is_space = kinds == SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
        is_start[1:] &= ~(is_last_space & (data[:-1] == ord(" ")))
        is_start[:-1] |= is_last_space & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
        is_start[multibyte_ends - 1 - (data[multibyte_ends - 1] < 0xC0)] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start)
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for shift, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + shift] == byte) & ~is_boundary[matches + shift]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in special:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start[: size + 1])

    def _byte_kinds(self, raw: bytes) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        kinds = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_offsets] >= 0xE0).view(np.uint8)
            + (data[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
            for shift in range(1, width):
                code_points = code_points << 6 | data[starts + shift] & 0x3F
            char_kinds = self._kinds_of(code_points)
            for shift in range(width):
                kinds[starts + shift] = char_kinds
        return kinds

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self._kinds[code_points] == UNKNOWN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    splitter = ByteLevel(add_prefix_space=False)
    for kind, example in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return kind
    return SPACE
