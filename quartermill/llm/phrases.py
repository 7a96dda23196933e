"""Exact phrase matching, including for scripts that do not separate words with spaces."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from quartermill.llm.arrays import lengths_to_offsets
from quartermill.llm.cgk import HashFilter, Matches
from quartermill.llm.words import Words, hash_spans

# East Asian wide and fullwidth characters are also treated as unspaced.
_UNSPACED_SCRIPTS = ("THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN", "HALFWIDTH")
_PREFIX_BYTES = 8


def normalize_whitespace(words: Words) -> list[str]:
    """Return each text with its words separated by single spaces."""
    data, offsets = _join_word_bytes(words)
    return [
        data[start:end].tobytes().decode()[:-1]
        for start, end in pairwise(offsets[words.offsets])
    ]


def needs_space(character: str) -> bool:
    """Return whether `character` is a word character in a space-delimited script."""
    return (
        unicodedata.category(character)[0] in "LMN"
        and unicodedata.east_asian_width(character) not in ("W", "F")
        and not unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    )


class PhraseIndex:
    """An index of whitespace-normalized phrases and their item IDs.

    Candidate matches are found by hash and verified by comparing bytes.
    """

    def __init__(self, phrases: Mapping[int, str]):
        self._items = defaultdict(list)
        for item_id, phrase in phrases.items():
            self._items[phrase.encode()].append(item_id)
        sizes = np.array([len(phrase) for phrase in self._items], np.int64)
        data = np.frombuffer(b"".join(self._items), np.uint8)
        starts = lengths_to_offsets(sizes)[:-1]
        self._head = int(sizes.min(initial=_PREFIX_BYTES))
        prefix_hashes, phrase_hashes = (
            hash_spans(data, starts, starts + size) for size in (self._head, sizes)
        )
        self._heads = HashFilter(prefix_hashes)
        self._by_size = {
            size: (
                HashFilter(prefix_hashes[sizes == size]),
                HashFilter(phrase_hashes[sizes == size]),
            )
            for size in np.unique(sizes).tolist()
        }

    def __len__(self) -> int:
        return len(self._items)

    def search(self, words: Words) -> Matches:
        """Return the word span of each exact match that does not split a space-delimited word."""
        data, offsets = _join_word_bytes(words)
        item_ids, byte_starts, byte_ends = np.fromiter(
            self._copies(data), (np.int64, 3)
        ).T
        starts, ends = np.searchsorted(
            offsets, [byte_starts, byte_ends - 1], side="right"
        )
        return Matches(item_ids, np.zeros_like(item_ids), starts - 1, ends)

    def _copies(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        text = data.tobytes()
        positions = np.arange(len(data) - self._head)
        prefix_hashes = hash_spans(data, positions, positions + self._head)
        positions = positions[self._heads.may_hold(prefix_hashes)]
        prefix_hashes = prefix_hashes[positions]
        for size, (prefix_filter, phrase_filter) in self._by_size.items():
            starts = positions[
                prefix_filter.may_hold(prefix_hashes) & (positions + size < len(data))
            ]
            for start in starts[
                phrase_filter.may_hold(hash_spans(data, starts, starts + size))
            ].tolist():
                item_ids = self._items.get(text[start : start + size])
                if item_ids and not (
                    _splits_word(text, start) or _splits_word(text, start + size)
                ):
                    yield from ((item_id, start, start + size) for item_id in item_ids)


def _join_word_bytes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all words and return the bytes and word offsets.

    Each word is followed by a space, or by a newline if it is the last word of a text.
    """
    keep_mask = ~words.is_space
    keep_mask[words.ends] = True
    data = words.data[keep_mask]
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    data[offsets[1:] - 1] = ord(" ")
    data[offsets[words.offsets[1:][words.counts > 0]] - 1] = ord("\n")
    return data, offsets


def _splits_word(text: bytes, offset: int) -> bool:
    prev_char = text[max(offset - 4, 0) : offset].decode(errors="ignore")[-1:] or " "
    next_char = text[offset : offset + 4].decode(errors="ignore")[0]
    return needs_space(prev_char) and needs_space(next_char)
