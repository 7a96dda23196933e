"""Byte-level BPE by rank-synchronous array merging.

The distinct pre-tokens of a batch lie end to end in one ragged array. In each step every sequence
finds its own lowest-ranked pair, and all sequences merge theirs at once. Sequences without a pair
drop out, so the steps get cheaper. The ids equal those of the `tokenizers` library.
"""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quartermill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_positions,
    run_starts,
    segment_sums,
)
from quartermill.llm.pre_tokens import PreTokenizer
from quartermill.llm.words import binary_array, text_chunks, utf8_bytes

# Texts are encoded this many bytes at a time. Larger batches repeat more of their pre-tokens.
BATCH_BYTES = 8 * 1024**2

# The bytes that stand for themselves in a vocabulary file. The others count up from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_PAIR = np.iinfo(np.uint32).max
_SEQUENCES_PER_BATCH = 20_000


class Vocabulary(NamedTuple):
    """What tasks need of a tokenizer file. A pair's place in `pairs` and `merged` is its rank."""

    size: int
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    special: dict[bytes, int]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a plain byte-level BPE file of the `tokenizers` library; refuse any other kind."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    ids = model["vocab"]
    others = [byte for byte in range(256) if byte not in _PRINTABLE]
    letters = [
        chr(0x100 + others.index(byte) if byte in others else byte)
        for byte in range(256)
    ]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    special = {token["content"].encode(): token["id"] for token in added}
    return Vocabulary(
        size=1 + max(*ids.values(), *special.values()),
        byte_ids=np.array([ids[letter] for letter in letters], np.int32),
        pairs=np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        ),
        merged=np.array([ids[left + right] for left, right in merges], np.int32),
        special=special,
    )


class Encoder:
    """Encodes the `text` of Arrow batches. A special string in a text becomes its one token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = PreTokenizer(vocabulary.special)
        self._pairs = pd.Index(vocabulary.pairs)

    def count(self, batch: pa.RecordBatch) -> np.ndarray:
        """The number of tokens in each text."""
        distinct, parts = self._pre_tokens(batch)
        lengths = np.diff(self._merge_all(distinct)[1])
        return np.concatenate(
            [segment_sums(lengths[which], texts) for which, texts in parts]
        )

    def encode(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one stretch of the texts after another, their ids and the offsets between texts."""
        distinct, parts = self._pre_tokens(batch)
        ids, offsets = self._merge_all(distinct)
        lengths = np.diff(offsets)
        for which, texts in parts:
            counts = lengths[which]
            yield ids[concat_ranges(offsets[which], counts)], lengths_to_offsets(
                segment_sums(counts, texts)
            )

    def _pre_tokens(self, batch: pa.RecordBatch) -> tuple[pa.Array, list[tuple]]:
        """The distinct pre-tokens; and per stretch, which ones occur and where its texts begin."""
        pieces, texts = [], []
        for chunk in text_chunks([batch]):
            data, offsets = utf8_bytes(chunk["text"])
            bounds = self._splitter.split(data, offsets)
            pieces.append(binary_array(data, bounds))
            texts.append(np.searchsorted(bounds, offsets))
        coded = pc.dictionary_encode(pa.concat_arrays(pieces))
        seams = np.cumsum([len(piece) for piece in pieces[:-1]], dtype=np.int64)
        return coded.dictionary, list(
            zip(np.split(coded.indices.to_numpy(), seams), texts)
        )

    def _merge_all(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The surviving symbols of the pre-tokens, and the offsets between pre-tokens."""
        data, offsets = utf8_bytes(pre_tokens)
        symbols = self._vocabulary.byte_ids[data]
        steps = [*range(0, len(pre_tokens), _SEQUENCES_PER_BATCH), len(pre_tokens)]
        for first, end in pairwise(steps):
            self._merge(
                symbols[offsets[first] : offsets[end]],
                np.diff(offsets[first : end + 1]),
            )
        for content, token in self._vocabulary.special.items():
            if (place := pre_tokens.index(content).as_py()) >= 0:
                symbols[offsets[place] : offsets[place + 1]] = -1
                symbols[offsets[place]] = token
        survives = symbols >= 0
        return symbols[survives], lengths_to_offsets(segment_sums(survives, offsets))

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Merge sequences of the given lengths in place; a symbol that is absorbed becomes -1."""
        places = np.arange(len(symbols))
        ranks = np.empty(len(symbols), np.uint32)
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = _NO_PAIR
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            lowest = np.minimum.reduceat(ranks, offsets[:-1])
            sequence = np.repeat(np.arange(len(lengths)), lengths)
            wanted = lowest[sequence]
            stays = wanted != _NO_PAIR
            left = np.flatnonzero(stays & (ranks == wanted))
            # In a run like "aaaa" the pairs overlap, and every other one merges, from the left.
            left = left[run_positions(run_starts(left - np.arange(len(left)))) & 1 == 0]
            merging = sequence[left]
            symbols[places[left]] = self._vocabulary.merged[ranks[left]]
            symbols[places[left + 1]], stays[left + 1] = -1, False

            before = left[left > offsets[merging]] - 1
            ranks[before] = self._ranks(
                symbols[places[before]], symbols[places[before + 1]]
            )
            ranks[left], inner = _NO_PAIR, left[left + 2 < offsets[merging + 1]]
            ranks[inner] = self._ranks(
                symbols[places[inner]], symbols[places[inner + 2]]
            )
            lengths = (lengths - np.bincount(merging, minlength=len(lengths)))[
                lowest != _NO_PAIR
            ]
            kept = np.flatnonzero(stays)
            places, ranks = places[kept], ranks[kept]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )
