"""Test the array kernels against naive reference implementations. Spark is not required."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quartermill.llm import bpe, cgk, parcels, recompression, set_sketch
from quartermill.llm.arrays import mix64, lengths_to_offsets, pack, unpack
from quartermill.llm.corpus import TOKENIZER
from quartermill.llm.hilbert import hilbert_index
from quartermill.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, prose, split_words

FRAGMENTS = [
    *"aa  '''srtvemld0é中😀²!.\n\t\r\x0b\x1c\x00\x85\xa0 ́​",
    *["'ll", "'re", " the", "<|endoftext|>", "<|endof", "text|>"],
]


def hash_symbols(symbols) -> np.ndarray:
    return mix64(np.array(symbols, np.uint64) + np.uint64(1))


@given(st.lists(st.text(" \n\x0bab\x00é", max_size=40), min_size=1, max_size=5))
@settings(deadline=None)
def test_word_hashes_match_iff_words_match(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@pytest.mark.parametrize("length", [0, 1, 1000])
def test_pack_unpack_round_trip(length):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (3, length))
    assert np.array_equal(unpack(pack(values), np.int64, rows=3), values)


def test_responses_preserve_key_order():
    keys = np.sort(hash_symbols(range(500)))
    shards = parcels.assign_shards(keys, 7)
    route = parcels.Route.to(7)
    requests = route.send(3, shards, keys).take([4, 0, 6, 2, 1, 5, 3])
    responses = parcels.reply(
        requests, (shard_keys // 3 for shard_keys, _ in parcels.unpack_each(requests))
    )
    assert np.array_equal(route.receive(responses, shards, np.uint64)[0], keys // 3)
    with pytest.raises(RuntimeError, match="did the input change"):
        route.receive(responses[1:], shards, np.uint64)


@pytest.mark.parametrize(
    "alphabet, width", [(1, 13), (2, 1), (2, 13), (3, 7), (50, 13), (50, 60)]
)
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, width):
    rng = random.Random(width)
    passage, symbols = rng.choices(range(alphabet), k=200), []
    for _ in range(100):
        offset = rng.randrange(120)
        symbols += (
            rng.choices(range(alphabet), k=5) + passage[offset : offset + width + 9]
        )
    starts = np.arange(len(symbols) - width + 1)
    bounds = lengths_to_offsets(np.array(symbols) % 5 + 1)
    anchors = recompression.compute_anchors(
        hash_symbols(symbols), bounds, starts, width
    )
    windows = [tuple(symbols[start : start + width]) for start in starts]
    assert len(set(zip(windows, anchors))) == len(set(windows))


def test_anchors_are_longer_than_words_and_shared_by_adjacent_windows():
    bounds, starts = np.arange(5001), np.arange(4988)
    anchors = recompression.compute_anchors(
        hash_symbols(range(5000)), bounds, starts, 13
    )
    assert (anchors >> 56).mean() > 2 and len(set(anchors)) < len(starts) / 2


@pytest.fixture(scope="module")
def encoders():
    path = bpe.tokenizer_path(TOKENIZER)
    return bpe.Encoder(bpe.load_vocabulary(path)), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, reference = encoders
    batch = pa.record_batch({"text": texts})
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    parts = [
        part
        for ids, offsets in encoder.encode(batch)
        for part in np.split(ids, offsets[1:-1])
    ]
    assert [part.tolist() for part in parts] == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(max_examples=400, deadline=None)
def test_bpe_encoder_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_bpe_encoder_handles_long_runs_and_unicode(encoders):
    code_points = [
        point for point in range(0, 0x20000, 7) if not 0xD800 <= point < 0xE000
    ]
    runs = [char * count for char in "a=0 \n" for count in (2, 3, 7, 64, 1001)]
    long_word = prose(1, 300).replace(" ", "")
    assert_same_ids(
        encoders,
        [*EDGE_CASE_TEXTS[1:], *runs, long_word, "".join(map(chr, code_points))],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(bpe.tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def build_sketches(*sets: range, registers: int = 400) -> np.ndarray:
    hashes = hash_symbols([element for elements in sets for element in elements])
    return set_sketch.sketch(
        hashes, lengths_to_offsets([len(elements) for elements in sets]), registers
    )


def test_union_sketch_equals_elementwise_max():
    left, right, empty, union = build_sketches(
        range(300), range(200, 900), range(0), range(900)
    )
    assert np.array_equal(np.maximum(left, right), union) and not empty.any()


def test_jaccard_estimate_is_close_to_exact_value():
    other_sets = [
        range(1000),
        range(800),
        range(100, 1100),
        range(500, 3000),
        range(5000, 6000),
    ]
    base_sketch, *other_sketches = build_sketches(range(1000), *other_sets)
    sizes = np.array(list(map(len, other_sets)))
    estimates = set_sketch.estimate_jaccard(
        base_sketch, 1000, np.array(other_sketches), sizes
    )
    np.testing.assert_allclose(estimates, [1, 0.8, 9 / 11, 1 / 6, 0], atol=0.05)


def test_register_collisions_are_independent():
    starts = [start + shift for start in range(0, 10**5, 100) for shift in (0, 10)]
    paired_sets = [range(start, start + 90) for start in starts]
    sketches = build_sketches(*paired_sets, registers=150)
    collision_rates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert collision_rates.std() == pytest.approx((0.8 * 0.2 / 150) ** 0.5, rel=0.1)


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@given(*(st.lists(st.integers(0, 2), min_size=1, max_size=9) for _ in range(2)))
@settings(deadline=None)
def test_alignment_finds_span_with_min_edit_distance(pattern, text):
    padded = np.array([text + pattern])
    sizes = np.array([len(text)])
    (distance,), (start,), (end,) = cgk.edit_distances(
        np.array([pattern]), padded, sizes
    )
    spans = itertools.combinations_with_replacement(range(len(text) + 1), 2)
    assert distance == min(levenshtein(pattern, text[a:b]) for a, b in spans)
    assert distance == levenshtein(pattern, text[start:end])
