"""Tests that splitting and packing preserve token IDs, and genetic packing beats best-fit decreasing."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from launchyard.llm import jobs, tokenizing
from launchyard.llm.grouping_genetics import Island
from launchyard.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from launchyard.llm.tokenizing import Encoder, read_tokenizer
from tests.support.compare import to_multiset

FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0 　'.é星🚀a1",
    "  ",
    "'s",
    "word",
    "d,",
    ")",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(map(ids_of, texts))


def test_reencodes_words_evicted_from_cache(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 3)
    encoder = Encoder(read_tokenizer())
    for text in ["a bb", "a ccc", "", "dddd e f g h", "a bb h", "a ccc bb"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(tokenizer_json).encode(pa.array(["Two  Words", None]))[0].tolist()
        == expected
    )


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def test_pieces_match_reference_and_are_packed_tightly(spark, corpus, ids_of):
    data_dir, rows = corpus
    expected = []
    for row in rows:
        ids = np.array([*ids_of(row["text"]), 0], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            expected.append(
                (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = jobs.packed_sequences(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048 + 1
    )


def test_sequences_preserve_all_rows_including_duplicates(documents, ids_of):
    rows = [(1, "a b c"), (1, "a b c"), (None, "d"), (2, None), (3, "a b c d e f g")]
    packed_df = pack_pieces(
        split_into_pieces(documents(rows), 8), 8, EvolutionConfig(lot_pieces=2)
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += [
            (doc_id, tuple(ids)) for doc_id, ids in zip(sequence.doc_ids, pieces)
        ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, (*ids_of(text), 0)) for doc_id, text in rows
    )


def test_genetic_packing_uses_fewer_bins_than_best_fit_decreasing(documents):
    # The classic worst case: 51 + 26 + 23 and 27 + 27 + 23 + 23 fill their bins exactly.
    lengths = [51] * 12 + [27] * 12 + [26] * 12 + [23] * 24
    greedy_bins = Island(np.array(lengths), 100, np.random.default_rng(0)).founders(1)[
        0
    ]
    assert greedy_bins.max() + 1 == 22
    pieces_df = documents([(length,) for length in lengths], "length bigint")
    first_run, second_run = (pack_pieces(pieces_df, 100).collect() for _ in range(2))
    assert validate_and_count_sequences(first_run, 100) <= 19
    assert to_multiset(first_run) == to_multiset(second_run) and {
        row.row for row in first_run
    } == {"mine"}


def test_rejects_invalid_piece_lengths_and_handles_empty_input(documents):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(documents([(9,), (None,)], "length bigint"), 8)
    assert pack_pieces(split_into_pieces(documents([]), 8), 8).count() == 0
