"""Tests for tokenization and sequence packing."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtide.llm import packing, queries, tokens
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, generate_text


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_IDS", 2000)
    path = tokens.tokenizer_path(name)
    encoder = tokens.CachingEncoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    assert encoder.by_word == by_word

    rng = random.Random(5)
    fragments = [*"aAsΣİé7.,!?;:'<|>-  \n\t\0\x1c\x85🚀中", "'ll", "<|endoftext|>"]
    fragments.append("\N{COMBINING TILDE}")
    for _ in range(150):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(8)]
        ids, lengths = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_largest_differencing_matches_known_partitions():
    lengths = [8, 7, 6, 5, 4]
    for num_windows, expected_totals in [(2, [14, 16]), (3, [8, 11, 11])]:
        window_ids = packing.largest_differencing(lengths, num_windows)
        assert sorted(np.bincount(window_ids, lengths)) == expected_totals


@given(st.lists(st.integers(1, 50), min_size=1, max_size=80))
def test_assigned_windows_are_non_empty_and_within_capacity(lengths):
    totals = np.bincount(packing.assign_windows(np.array(lengths), 50), lengths)
    assert 0 < totals.min() and totals.max() <= 50


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 5000)
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (None, "no id"),
        (60, None),
        (61, " \n"),
    ]
    rows += [(62, generate_text(62, 100_000)), *[(63, "twice")] * 2]
    path = tokens.tokenizer_path(queries.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = range(0, len(ids), 48)
        expected += [
            (doc_id, start, len(ids), ids[start : start + 48].tobytes())
            for start in starts
        ]

    pieces_df = tokens.tokenize_into_pieces(
        corpus.with_colliding_columns(documents(spark, rows), "start"), path, 48, 2
    )
    packed_df = packing.pack_pieces(
        corpus.with_colliding_columns(pieces_df, "offset"), 48
    )
    actual = packed_df.collect()
    sequence_bytes = defaultdict(bytes)
    assert to_multiset(
        (r.doc_id, r.start, r.doc_tokens, r.ids) for r in actual
    ) == to_multiset(expected)
    corpus.assert_colliding_columns_preserved(actual)
    for piece in sorted(actual, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequence_bytes[piece.sequence_id])
        sequence_bytes[piece.sequence_id] += piece.ids

    for sequence_id, ids, lengths in packing.build_sequences(
        packed_df, 48, pad_id=7
    ).collect():
        padding = 0 if sum(lengths).bit_count() == 1 else 48 - sum(lengths)
        assert (
            padding >= 0
            and ids == sequence_bytes.pop(sequence_id) + b"\7\0\0\0" * padding
        )
    assert not sequence_bytes


def test_sample_documents_need_little_padding(spark, sample_dir):
    sequence_lengths = (
        queries.packed_pieces(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert (
        0.96 * 4096 < np.mean([n for _, n in sequence_lengths])
        and max(n for _, n in sequence_lengths) <= 4096
    )
