"""Tests for benchmark decontamination. All items and their corrupted copies are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import decontamination
from jobtide.llm.decontamination import (
    PieceIndex,
    min_substring_edit_distance,
    drop_leaks,
    find_leaks,
)
from jobtide.sources.tables import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import (
    to_multiset,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)

BENCHMARK_SCHEMA = corpus.TABLE_SCHEMAS["benchmark"]


def word_lists(max_size):
    return st.lists(st.sampled_from(["a", "b", "c"]), max_size=max_size)


@given(word_lists(80).filter(len), word_lists(100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == edit_distance(
        pattern, text, anywhere_in_b=True
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(word_lists(24), max_size=4),
    st.lists(word_lists(60), min_size=1, max_size=4),
    st.sampled_from([0, 0.25, 0.5]),
)
def test_piece_index_search_matches_brute_force(items, texts, error_rate):
    def encode_texts(word_sequences):
        return [" ".join(words).encode() for words in word_sequences]

    index = PieceIndex(
        list(range(len(items))), encode_texts(items), error_rate, min_words=1
    )
    for text, matches in zip(texts, index.search(encode_texts(texts)), strict=True):
        distances = {
            n: edit_distance(item, text, True) for n, item in enumerate(items) if item
        }
        expected = {
            n: d for n, d in distances.items() if d <= error_rate * len(items[n])
        }
        assert dict(matches) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_detects_edited_and_reformatted_items_in_edge_case_rows(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
    item = generate_text(1, 30)
    null_id_item = generate_text(2, 12)
    cjk_item = "天地玄黄宇宙洪荒日月"
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, "Yes"),
        (3, None),
        (4, " ?"),
        (5, cjk_item),
    ]
    edited_item = "x x x x x x " + item.split(" ", 6)[-1]
    cases = [
        (1, f"{generate_text(3, 200_000)} {item}", [(1, 0)]),
        (1, item.upper().replace(" ", ",\n"), [(1, 0)]),
        (2, edited_item, [(1, 6)]),
        (2, edited_item, [(1, 6)]),
        (3, edited_item.rsplit(" ", 1)[0], []),
        (None, f"{null_id_item} {item}", [(None, 0), (1, 0)]),
        (4, apply_random_edits(item, 25, 1), []),
        (5, "yes.", [(2, 0)]),
        (6, "yes and no", []),
        (7, f"前文{cjk_item}后文", [(5, 0)]),
        (8, None, []),
        (9, "", []),
    ]
    input_df = corpus.with_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "leaks"
    )
    items = corpus.with_colliding_columns(
        create_literal_df(spark, items, BENCHMARK_SCHEMA)
    )

    actual = find_leaks(input_df, items).collect()
    assert to_multiset(
        (r.doc_id, r.text, *map(tuple, r.leaks)) for r in actual
    ) == to_multiset((doc_id, text, *leaks) for doc_id, text, leaks in cases)
    corpus.assert_colliding_columns_preserved(actual)
    clean_df = drop_leaks(input_df, items)
    assert clean_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 6, 8, 9]


def test_handles_empty_documents_or_benchmark(spark):
    items = create_literal_df(spark, [(1, generate_text(1, 9))], BENCHMARK_SCHEMA)
    assert find_leaks(documents(spark, []), items).collect() == []
    assert find_leaks(documents(spark, [(1, "a")]), items.limit(0)).first().leaks == []
