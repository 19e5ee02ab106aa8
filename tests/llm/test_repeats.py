"""Tests for repeated substring detection, checked against brute-force window counting."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobtide.llm import repeats
from jobtide.llm.excerpts import NUM_SLOTS, find_excerpts
from jobtide.llm.repeats import remove_repeats, find_repeat_groups
from jobtide.llm.suffix_array import find_maximal_repeats
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, generate_text

CONTEXT_BYTES = st.text("ab", max_size=5).map(str.encode)


def reference_repeat_coverage(rows, width):
    """Yield each text's bytes and a mask of those covered by a window that occurs more than once."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for text in texts:
        mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                mask[i : i + width] = True
        yield text, mask


def make_overlapping_rows(width):
    """Build rows with shared passages in partly shared contexts, periodic text and edge cases."""
    rng = random.Random(width)

    def random_text(length, alphabet="abcdefgh "):
        return "".join(rng.choices(alphabet, k=length))

    passage = random_text(2 * width)
    line = random_text(width - 6)
    exact = random_text(width)
    contexts = [random_text(width // 2) for _ in range(150)]
    texts = [rng.choice(contexts) + passage + rng.choice(contexts) for _ in range(150)]
    texts += [random_text(9, "xyz") + line + random_text(9, "xyz") for _ in range(200)]
    texts += [
        f"<{exact}>",
        f"[{exact}]",
        f"({exact[1:]})",
        exact[:9],
        exact[9:],
        "q" * width,
    ]
    texts += [
        "z" * (width + 1),
        f"{random_text(50)}{'héé ' * width}{random_text(99)}",
        random_text(3000, "01"),
    ]
    rows = list(enumerate(texts))
    return rows + [
        (None, None),
        (0, ""),
        (None, passage[5:]),
        *[(900, random_text(width))] * 2,
    ]


@given(st.lists(st.tuples(CONTEXT_BYTES, CONTEXT_BYTES), max_size=8), st.integers(1, 6))
def test_finds_each_maximal_repeat_once_with_all_occurrences(contexts, min_length):
    expected = set()
    for pair in combinations(contexts, 2):
        left, right = (commonprefix(sides) for sides in zip(*pair, strict=True))
        if len(left + right) >= min_length:
            matches = [a.startswith(left) and b.startswith(right) for a, b in contexts]
            expected.add((len(left), len(right), tuple(np.flatnonzero(matches))))

    actual = find_maximal_repeats(
        [c[1] for c in contexts], [c[0] for c in contexts], min_length
    )
    assert sorted(
        (*sides, tuple(sorted(members))) for *sides, members in actual
    ) == sorted(expected)


def test_periodic_text_yields_few_excerpts_covering_every_window():
    (excerpts,) = find_excerpts(
        [b"la la " * 20_000, b"short"], 200, np.zeros(NUM_SLOTS, bool)
    )
    assert len(excerpts.copies) < 5
    assert ((excerpts.place["length"] - 199) * excerpts.copies).sum() == 120_000 - 199


@pytest.mark.parametrize("marked_share", [0, 0.5, 0.98, 1])
def test_identical_windows_select_same_anchor_for_any_common_mask(marked_share):
    common_mask = np.random.default_rng(1).random(NUM_SLOTS) < marked_share
    texts = [(text or "").encode() for _, text in make_overlapping_rows(40)]
    (excerpts,) = find_excerpts(texts, 40, common_mask)
    anchors_by_window = defaultdict(set)
    positions = []
    for n, anchor, place, copies in zip(
        *(column.tolist() for column in excerpts), strict=True
    ):
        start, length, pivot = place
        for step in range((length - 39) * copies):
            offset = start + step
            anchors_by_window[texts[n][offset : offset + 40]].add(
                (anchor, pivot - step % (length - 39))
            )
            positions.append((n, offset))

    assert positions == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 39)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(("width", "sample_every"), [(200, 10**9), (200, 1), (32, 1)])
def test_removes_exactly_the_repeated_bytes_for_any_anchor_partitioning(
    spark, monkeypatch, width, sample_every
):
    monkeypatch.setattr(repeats, "_SAMPLE_EVERY", sample_every)
    rows, expected = make_overlapping_rows(width), []
    if sample_every > 1:
        rows.append(
            (
                901,
                f"{generate_text(1, 42_000)} {generate_text(2, 9000)} {generate_text(1, 42_000)[250_000:]}",
            )
        )
    for (doc_id, _), (text, mask) in zip(
        rows, reference_repeat_coverage(rows, width), strict=True
    ):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        expected.append(
            (doc_id, len(text), np.frombuffer(text, "u1")[~mask].tobytes(), *boundaries)
        )

    input_df = corpus.with_colliding_columns(documents(spark, rows), "kept", "start")
    actual = remove_repeats(input_df, width).collect()
    assert to_multiset(
        (r.doc_id, r.n_bytes, r.kept, *sum(r.removed, ())) for r in actual
    ) == to_multiset(expected)
    corpus.assert_colliding_columns_preserved(actual)


def test_groups_contain_identical_strings_and_cover_all_repeated_bytes(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_SAMPLE_EVERY", 1)
    rows = list(enumerate(text for _, text in make_overlapping_rows(40)))
    texts, expected_masks = zip(*reference_repeat_coverage(rows, 40), strict=True)
    strings_by_repeat = defaultdict(list)
    actual_masks = [np.zeros_like(mask) for mask in expected_masks]
    for row in find_repeat_groups(documents(spark, rows), 40).collect():
        for start in row.start + row.period * np.arange(row.copies):
            strings_by_repeat[row.repeat_id].append(
                texts[row.doc_id][start : start + row.length]
            )
            actual_masks[row.doc_id][start : start + row.length] = True

    assert all(
        len(group) > 1 and len(set(group)) == 1 for group in strings_by_repeat.values()
    )
    assert all(map(np.array_equal, actual_masks, expected_masks))


@pytest.mark.parametrize("words", [20, 60])
def test_frequent_line_or_passage_needs_few_fingerprints_per_occurrence(
    spark, monkeypatch, words
):
    stages = []
    original_map_batches = repeats.map_batches
    monkeypatch.setattr(
        repeats,
        "map_batches",
        lambda *args: stages.append(original_map_batches(*args)) or stages[-1],
    )
    passage = generate_text("hot", words)
    for num_docs in (1500, 6000):
        rows = [
            (n, f"{generate_text(n, 40)} {passage} {generate_text(n + num_docs, 40)}")
            for n in range(num_docs)
        ]
        find_repeat_groups(documents(spark, rows))
        assert stages[-1].filter("status > 0").count() < 8 * num_docs


def test_repeat_group_lists_all_occurrences(spark):
    passage = generate_text(1, 60, "abcdefgh")[:200]
    rows = [(n, f"{str(n) * n}{passage}{n}") for n in range(1, 6)]
    actual = find_repeat_groups(documents(spark, rows)).collect()
    assert len({row.repeat_id for row in actual}) == 1
    assert sorted((r.doc_id, r.start, r.length) for r in actual) == [
        (n, n, 200) for n, _ in rows
    ]


def test_whole_characters_preserves_partially_covered_multibyte_characters(spark):
    passage = generate_text(1, 60)
    input_df = documents(spark, [(1, f"é{passage}é"), (2, f"©{passage}è")])
    cleaned_df = remove_repeats(input_df, whole_characters=True).orderBy("doc_id")
    assert [row.kept.decode() for row in cleaned_df.collect()] == ["éé", "©è"]
