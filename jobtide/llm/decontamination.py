"""Detect benchmark contamination in training documents using approximate matching.

If an item is within k edits of a passage, at least one of its k + 1 pieces appears there unchanged.
Exact lookups of the pieces therefore find every candidate, and edit distance only needs to be
computed for the words around each hit.
"""

import math
import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import unique_column_name, utf8_bytes, with_batch_results
from jobtide.llm.texts import (
    TextBuffer,
    ngram_hashes,
    run_offsets,
    owners,
    concat_ranges,
)

# Larger benchmarks are split into blocks to keep the size of each broadcast bounded.
ITEM_BLOCK_BYTES = 16 * 1024 * 1024

# Maximum number of leading words in a piece's lookup key. Truncating does not reduce recall.
_KEY_WORDS = 8
_FILTER_BITS = 23
_ITEM_OVERHEAD = 32

# Thai, kana and Han characters are written without spaces, so each counts as a word.
_UNSPACED = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]")
_FIRST_UNSPACED = 0x0E00


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and edit `distance` of each matching benchmark item.

    `items` has an integer `item_id` and a `text`. Words are runs of letters and digits, compared
    case-insensitively. An item of n words matches if it is within floor(`error_rate` * n) word
    insertions, deletions or substitutions of a passage in the document. Items shorter than
    `min_words` would match almost anywhere, so they only match documents of the same word count.

    Documents and items that are null or have no words never match. Duplicate items count once, and
    a null item id is reported as null. All document rows and other columns are preserved, and an
    existing `leaks` column is replaced. Documents are searched in full and are not shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    leaks_type = "array<struct<item_id: long, distance: int>>"
    all_leaks_col = unique_column_name(documents, "so_far")
    block_leaks_col = unique_column_name(documents, "found")
    result = documents.withColumn(all_leaks_col, F.array().cast(leaks_type))
    for block in _iter_item_blocks(items):
        index = documents.sparkSession.sparkContext.broadcast(
            PieceIndex(*block, error_rate, min_words)
        )
        result = with_batch_results(
            result,
            text_column,
            lambda texts, index=index: [index.value.search(texts)],
            f"{block_leaks_col} {leaks_type}",
        ).withColumn(all_leaks_col, F.array_union(all_leaks_col, block_leaks_col))
    return result.withColumn("leaks", F.sort_array(all_leaks_col)).drop(
        all_leaks_col, block_leaks_col
    )


def drop_leaks(
    documents: DataFrame, items: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Drop the documents that `find_leaks` flags, leaving the columns unchanged."""
    wrapped = documents.select(
        F.struct("*").alias("document"), F.col(text_column).alias("text")
    )
    return find_leaks(wrapped, items).filter(F.size("leaks") == 0).select("document.*")


class PieceIndex:
    """An index of the pieces of a block of benchmark items, sorted by n-gram hash."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: list[bytes],
        error_rate: float,
        min_words: int,
    ) -> None:
        self.item_ids = item_ids
        self.min_words = min_words
        self.words, self.lengths = hash_words(texts)
        self.bounds = run_offsets(self.lengths)
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.minimum(self.budgets + 1, self.lengths)
        item_idx = owners(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start, end = (
            self.lengths[item_idx] * n // piece_counts[item_idx]
            for n in (piece_idx, piece_idx + 1)
        )
        key_sizes = np.minimum(end - start, _KEY_WORDS)
        self.sizes = np.unique(key_sizes).tolist()
        keys = np.empty(len(item_idx), np.uint64)
        for size in self.sizes:
            mask = key_sizes == size
            keys[mask] = ngram_hashes(self.words, size)[
                (self.bounds[item_idx] + start)[mask]
            ]

        order = np.argsort(keys)
        self.keys = keys[order]
        self.piece_item = item_idx[order]
        self.piece_start = start[order]
        self.may_be_key = np.zeros(2**_FILTER_BITS, bool)
        self.may_be_key[_filter_slots(keys)] = True

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """For each text, return the id and minimum distance of each item within its edit budget."""
        word_hashes, word_counts = hash_words(texts)
        min_distances: list[dict[int, int]] = [{} for _ in texts]
        for text_idx, item_idx, start, end in _merged(
            self._surroundings(word_hashes, word_counts)
        ):
            pattern = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            distance = min_substring_edit_distance(
                pattern.tolist(), word_hashes[start:end].tolist()
            )
            if distance <= min_distances[text_idx].get(
                item_idx, self.budgets[item_idx]
            ):
                min_distances[text_idx][item_idx] = distance
        return [
            [(self.item_ids[item_idx], d) for item_idx, d in matches.items()]
            for matches in min_distances
        ]

    def _surroundings(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> list[tuple]:
        """Return sorted candidate spans around piece hits: (text index, item index, start, end)."""
        offsets, spans = run_offsets(word_counts), set()
        for size in self.sizes:
            ngrams = ngram_hashes(word_hashes, size)
            positions = np.flatnonzero(self.may_be_key[_filter_slots(ngrams)])
            low, high = (
                self.keys.searchsorted(ngrams[positions], side)
                for side in ("left", "right")
            )
            piece_idx, positions = concat_ranges(low, high - low), np.repeat(
                positions, high - low
            )

            text_idx = offsets.searchsorted(positions, "right") - 1
            item_idx = self.piece_item[piece_idx]
            aligned_start = positions - self.piece_start[piece_idx]
            item_length = self.lengths[item_idx]
            max_edits = self.budgets[item_idx]
            start = np.maximum(aligned_start - max_edits, offsets[text_idx])
            end = np.minimum(
                aligned_start + item_length + max_edits, offsets[text_idx + 1]
            )
            is_eligible = (item_length >= self.min_words) | (
                item_length == word_counts[text_idx]
            )
            spans.update(
                map(
                    tuple,
                    np.column_stack([text_idx, item_idx, start, end])[
                        is_eligible
                    ].tolist(),
                )
            )
        return sorted(spans)


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    One column of the distance matrix is stored as two bit vectors of positive and negative vertical
    deltas (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    match_masks: dict[int, int] = {}
    for row, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1

    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for word in text:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (
            (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = diag_zero & horiz_pos << 1
    return min_distance


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and the word count per text, ignoring case and punctuation."""
    buffer = TextBuffer([_normalize_text(text) for text in texts])
    starts, ends = buffer.words()
    return buffer.hashes(starts, ends), buffer.count(starts)


def _normalize_text(text: bytes) -> bytes:
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    cleaned = _word_character_table().take(code_points).tobytes().decode("utf-32-le")
    if code_points.max(initial=0) >= _FIRST_UNSPACED:
        cleaned = _UNSPACED.sub(r" \g<0> ", cleaned)
    return cleaned.encode()


@cache
def _word_character_table() -> np.ndarray:
    """Build a lookup table that keeps letters, marks and numbers and maps the rest to a space."""
    code_points = range(sys.maxunicode + 1)
    mapped = (
        p if unicodedata.category(chr(p))[0] in "LMN" else 0x20 for p in code_points
    )
    return np.fromiter(mapped, "<u4", len(code_points))


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _merged(spans: list[tuple]) -> Iterator[list[int]]:
    """Merge overlapping candidate spans so no word is checked twice against the same item."""
    current = None
    for text_idx, item_idx, start, end in spans:
        if current and current[:2] == [text_idx, item_idx] and start <= current[3]:
            current[3] = max(current[3], end)
            continue
        if current:
            yield current
        current = [text_idx, item_idx, start, end]
    if current:
        yield current


def _iter_item_blocks(
    items: DataFrame,
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield the ids and texts of deduplicated items in blocks of about `ITEM_BLOCK_BYTES`."""
    items = items.select(
        F.col("item_id").cast("long"), utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD)).first()[0] or 0
    num_blocks = math.ceil(total_bytes / ITEM_BLOCK_BYTES)
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        yield block["item_id"].to_pylist(), block["text"].to_pylist()
