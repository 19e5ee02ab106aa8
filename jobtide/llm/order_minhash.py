"""Sketching and alignment of texts as sequences of word shingles.

The *edit similarity* of two texts is 1 - d / n, where d is the edit distance between their shingle
sequences and n is the length of the longer one. Order MinHash is a locality-sensitive hash for this
measure (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance", 2019).
"""

import hashlib
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobtide.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    ngram_hashes,
    run_offsets,
    owners,
    mix64,
)

# Maximum number of elements in an intermediate matrix, regardless of text length.
_MATRIX_CELLS = 2**21
# Most near duplicates align within this many diagonals beyond their difference in length.
_INITIAL_BAND_MARGIN = 16


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash: each sketch hashes the `picks` lowest-hash shingles in text order.

    Texts with similarity s match on a given sketch with probability about (s / (2 - s)) ** picks or
    higher. With the defaults, the false negative rate across all sketches is one in a thousand for
    pairs at the threshold, and one in a hundred million at similarity 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    sketches: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes positive"
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(
                np.arange(1, self.sketches + 1, dtype=np.uint64) * HASH_MULTIPLIER
            ).astype("u4")
            | 1
        )

    def shingles(self, words: bytes) -> np.ndarray:
        """Return a text's shingle hashes, padding short texts to form a single shingle."""
        hashes = np.frombuffer(words.ljust(4 * self.shingle_words, b"\0"), np.uint32)
        return ngram_hashes(mix64(hashes.astype(np.uint64)), self.shingle_words)

    def budget(self, shingles: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed, given the longer text's shingle count."""
        return np.floor((1 - self.threshold) * shingles + 1e-9).astype(np.int64)

    def sign(self, texts: list[bytes]) -> tuple[list[int], list[int], list[np.ndarray]]:
        """Compute each text's signature: a 64-bit word digest, shingle count and sketches."""
        digests, lengths, sketches = [], [], []
        for hashes in hash_words(texts):
            labelled_shingles = occurrence_labelled(self.shingles(packed(hashes)))
            digest = hashlib.blake2b(hashes, digest_size=8).digest()
            digests.append(int.from_bytes(digest, signed=True))
            lengths.append(len(labelled_shingles))
            sketches.append(self._sketch(labelled_shingles).view(np.int64))
        return digests, lengths, sketches

    def connect(self, texts: list[bytes], labels: list[int]) -> list[tuple[int, int]]:
        """Return a spanning set of edges between the labels of similar texts.

        Texts with the same label are treated as already connected. A pair is aligned only if it is
        not yet connected and shares enough shingles.
        """
        shingles = [self.shingles(words) for words in texts]
        lengths = np.array([len(sequence) for sequence in shingles])
        max_lengths = np.maximum.outer(lengths, lengths)
        max_edits = self.budget(max_lengths)
        excess_overlap = _pairwise_intersection_sizes(
            [*map(occurrence_labelled, shingles)]
        ) - (max_lengths - max_edits)

        roots = np.array(labels)
        for a in range(len(texts) - 1):
            candidates = a + np.flatnonzero(
                (excess_overlap[a, a:] >= 0) & (roots[a:] != roots[a])
            )
            for b in candidates:
                if roots[a] != roots[b] and is_within_edit_distance(
                    shingles[a], shingles[b], max_edits[a, b]
                ):
                    roots[roots == roots[b]] = roots[a]
        return [
            (a, b) for a, b in set(zip(roots.tolist(), labels, strict=True)) if a != b
        ]

    def _sketch(self, shingles: np.ndarray) -> np.ndarray:
        min_indices = np.empty(
            (self.sketches, min(self.picks, len(shingles))), np.int64
        )
        hashes = (shingles >> 32).astype(np.uint32)
        chunk_size = max(_MATRIX_CELLS // len(shingles), 1)
        for start in range(0, self.sketches, chunk_size):
            ranks = np.outer(self._multipliers[start : start + chunk_size], hashes)
            rows = np.arange(len(ranks))
            for indices in min_indices[start : start + chunk_size].T:
                indices[:] = ranks.argmin(1)
                ranks[rows, indices] = np.iinfo(np.uint32).max
        sketches = self._multipliers.astype(np.uint64)
        for selected_shingles in shingles[np.sort(min_indices)].T:
            sketches = sketches * HASH_MULTIPLIER + selected_shingles
        return sketches


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's lowercased, whitespace-separated words."""
    buffer = TextBuffer(
        [text.decode(errors="replace").lower().encode() for text in texts]
    )
    starts, ends = buffer.words()
    return np.split(
        buffer.hashes(starts, ends), run_offsets(buffer.count(starts))[1:-1]
    )


def packed(hashes: np.ndarray) -> bytes:
    """Serialize a text's word hashes for alignment, truncating each to four bytes."""
    return hashes.astype(np.uint32).tobytes()


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so repeated shingles get distinct hashes."""
    if np.diff(np.sort(shingles)).all():
        return mix64(shingles)
    order = np.argsort(shingles, kind="stable")
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = np.arange(len(order)) - shingles[order].searchsorted(
        shingles[order]
    )
    return mix64(shingles + occurrences * HASH_MULTIPLIER)


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Check whether the edit distance is at most `max_edits`, widening the band as needed."""
    max_margin = (max_edits - abs(len(a) - len(b))) // 2
    margin = _INITIAL_BAND_MARGIN
    while max_margin >= 0:
        if banded_edit_distance(a, b, min(margin, max_margin), max_edits) <= max_edits:
            return True
        if margin >= max_margin:
            break
        margin *= 16
    return False


def banded_edit_distance(
    a: np.ndarray, b: np.ndarray, margin: int, max_edits: int
) -> int:
    """Compute the edit distance in a band extending `margin` beyond the start and end diagonals.

    Exits early with an unspecified cost above `max_edits` once every alignment exceeds it. Each row
    stores costs minus their position in the band, so insertions reduce to a running minimum.
    """
    a, b = sorted((a, b), key=len)
    positions = np.arange(len(b) - len(a) + 2 * margin + 1)
    b_windows = sliding_window_view(np.pad(b, margin), len(positions))
    unreachable = 2 * (len(b) + len(positions))
    row = np.append(np.where(positions < margin, unreachable, -margin), unreachable)

    chunk_size = max(_MATRIX_CELLS // len(positions), 1)
    for i in range(0, len(a), chunk_size):
        mismatches = b_windows[i : i + chunk_size] != a[i : i + chunk_size, None]
        run_starts = np.flatnonzero((mismatches[1:] != mismatches[:-1]).any(1)) + 1
        for start, stop in pairwise([0, *run_starts.tolist(), len(mismatches)]):
            _advance_band(row, mismatches[start], stop - start)
        if (row[:-1] + positions).min() > max_edits:
            break
    return int((row[:-1] + positions)[-1 - margin])


def _advance_band(row: np.ndarray, mismatches: np.ndarray, num_rows: int) -> None:
    """Advance the band in place over rows with identical mismatches, as in a shared passage.

    Once a row adds the same cost at every position, the remaining rows will too, so they are
    applied in one step.
    """
    costs, above = row[:-1], row[1:]
    for remaining in reversed(range(num_rows)):
        delta = np.minimum.accumulate(np.minimum(costs + mismatches, above + 2)) - costs
        costs += delta
        if remaining and (delta == delta[0]).all():
            costs += remaining * delta
            return


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of sets by multiplying incidence matrices."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_boundary = np.diff(elements[order]) != 0
    is_run_start = np.append(True, is_boundary)
    is_shared = ~(is_run_start & np.append(is_boundary, True))
    set_ids = owners(np.array([len(members) for members in sets]))[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)))
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, np.count_nonzero(is_run_start[is_shared]), chunk_size):
        chunk = slice(*columns.searchsorted([start, start + chunk_size]))
        matrix = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        matrix[set_ids[chunk], columns[chunk] - start] = 1
        counts += matrix @ matrix.T
    return counts
