"""Split texts into excerpts by minimizer, so duplicate passages share a key at any position.

Every window of `min_length` bytes selects an *anchor* (its minimizer): the short substring with the
smallest hash, leftmost on ties. The selection depends only on the window's bytes, so identical
windows have the same anchor at the same offset. Adjacent windows usually share an anchor, and an
*excerpt* spans all windows that selected the same occurrence of it. Each window therefore belongs
to exactly one excerpt.

Substrings can be flagged as *common*, and a window selects one only if it has no alternative.
Windows that extend beyond a frequent passage are then anchored in the surrounding text, which
reduces skew. The flags do not affect correctness, provided all texts are split with the same flags.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from jobtide.llm.texts import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    TextBuffer,
    concat_ranges,
    sliding_hashes,
)

# An excerpt's position in its text and its anchor's offset within it. Fits in one long column.
LOCATION_DTYPE = np.dtype([("start", "<u4"), ("length", "<u2"), ("pivot", "<u2")])
MIN_LENGTHS = range(32, 2**15)

# Size of the table that flags common substrings, indexed by the low bits of their hash.
NUM_SLOTS = 2**22

# A typical block fits in one stride, so excerpts do not depend on which texts share a block.
_STRIDE = BLOCK_BYTES + BLOCK_ROWS
_POSITION_BITS = (_STRIDE + MIN_LENGTHS[-1]).bit_length()


class Excerpts(NamedTuple):
    """Excerpts in columnar form. Consecutive duplicates are run-length encoded in `copies`."""

    text: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    copies: np.ndarray


def find_excerpts(
    texts: list[bytes], min_length: int, common_flags: np.ndarray
) -> Iterator[Excerpts]:
    """Yield a block's excerpts one stride at a time. `common_flags` has one flag per slot."""
    buffer = TextBuffer(texts)
    anchor_length = _anchor_length(min_length)
    for offset in range(0, len(buffer.raw) - min_length + 1, _STRIDE):
        hashes = sliding_hashes(
            buffer.raw[offset : offset + _STRIDE + min_length - 1], anchor_length
        )
        minimizers = _sliding_argmin(
            hashes, common_flags[_slots(hashes)], min_length - anchor_length + 1
        )
        run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        anchors = minimizers[run_starts].astype(np.int64)

        # Exclude windows that cross the boundaries of their anchor's text.
        text_idx = buffer.bounds[:-1].searchsorted(offset + anchors, "right") - 1
        starts = np.maximum(offset + run_starts, buffer.bounds[text_idx])
        stops = offset + np.append(run_starts[1:], len(minimizers))
        stops = np.minimum(stops, buffer.bounds[text_idx + 1] - min_length)
        text_idx, anchors, starts, stops = (
            a[stops > starts] for a in (text_idx, anchors, starts, stops)
        )

        locations = np.empty(len(text_idx), LOCATION_DTYPE)
        locations["start"] = starts - buffer.bounds[text_idx]
        locations["length"] = stops - starts + min_length - 1
        locations["pivot"] = offset + anchors - starts
        first_indices = np.flatnonzero(
            ~_flag_consecutive_duplicates(
                buffer.bytes, starts, stops, locations, hashes[anchors]
            )
        )
        copies = np.diff(first_indices, append=len(text_idx))
        yield Excerpts(
            text_idx[first_indices],
            hashes[anchors[first_indices]],
            locations[first_indices],
            copies,
        )


def find_recurring_slots(excerpts: list[bytes], min_length: int) -> np.ndarray:
    """Return the slots of candidate anchors that occur more than once in the excerpts."""
    buffer = TextBuffer(excerpts)
    anchor_length = _anchor_length(min_length)
    valid_positions = concat_ranges(
        buffer.bounds[:-1], np.diff(buffer.bounds) - anchor_length
    )
    hashes, counts = np.unique(
        sliding_hashes(buffer.raw, anchor_length)[valid_positions], return_counts=True
    )
    return _slots(hashes[counts > 1])


def _anchor_length(min_length: int) -> int:
    return min_length // 4


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_SLOTS - 1)


def _sliding_argmin(
    hashes: np.ndarray, is_common: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of each window's minimum hash by high bits, ranking common hashes last."""
    ranks = (hashes >> (33 + _POSITION_BITS)).astype(np.uint32) << _POSITION_BITS
    ranks |= is_common.astype(np.uint32) << 31
    ranks |= np.arange(len(hashes), dtype=np.uint32)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    return ranks & (2**_POSITION_BITS - 1)


def _flag_consecutive_duplicates(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    locations: np.ndarray,
    anchor_hashes: np.ndarray,
) -> np.ndarray:
    """Flag excerpts equal to the previous one. Periodic text would otherwise emit one per period."""
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[1:] = (starts[1:] == stops[:-1]) & (
        anchor_hashes[1:] == anchor_hashes[:-1]
    )
    for field in ("length", "pivot"):
        is_duplicate[1:] &= locations[field][1:] == locations[field][:-1]

    runs = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
        -1, 2
    )
    for first, stop in runs.tolist():
        period = starts[first] - starts[first - 1]
        length = int(locations["length"][first])
        begin = starts[first]
        end = starts[stop - 1] + length
        mismatches = begin + np.flatnonzero(
            data[begin:end] != data[begin - period : end - period]
        )
        excerpt_starts = starts[first:stop]
        is_duplicate[first:stop] = mismatches.searchsorted(
            excerpt_starts
        ) == mismatches.searchsorted(excerpt_starts + length)
    return is_duplicate
