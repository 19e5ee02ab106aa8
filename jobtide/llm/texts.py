"""Vectorised NumPy helpers for locating and hashing words and lines in blocks of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 256 * 1024
BLOCK_ROWS = 4096

# Constants from the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

Spans = tuple[np.ndarray, np.ndarray]


def blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """Split a binary column into small blocks of whole texts.

    Nulls are treated as empty, and an oversized text gets its own block.
    """
    block: list[bytes] = []
    size = 0
    for value in column:
        text = value.as_py() or b""
        if block and (size + len(text) > BLOCK_BYTES or len(block) == BLOCK_ROWS):
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


class TextBuffer:
    """Newline-terminated texts concatenated into one buffer. Text `n` starts at `bounds[n]`."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.raw = b"\n".join([*texts, b" " * 8])
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.bounds = run_offsets([len(text) + 1 for text in texts])

    def words(self) -> Spans:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        in_word = (self.bytes != 0x20) & (self.bytes - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def lines(self) -> Spans:
        """Return the start and end offsets of lines, excluding the newline."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return np.append(0, ends[:-1] + 1), ends

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions in each text. `positions` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index of each position. `positions` must be sorted ascending."""
        return owners(self.count(positions))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        chunks = _sliding_uint64_view(self.raw)
        lengths = ends - starts
        heads = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * HASH_MULTIPLIER)

        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tails = (
            chunks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += run_sums(
            mix64(mix64(tails) + offsets.view(np.uint64)), counts
        )
        return hashes


def sliding_hashes(raw: bytes, width: int, seed: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `width` bytes. Requires `width` >= 8."""
    hashes = mix64(
        _sliding_uint64_view(raw) + np.uint64(seed * int(HASH_MULTIPLIER) % 2**64)
    )
    covered = 8
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step]
        hashes = (left ^ (left >> 29)) * HASH_MULTIPLIER + hashes[step:]
        covered = covered + step
    return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each window of `size` consecutive 64-bit hashes into an n-gram hash."""
    ngrams = hashes
    for shift in range(1, size):
        ngrams = ngrams[:-1] * HASH_MULTIPLIER + hashes[shift:]
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values. Empty runs sum to 0."""
    totals = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(values, run_offsets(lengths)[:-1][non_empty])
    return totals


def _sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at every offset as a little-endian uint64."""
    return np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
