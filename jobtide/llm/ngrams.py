"""Sparse text vectors built from hashed character and word n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from jobtide.llm.texts import (
    BLOCK_BYTES,
    TextBuffer,
    ngram_hashes,
    run_offsets,
    owners,
    run_sums,
)

FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS

# The first two primes of xxHash32.
_PRIMES = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


@dataclass(frozen=True)
class Vectors:
    """Sparse row vectors stored contiguously, with `sizes[n]` features and values in row `n`."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def weighted(self, weights: np.ndarray | None = None) -> "Vectors":
        """Scale counts to 1 + log(count), apply any feature weights, and L2-normalize each row."""
        values = 1 + np.log(self.values, dtype=np.float32)
        if weights is not None:
            values *= weights.take(self.features)
        values /= np.repeat(np.sqrt(run_sums(values * values, self.sizes)), self.sizes)
        return Vectors(self.sizes, self.features, values)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return run_sums(weights.take(self.features) * self.values, self.sizes)

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the features and values of each row."""
        splits = run_offsets(self.sizes)[1:-1]
        return list(
            zip(
                np.split(self.features, splits),
                np.split(self.values, splits),
                strict=True,
            )
        )


@dataclass(frozen=True)
class NGrams:
    """Feature hasher for character and word n-grams of the configured sizes."""

    character_sizes: tuple[int, ...]
    word_sizes: tuple[int, ...] = ()
    lower_case: bool = False

    def count(self, texts: list[bytes]) -> Vectors:
        """Count the n-grams in a block of whole texts by sorting (text index, feature) keys."""
        strings = [text.decode(errors="replace") for text in texts]
        if self.lower_case:
            strings = [string.lower() for string in strings]
        batches = chain(self._character_keys(strings), self._word_keys(strings))
        partials = [
            np.unique(keys, return_counts=True)
            for keys in _coalesce_key_batches(batches)
        ]
        keys, counts = map(np.concatenate, zip(*partials, strict=True))
        if len(partials) > 1:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
        row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        features = (keys & (FEATURES - 1)).view(np.int32)
        return Vectors(np.diff(keys.searchsorted(row_start_keys)), features, counts)

    def _character_keys(self, strings: list[str]) -> Iterator[np.ndarray]:
        padded = "".join(f" {string} " for string in strings)
        offsets = run_offsets([len(string) + 2 for string in strings])
        max_size = max(self.character_sizes)
        stride = 2 * BLOCK_BYTES
        for start in range(0, len(padded), stride):
            chunk = padded[start : start + stride + max_size - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            text_ids = owners(np.diff(np.clip(offsets - start, 0, len(chunk)))).astype(
                np.uint32
            )
            hashes = code_points * _PRIMES[0]
            for size in range(1, max_size + 1):
                if size in self.character_sizes:
                    yield _encode_keys(hashes[:stride], text_ids, size)
                if size < max_size:
                    hashes = (
                        (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[size:]
                    ) * _PRIMES[1]

    def _word_keys(self, strings: list[str]) -> Iterator[np.ndarray]:
        if not self.word_sizes:
            return
        buffer = TextBuffer([string.encode() for string in strings])
        starts, ends = buffer.words()
        hashes = buffer.hashes(starts, ends)
        text_ids = buffer.owners(starts).astype(np.uint32)
        for size in self.word_sizes:
            yield _encode_keys(
                (ngram_hashes(hashes, size) >> 32).astype(np.uint32), text_ids, size
            )


def _encode_keys(hashes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Pack each n-gram's text index (high bits) and feature index (low bits) into one key.

    N-grams that cross a text boundary are dropped.
    """
    start_ids = text[: len(hashes)]
    end_ids = text[size - 1 :][: len(hashes)]
    return ((start_ids << FEATURE_BITS) | (hashes >> (32 - FEATURE_BITS)))[
        start_ids == end_ids
    ]


def _coalesce_key_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge key batches into one array for a typical block, or several for a very long text."""
    buffer = [np.empty(0, np.uint32)]
    for keys in batches:
        if sum(map(len, buffer)) > 8 * BLOCK_BYTES:
            yield np.concatenate(buffer)
            buffer = []
        buffer.append(keys)
    yield np.concatenate(buffer)
