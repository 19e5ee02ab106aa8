"""Tokenize documents into pieces of token ids, using a `tokenizers` library tokenizer file."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from jobtide.llm.frames import utf8_bytes
from jobtide.llm.texts import (
    TextBuffer,
    Spans,
    blocks,
    run_offsets,
    owners,
    concat_ranges,
    run_sums,
)
from jobtide.operators.batches import Batches, map_batches

# Token cache size per Python worker: about 90 MB when full.
CACHE_SLOTS = 2**22
CACHE_IDS = 2**23

_TOKEN_ID = np.dtype("<u4")
_PUNCTUATION = b".,;:!?"
# Sample text that detects tokenizers that use context across whitespace or punctuation.
_PROBE = "One two  three,\tfour.\n\nFive;six: it's 78!? café \N{COMBINING TILDE}a... end ".encode()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of up to `max_tokens` ids.

    Returns the id column, `start`, `length`, `doc_tokens`, and `ids` as little-endian unsigned
    32-bit integers. A null or empty text produces only `end_id`. Rows with null or duplicate ids
    are processed normally, and other columns are ignored. The tokenizer file is read only on the
    driver.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            encoder = _get_encoder(definition.value)
            row_offset = 0
            for block in blocks(batch["text"]):
                ids, lengths = encoder.encode(block)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield _split_into_pieces(
                    batch["id"][row_offset:], ids, lengths + 1, max_tokens
                )
                row_offset += len(block)

    texts = documents.select(
        documents[id_column].alias("id"), utf8_bytes(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word and encodes only cache misses.

    Per-word encoding gives the same ids as long as the tokenizer drops whitespace and splits off
    punctuation. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(
            CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(CACHE_IDS, _TOKEN_ID)
        self._used = 0
        self.by_word = np.array_equal(
            self._by_word([_PROBE])[0], self._whole([_PROBE])[0]
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts, without adding special tokens."""
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts]
        encoded = []
        for start in range(0, len(strings), 1024):
            batch = strings[start : start + 1024]
            encoded += (
                e.ids for e in self._tokenizer.encode_batch_fast(batch, False, False)
            )
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), _TOKEN_ID), lengths

    def _by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._used > CACHE_IDS * 0.9:
            self._slots["hash"], self._used = 0, 0
        buffer = TextBuffer(texts)
        starts, ends = _pretokenize(buffer)
        hashes = buffer.hashes(starts, ends)
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            starts[unique_misses].tolist(), ends[unique_misses].tolist(), strict=True
        )
        new_entries = self._remember(
            new_hashes, *self._whole([buffer.raw[a:b] for a, b in spans])
        )
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )

        counts = entries["count"].astype(np.int64)
        return self._ids.take(concat_ranges(entries["start"], counts)), run_sums(
            counts, buffer.count(starts)
        )

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["count"] = hashes, counts
        entries["start"] = self._used + run_offsets(counts)[:-1]
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> CachingEncoder:
    """Return the worker's cached encoder, single-threaded by default as Spark uses every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _pretokenize(buffer: TextBuffer) -> Spans:
    """Return word spans, split further wherever punctuation follows an ASCII letter."""
    is_punct = np.logical_or.reduce([buffer.bytes == char for char in _PUNCTUATION])
    punct_offsets = np.flatnonzero(is_punct)
    splits = punct_offsets[
        (buffer.bytes[punct_offsets - 1] | 0x20) - np.uint8(ord("a")) < 26
    ]
    starts, ends = (
        np.sort(np.append(bounds, splits), kind="stable") for bounds in buffer.words()
    )
    return starts, ends


def _split_into_pieces(
    document_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // max_tokens)
    doc_indices = owners(piece_counts)
    starts = max_tokens * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * run_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "id": document_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
        }
    )
