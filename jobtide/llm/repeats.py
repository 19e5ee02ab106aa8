"""Exact substring deduplication: find and remove passages that are repeated in a corpus.

Texts are split into anchored excerpts (see `excerpts`). Only their positions are shuffled at first,
since an excerpt with a unique anchor cannot contain a repeat. The remaining excerpts are fetched
and grouped by anchor. Each bucket is a contiguous range of the corpus's suffix array, which a task
sorts and scans (see `suffix_array`).

To limit skew, anchor selection avoids substrings of frequent passages where possible. Anchors that
are still hot are salted, splitting their buckets into slices. A window can then be unique in its
slice but recur in another, so 128-bit fingerprints of distinct windows are also compared across
slices. There are few such windows, since they consist entirely of common substrings.
"""

import hashlib
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.llm.excerpts import (
    MIN_LENGTHS,
    LOCATION_DTYPE,
    NUM_SLOTS,
    find_excerpts,
    find_recurring_slots,
)
from jobtide.llm.frames import (
    ROW_KEY,
    struct_excluding,
    find_hot_keys,
    row_key,
    utf8_bytes,
)
from jobtide.llm.suffix_array import Repeat, find_maximal_repeats
from jobtide.llm.texts import TextBuffer, blocks, owners, concat_ranges, sliding_hashes
from jobtide.operators.batches import Batches, map_batches, records
from jobtide.operators.scale import top_n_per_key
from jobtide.sources.scratch import materialize

MIN_LENGTH = 200

# Sample one in N documents to detect hot anchors. This affects performance only, not results.
_SAMPLE_EVERY = 16
MIN_SAMPLED_PER_SLICE = 8
# Number of excerpts sampled per hot anchor to find the common substrings around it.
_WITNESSES = 256

_BATCH_ROWS = 50_000
_FOUND = [
    "print_high",
    "print_low",
    "status",
    *ROW_KEY,
    "start",
    "length",
    "period",
    "copies",
]
# `status` values: a confirmed repeat, a window unique in its slice, or one repeated in its slice.
_REPEAT, _LONE_WINDOW, _REPEATED_WINDOW = range(3)


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never span documents. All
    occurrences are removed, including every copy in duplicate rows. The text column is replaced by
    `n_bytes`, `removed` (the `start` and `end` of each merged span) and `kept` (remaining bytes).
    With `whole_characters`, partially covered characters are retained, so `kept` is valid UTF-8.

    Null text is treated as empty. Ids may be null or duplicated. All rows and other columns are
    preserved; existing columns with the three output names are overwritten.
    """
    result_schema = StructType.fromDDL(
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    passthrough = struct_excluding(documents, text_column, *result_schema.names)
    # Both joins with the texts read the same columns, so Spark shuffles them only once.
    texts = _select_keyed_texts(documents, id_column, text_column, passthrough)

    end = F.col("start") + (F.col("copies") - 1) * F.col("period") + F.col("length")
    spans = (
        _find_occurrences(texts, min_length, _iter_covered_spans)
        .groupBy(*ROW_KEY)
        .agg(F.flatten(F.collect_set(F.array("start", end))).alias("spans"))
    )
    arrow_schema = to_arrow_schema(result_schema)

    def clean_batches(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for block in blocks(batch["text"]):
                rows = batch[offset : offset + len(block)]
                offset = offset + len(block)
                pairs = zip(
                    block, rows["spans"].to_numpy(zero_copy_only=False), strict=True
                )
                columns = zip(
                    *(_remove_spans(*row, whole_characters) for row in pairs),
                    strict=True,
                )
                results = pa.record_batch(list(columns), arrow_schema)
                yield results.add_column(0, "document", rows["document"])

    schema = StructType([texts.schema["document"], *result_schema])
    cleaned = map_batches(texts.join(spans, ROW_KEY, "left"), clean_batches, schema)
    return cleaned.select("document.*", *result_schema.names)


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least `min_length` bytes.

    Returns `repeat_id` (a hash of the repeat's bytes), its `length`, the document id and the
    `start` offset. In periodic text, one row represents `copies` occurrences, `period` bytes apart.

    Repeats are maximal only within their excerpts, so a long repeat is reported as a chain of
    overlapping groups. An occurrence that is unique in a slice of a hot anchor is reported per
    window instead, with one match from each other slice. Nulls and duplicate rows are handled as in
    `remove_repeats`, which removes exactly the bytes that these occurrences cover.
    """
    texts = _select_keyed_texts(documents, id_column, text_column, F.col(id_column))
    hex_parts = (F.lpad(F.hex(half), 16, "0") for half in ("print_high", "print_low"))
    return (
        _find_occurrences(texts, min_length, _groups)
        .join(texts.drop("text").distinct(), ROW_KEY)
        .select(
            F.lower(F.concat(*hex_parts)).alias("repeat_id"),
            "length",
            F.col("document").alias(id_column),
            *("start", "period", "copies"),
        )
    )


class _AnchorBucket:
    """The distinct excerpts of one anchor, with their `places` (row key, start, copy count)."""

    def __init__(self, rows: Iterable[tuple], min_length: int) -> None:
        places_by_excerpt = defaultdict(list)
        for row in rows:
            places_by_excerpt[row[2:4]].append(row[4:])
        self.min_length = min_length
        self.excerpts = list(places_by_excerpt)
        self.places = list(places_by_excerpt.values())
        self.recurs = [len(places) > 1 or places[0][-1] > 1 for places in self.places]

    def repeats(self) -> Iterator[Repeat]:
        """Yield the maximal repeats. Recurring excerpts are added twice so they self-match."""
        indices = [i for i, recurs in enumerate(self.recurs) for _ in range(1 + recurs)]
        excerpts = [self.excerpts[i] for i in indices]
        suffixes = [data[pivot:] for data, pivot in excerpts]
        left_contexts = [data[:pivot][::-1] for data, pivot in excerpts]
        for before, after, members in find_maximal_repeats(
            suffixes, left_contexts, self.min_length
        ):
            yield Repeat(before, after, list({indices[member] for member in members}))

    def rows(
        self, fingerprint: tuple, excerpt_id: int, before: int, after: int
    ) -> list[tuple]:
        """Build one row per excerpt location for the given span around the anchor."""
        data, pivot = self.excerpts[excerpt_id]
        length_and_period = before + after, len(data) - self.min_length + 1
        return [
            (
                *fingerprint,
                _REPEAT,
                id_key,
                text_key,
                start + pivot - before,
                *length_and_period,
                copies,
            )
            for id_key, text_key, start, copies in self.places[excerpt_id]
        ]

    def distinct_windows(self) -> Iterator[np.ndarray]:
        """Yield one occurrence of each distinct window, deduplicated per block of excerpts."""
        offset = 0
        for block in blocks(pa.array([data for data, _ in self.excerpts])):
            buffer, block_slice = TextBuffer(block), slice(offset, offset + len(block))
            offset += len(block)
            counts = np.diff(buffer.bounds) - self.min_length
            positions, excerpt_ids = concat_ranges(buffer.bounds[:-1], counts), owners(
                counts
            )
            high, low = (
                sliding_hashes(buffer.raw, self.min_length, seed)[positions]
                for seed in (1, 2)
            )
            _, first_indices, frequencies = np.unique(
                high, return_index=True, return_counts=True
            )

            positions, excerpt_ids = (
                positions[first_indices],
                excerpt_ids[first_indices],
            )
            recurs = (frequencies > 1) | np.array(self.recurs[block_slice])[excerpt_ids]
            places = np.array([places[0] for places in self.places[block_slice]])[
                excerpt_ids
            ]
            id_key, text_key, start, _ = places.T
            columns = np.broadcast_arrays(
                *(half[first_indices].view(np.int64) for half in (high, low)),
                np.where(recurs, _REPEATED_WINDOW, _LONE_WINDOW),
                *(
                    id_key,
                    text_key,
                    start + positions - buffer.bounds[excerpt_ids],
                    self.min_length,
                    0,
                    1,
                ),
            )
            yield np.column_stack(columns)


def _groups(bucket: _AnchorBucket) -> Iterator[list[tuple]]:
    """Yield all occurrences of each repeat, tagged with its fingerprint."""
    for before, after, members in bucket.repeats():
        data, pivot = bucket.excerpts[members[0]]
        digest = hashlib.blake2b(
            data[pivot - before : pivot + after], digest_size=16
        ).digest()
        for member in members:
            yield bucket.rows(struct.unpack(">qq", digest), member, before, after)


def _iter_covered_spans(bucket: _AnchorBucket) -> Iterator[list[tuple]]:
    """Merge each excerpt's repeats into a single span, since they all overlap at the anchor."""
    extents: dict[int, tuple[int, int]] = {}
    for before, after, members in bucket.repeats():
        for member in members:
            current = extents.get(member, (0, 0))
            extents[member] = max(before, current[0]), max(after, current[1])
    return (bucket.rows((0, 0), member, *extent) for member, extent in extents.items())


def _select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str, payload: Column
) -> DataFrame:
    key = row_key(id_column, text_column)
    return documents.select(
        *key, utf8_bytes(text_column).alias("text"), payload.alias("document")
    )


def _find_occurrences(
    texts: DataFrame,
    min_length: int,
    process_bucket: Callable[[_AnchorBucket], Iterator[list[tuple]]],
) -> DataFrame:
    """Apply `process_bucket` to each bucket, and add the windows that recur only across slices."""
    if min_length not in MIN_LENGTHS:
        raise ValueError(
            f"min_length must be from {MIN_LENGTHS[0]} to {MIN_LENGTHS[-1]}"
        )

    def scan_buckets(batches: Batches) -> Batches:
        pending_rows = []
        for (_, slice_id), rows in groupby(records(batches), itemgetter(0, 1)):
            bucket = _AnchorBucket(rows, min_length)
            if slice_id:
                yield from map(_to_record_batch, bucket.distinct_windows())
            for occurrences in process_bucket(bucket):
                pending_rows += occurrences
                if len(pending_rows) >= _BATCH_ROWS:
                    yield _to_record_batch(pending_rows)
                    pending_rows = []
        yield _to_record_batch(pending_rows)

    bucket_key = ["anchor", "slice"]
    buckets = _find_shared_excerpts(texts, min_length).repartition(*bucket_key)
    schema = ", ".join(f"{name} long" for name in _FOUND)
    candidates = map_batches(
        buckets.sortWithinPartitions(*bucket_key), scan_buckets, schema
    )

    is_repeat = F.col("status") == _REPEAT
    salt = F.when(is_repeat, F.hash(*ROW_KEY, F.shiftright("start", 12)))
    by_fingerprint = Window.partitionBy("print_high", "print_low", salt)
    recurs_across_slices = F.max(F.col("status") == _LONE_WINDOW).over(
        by_fingerprint
    ) & (F.count("*").over(by_fingerprint) > 1)
    return candidates.withColumn("rescued", recurs_across_slices).where(
        is_repeat | F.col("rescued")
    )


def _find_shared_excerpts(texts: DataFrame, min_length: int) -> DataFrame:
    """Fetch the bytes of excerpts whose anchor recurs. `slice` is 0 unless the anchor is hot."""
    in_sample = F.pmod(F.xxhash64(*ROW_KEY), F.lit(_SAMPLE_EVERY)) == 0
    sample = materialize(texts.drop("document").where(in_sample))
    common_bitmap = _build_common_string_bitmap(sample, min_length)
    hot_anchors = find_hot_keys(
        _find_anchors(sample, min_length, common_bitmap),
        "anchor",
        MIN_SAMPLED_PER_SLICE,
    )
    slice_id = F.coalesce(
        1 + F.pmod(F.xxhash64(*ROW_KEY, "place"), F.col("slices")), F.lit(0)
    )
    places = (
        _find_anchors(texts, min_length, common_bitmap)
        .join(hot_anchors, "anchor", "left")
        .withColumn("slice", slice_id)
        .withColumn(
            "times", F.sum("copies").over(Window.partitionBy("anchor", "slice"))
        )
        .where((F.col("times") > 1) | (F.col("slice") > 0))
    )
    return _with_excerpt_bytes(places, texts)


def _build_common_string_bitmap(sample: DataFrame, min_length: int) -> np.ndarray:
    """Build a bitmap of `NUM_SLOTS` bits marking the substrings that recur around hot anchors."""
    is_common = np.zeros(NUM_SLOTS, bool)
    anchors = _find_anchors(sample, min_length, np.packbits(is_common))
    hot_excerpts = anchors.join(
        find_hot_keys(anchors, "anchor", MIN_SAMPLED_PER_SLICE), "anchor"
    )
    sampled_excerpts = top_n_per_key(
        hot_excerpts, ["anchor"], [F.xxhash64(*ROW_KEY, "place")], _WITNESSES
    )
    by_anchor = (
        _with_excerpt_bytes(
            sampled_excerpts.withColumn("slice", F.lit(0).cast("long")), sample
        )
        .groupBy("anchor")
        .agg(F.collect_list("data").alias("excerpts"))
    )

    def find_common_slots(batches: Batches) -> Batches:
        for _, excerpts in records(batches):
            yield pa.record_batch({"slot": find_recurring_slots(excerpts, min_length)})

    slots = map_batches(by_anchor, find_common_slots, "slot long").distinct()
    is_common[slots.toArrow()["slot"].to_numpy()] = True
    return np.packbits(is_common)


def _with_excerpt_bytes(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `places` to their texts to get each excerpt's `data`, `start` and anchor `pivot`."""
    excerpt = F.struct("anchor", "slice", "place", "copies")
    by_text = places.groupBy(*ROW_KEY).agg(F.collect_set(excerpt).alias("wanted"))

    def extract_excerpts(batches: Batches) -> Batches:
        for batch in batches:
            excerpts = batch["wanted"].flatten()
            parents = pc.list_parent_indices(batch["wanted"])
            full_texts = batch["text"].to_pylist()
            for offset in range(0, len(excerpts), _BATCH_ROWS):
                chunk, row_indices = excerpts.slice(offset, _BATCH_ROWS), parents.slice(
                    offset, _BATCH_ROWS
                )
                place = chunk.field("place").to_numpy().view(LOCATION_DTYPE)
                spans = zip(
                    row_indices.to_numpy().tolist(), place.tolist(), strict=True
                )
                data = [
                    full_texts[i][start : start + length]
                    for i, (start, length, _) in spans
                ]
                yield pa.record_batch(
                    {name: chunk.field(name) for name in ("anchor", "slice")}
                    | {
                        "data": pa.array(data, pa.binary()),
                        "pivot": place["pivot"].astype("i8"),
                    }
                    | {name: batch[name].take(row_indices) for name in ROW_KEY}
                    | {
                        "start": place["start"].astype("i8"),
                        "copies": chunk.field("copies"),
                    }
                )

    return map_batches(
        texts.join(by_text, ROW_KEY),
        extract_excerpts,
        "anchor long, slice long, data binary, pivot long, id_key long, text_key long, start long,"
        " copies long",
    )


def _find_anchors(
    texts: DataFrame, min_length: int, common_bitmap: np.ndarray
) -> DataFrame:
    def locate_anchors(batches: Batches) -> Batches:
        is_common = np.unpackbits(common_bitmap).view(bool)
        for batch in batches:
            offset = 0
            for block in blocks(batch["text"]):
                for text_ids, anchor, place, copies in find_excerpts(
                    block, min_length, is_common
                ):
                    yield pa.record_batch(
                        {name: batch[name].take(offset + text_ids) for name in ROW_KEY}
                        | {
                            "anchor": anchor.view("i8"),
                            "place": place.view("i8"),
                            "copies": copies,
                        }
                    )
                offset += len(block)

    schema = "id_key long, text_key long, anchor long, place long, copies long"
    return map_batches(texts.drop("document"), locate_anchors, schema)


def _to_record_batch(rows: np.ndarray | list[tuple]) -> pa.RecordBatch:
    columns = np.asarray(rows, np.int64).reshape(-1, len(_FOUND)).T
    return pa.record_batch(list(np.ascontiguousarray(columns)), _FOUND)


def _remove_spans(
    text: bytes, spans: np.ndarray | None, whole_characters: bool
) -> tuple:
    """Return the text's length, the merged spans and the remaining bytes.

    `spans` is a flat array of alternating start and end offsets.
    """
    if spans is None:
        return len(text), [], text
    starts = np.sort(spans[::2])
    ends = np.sort(spans[1::2])
    gaps = starts[1:] > ends[:-1]
    merged_spans = np.column_stack(
        [starts[np.append(True, gaps)], ends[np.append(gaps, True)]]
    )

    removed, kept, offset = [], [], 0
    for start, end in merged_spans.tolist():
        while whole_characters and start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while whole_characters and start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        removed.append((start, end))
        kept.append(text[offset:start])
        offset = end
    return len(text), removed, b"".join([*kept, text[offset:]])
