"""Format conversation turns as training text with a loss mask."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.texts import BLOCK_BYTES, run_offsets, concat_ranges
from jobtide.operators.batches import Batches, map_batches, map_records

TURNS_PER_PART = 1024

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders each turn as `turn_start`, role, `header_end`, text, `turn_end`.

    These markers and the `reserved` strings are escaped in roles and texts: a backslash is inserted
    after their first character, as in `<\/s>`, and backslashes are doubled. This prevents turn
    injection and is reversible. The loss mask covers the texts of `trained_roles`, plus their
    `turn_end` if `train_on_end` is set.
    """

    turn_start: str = "<|turn|>"
    header_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        suffix_chars = "".join(control[1:] for control in self.controls)
        if any(
            a[0] in suffix_chars or b.startswith(a)
            for a, b in permutations(self.controls, 2)
        ):
            raise ValueError("control strings must not be able to overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (self.turn_start, self.header_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes. Null becomes an empty string."""
        text = F.coalesce(text.cast("string"), F.lit(""))
        for control in (_ESCAPE, *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, text = turn.removeprefix(self.turn_start).split(self.header_end)
            yield unescape(role), unescape(text)


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns `conv_id`, `section`, `part`, `whole`, `formatted` and `loss_spans`, the start and end
    code point offsets of each span to train on. Conversations are partitioned into sections of
    `turns_per_part` turn numbers, and sections are split into parts of at most that many rows.
    Concatenating by section and part gives the full conversation. A typical conversation fits in
    the first part of section 0, which is then flagged as `whole`.

    A null text or role is treated as empty, null turns sort last, and null ids form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Empty
    input produces empty output.
    """
    section = F.coalesce(
        F.expr(f"turn div {turns_per_part}"), F.lit(np.iinfo(np.int64).max)
    )
    turn_order = [
        F.col("turn").asc_nulls_last(),
        F.asc_nulls_last("role"),
        F.asc_nulls_last("text"),
    ]
    sectioned = turns.select(
        "conv_id", section.alias("section"), "turn", "role", "text"
    )
    # A sentinel row, sorted last in section 0, signals that other sections exist without a join.
    sentinels = sectioned.filter(F.col("section") != 0).select("conv_id").distinct()
    sentinels = sentinels.withColumns({"section": F.lit(0), "note": F.lit(True)})
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "note", *turn_order
    )
    full_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_only_section = (F.col("section") == 0) & (F.count("note").over(full_window) == 0)
    is_whole = is_only_section & (F.count("*").over(full_window) <= turns_per_part)
    prepared = (
        sectioned.unionByName(sentinels, allowMissingColumns=True)
        .withColumns(
            {"position": F.row_number().over(section_window) - 1, "whole": is_whole}
        )
        .filter(F.col("note").isNull())
        .sortWithinPartitions("conv_id", "section", "note", *turn_order)
        .select(
            "conv_id",
            "section",
            F.expr(f"position div {turns_per_part}").alias("part"),
            "whole",
            (F.col("position") % turns_per_part == 0).alias("opens"),
            F.col("role")
            .isin(*template.trained_roles)
            .eqNullSafe(True)
            .alias("trained"),
            template.escape(F.col("role")).alias("role"),
            template.escape(F.col("text")).alias("text"),
        )
    )

    def render_batches(batches: Batches) -> Batches:
        return (_render_turns(batch, template) for batch in _rebatch_by_part(batches))

    return map_batches(
        prepared,
        render_batches,
        f"conv_id {_id_type(turns)}, section long, part long, whole boolean, formatted string,"
        " loss_spans array<struct<start: long, end: long>>",
    )


def audit_round_trip(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and checksum their contents to audit a template.

    `turns_sha256` covers each turn's role and text, both newline-terminated. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Conversations flagged as `whole` are
    hashed without a shuffle. Hashing is sequential, so the parts of any other conversation are
    streamed through a single task.
    """

    def compute_checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    split_parts = formatted.filter(~F.col("whole")).repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions("conv_id", "section", "part")
    return map_records(
        formatted.filter("whole")
        .union(sorted_parts)
        .select("conv_id", "formatted", "loss_spans"),
        compute_checksums,
        f"conv_id {_id_type(formatted)}, n_turns long, turns_sha256 string, loss_chars long,"
        " loss_sha256 string, formatted_chars long",
    )


def _id_type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def _rebatch_by_part(batches: Batches) -> Batches:
    """Regroup turns into small batches aligned to part boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        part_starts = np.flatnonzero(batch["opens"])
        block_ids = (
            run_offsets(pc.binary_length(batch["text"]).to_numpy())[part_starts]
            // BLOCK_BYTES
        )
        offset = 0
        for boundary in part_starts[np.diff(block_ids, prepend=-1) > 0]:
            if pending or boundary > offset:
                yield pa.concat_batches([*pending, batch[offset:boundary]])
            pending, offset = [], boundary
        pending.append(batch[offset:])
    if pending:
        yield pa.concat_batches(pending)


def _render_turns(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Render turns into one formatted string and its loss spans per part.

    The five segments of every turn are scattered into a single buffer, one column at a time.
    """
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        turns["role"],
        pa.repeat(template.header_end, len(turns)),
        turns["text"],
        pa.repeat(template.turn_end, len(turns)),
    ]
    num_segments, text_segment_idx = len(segments), 3
    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = run_offsets(byte_lengths.ravel())
    char_offsets = run_offsets(
        np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
    )

    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        target[concat_ranges(byte_offsets[i:-1:num_segments], byte_lengths[:, i])] = (
            _string_bytes(segment)
        )

    part_starts = np.flatnonzero(turns["opens"])
    part_bounds = np.append(part_starts, len(turns))
    string_offsets = pa.py_buffer(byte_offsets[num_segments * part_bounds])
    formatted = pa.LargeStringArray.from_buffers(
        len(part_starts), string_offsets, buffer
    )

    trained_rows = np.flatnonzero(turns["trained"])
    loss_segments = num_segments * trained_rows + text_segment_idx
    part_char_offsets = np.repeat(
        char_offsets[num_segments * part_starts], np.diff(part_bounds)
    )[trained_rows]
    spans = [
        char_offsets[idx] - part_char_offsets
        for idx in (loss_segments, loss_segments + 1 + template.train_on_end)
    ]
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(trained_rows, part_bounds),
        pa.StructArray.from_arrays(spans, ["start", "end"]),
    )
    return (
        turns.select(["conv_id", "section", "part", "whole"])
        .take(part_starts)
        .append_column("formatted", formatted.cast(pa.string()))
        .append_column("loss_spans", loss_spans)
    )


def _string_bytes(strings: pa.Array) -> np.ndarray:
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]
