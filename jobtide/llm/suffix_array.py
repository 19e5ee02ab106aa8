"""Find maximal repeats with a stack-based scan of an enhanced suffix array's LCP intervals.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
The array here is sparse: it holds only the suffixes that start at an anchor. An LCP (longest common
prefix) interval whose suffixes are all preceded by the same byte is therefore extended to the left
until they differ, whereas a full array would contain that longer repeat as a separate interval.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Repeat(NamedTuple):
    """A substring extending `before` bytes left and `after` bytes right of each member's start."""

    before: int
    after: int
    members: list[int]


def find_maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[Repeat]:
    """Yield each repeat of at least `min_length` around the suffix starts, with all occurrences.

    `left_contexts` holds the bytes preceding each suffix, reversed. Each repeat is maximal:
    extending it by one byte in either direction would lose an occurrence.
    """
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sorted_suffixes = [suffixes[member] for member in suffix_array]
    contexts = [left_contexts[member] for member in suffix_array]
    for depth, first, stop in common_prefix_intervals(sorted_suffixes):
        min_extension = max(min_length - depth, 0)
        ranks_by_extension = defaultdict(list)
        for rank in range(first, stop):
            ranks_by_extension[contexts[rank][:min_extension]].append(rank)

        for extension, ranks in ranks_by_extension.items():
            if len(extension) < min_extension or not _is_branching(
                sorted_suffixes, ranks, depth
            ):
                continue
            ranks.sort(key=contexts.__getitem__)
            for left_depth, start, end in common_prefix_intervals(
                [contexts[rank] for rank in ranks]
            ):
                left_diverse = ranks[start:end]
                if _is_branching(sorted_suffixes, left_diverse, depth):
                    yield Repeat(
                        left_depth, depth, [suffix_array[rank] for rank in left_diverse]
                    )


def common_prefix_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield (depth, start, stop) for each node of the LCP interval tree, in post-order."""
    lcp_array = [*map(_common_prefix_length, sorted_strings, sorted_strings[1:]), -1]
    stack = [(-1, 0)]
    for rank, depth in enumerate(lcp_array):
        start = rank
        while depth < stack[-1][0]:
            interval_depth, start = stack.pop()
            yield interval_depth, start, rank + 1
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _is_branching(
    sorted_suffixes: Sequence[bytes], ranks: list[int], depth: int
) -> bool:
    """Return whether the suffixes at `ranks` span at least two children of their interval."""
    if len(ranks) < 2:
        return False
    lowest = sorted_suffixes[min(ranks)]
    highest = sorted_suffixes[max(ranks)]
    return len(lowest) == depth or lowest[depth] != highest[depth]


def _common_prefix_length(a: bytes, b: bytes) -> int:
    if b.startswith(a):
        return len(a)
    length = min(len(a), len(b))
    differing_bits = (
        int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    ).bit_length()
    return length - (differing_bits + 7) // 8
