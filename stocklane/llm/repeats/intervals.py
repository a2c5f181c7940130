"""Find maximal repeats from the LCP intervals of a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Suffix(NamedTuple):
    """A distinct fragment, split at its anchor, that occurs ``copies`` times in the corpus."""

    anchor: int
    digest: bytes
    copies: int
    before: bytes
    after: bytes


class Repeat(NamedTuple):
    """A substring from ``left`` bytes before an anchor to ``right`` bytes after it, and all suffixes containing it."""

    left: int
    right: int
    members: list[Suffix]


def common_prefix(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return size - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order, using a single stack-based pass.

    A node ``(depth, start, end)`` means that exactly ``sorted_strings[start:end]`` share a prefix of ``depth``
    bytes, and that they do not all share the next byte.
    """
    stack: list[tuple[int, int]] = []
    for end, depth in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], start=1
    ):
        start = end - 1
        while stack and stack[-1][0] > depth:
            node_depth, start = stack.pop()
            yield node_depth, start, end
        if not stack or stack[-1][0] < depth:
            stack.append((depth, start))


def find_bucket_repeats(bucket: Sequence[Suffix], min_length: int) -> Iterator[Repeat]:
    """Yield every repeat of at least ``min_length`` bytes that is maximal within a bucket's fragments.

    The bucket must be sorted by ``after``, so each LCP interval is a right-maximal group. An anchor lies inside a
    repeat, not at its start, so the group is then extended to the left until the preceding bytes differ, as is each
    subgroup with a longer match. A subgroup contained in a single child interval is not right-maximal, and is
    handled by that child.
    """
    suffixes = [suffix for suffix in bucket for _ in range(min(suffix.copies, 2))]
    reversed_prefixes = [suffix.before[::-1] for suffix in suffixes]
    for right, start, end in iter_lcp_intervals([suffix.after for suffix in suffixes]):
        ranks = [
            rank
            for rank in range(start, end)
            if len(reversed_prefixes[rank]) + right >= min_length
        ]
        ranks.sort(key=reversed_prefixes.__getitem__)
        for left, low, high in iter_lcp_intervals(
            [reversed_prefixes[rank] for rank in ranks]
        ):
            if left + right >= min_length:
                subgroup = ranks[low:high]
                if (
                    common_prefix(
                        suffixes[min(subgroup)].after, suffixes[max(subgroup)].after
                    )
                    == right
                ):
                    yield Repeat(
                        left,
                        right,
                        list(
                            {
                                suffixes[rank].digest: suffixes[rank]
                                for rank in subgroup
                            }.values()
                        ),
                    )
