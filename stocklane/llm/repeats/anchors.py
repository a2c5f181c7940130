"""Split a text into fragments around content-defined anchors (winnowing; Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 16


class Fragment(NamedTuple):
    """A run of consecutive windows that share one anchor, located ``pivot`` bytes after ``start``."""

    start: int
    length: int
    pivot: int
    anchor: int
    digest: bytes


class Fragmenter:
    """Anchors each window of ``min_length`` bytes at its leftmost minimum-hash substring of ``anchor_length`` bytes.

    The hash only determines fragment boundaries. A collision costs an extra comparison but never changes the result.
    """

    def __init__(self, min_length: int, anchor_length: int):
        self._min_length = min_length
        self._anchor_length = anchor_length
        buffer_size = _WINDOWS_PER_BATCH + min_length
        self._powers = np.cumprod(np.full(buffer_size, _HASH_MULTIPLIER, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(buffer_size, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        self._positions = np.arange(buffer_size, dtype=np.int64)
        self._position_mask = (1 << buffer_size.bit_length()) - 1

    def fragments(self, text: bytes) -> Iterator[Fragment]:
        """Yield the fragments in order. Each window belongs to exactly one; a text shorter than a window has none."""
        n_windows = len(text) - self._min_length + 1
        current_run = None
        for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
            for run in self._runs(text, offset):
                if current_run and current_run[1] != run[1]:
                    yield self._fragment(text, *current_run, next_window=run[0])
                    current_run = None
                current_run = current_run or run
        if current_run:
            yield self._fragment(text, *current_run, next_window=n_windows)

    def _fragment(
        self,
        text: bytes,
        start: int,
        anchor_pos: int,
        anchor_hash: int,
        next_window: int,
    ) -> Fragment:
        content = text[start : next_window - 1 + self._min_length]
        return Fragment(
            start,
            len(content),
            anchor_pos - start,
            anchor_hash,
            blake2b(content, digest_size=16).digest(),
        )

    def _runs(self, text: bytes, offset: int) -> Iterator[tuple[int, int, int]]:
        """Return (start, anchor position, anchor hash) for each run in the batch of windows starting at ``offset``."""
        data = np.frombuffer(
            text[offset : offset + _WINDOWS_PER_BATCH + self._min_length - 1], np.uint8
        )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=prefix_sums[1:])
        count = len(data) - self._anchor_length + 1
        hashes = (
            (prefix_sums[self._anchor_length :] - prefix_sums[:count])
            * self._inverse_powers[:count]
        ).view(np.int64)

        window_minima = (hashes & ~self._position_mask) | self._positions[:count]
        width = 1
        hashes_per_window = self._min_length - self._anchor_length + 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
            width += step

        run_starts = np.concatenate(
            [[0], np.flatnonzero(window_minima[1:] != window_minima[:-1]) + 1]
        )
        anchor_positions = window_minima[run_starts] & self._position_mask
        return zip(
            (run_starts + offset).tolist(),
            (anchor_positions + offset).tolist(),
            hashes[anchor_positions].tolist(),
        )
