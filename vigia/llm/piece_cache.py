"""Token ids of texts, put together from those of their distinct pieces."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np


class PieceCache:
    """Keeps the token ids of pieces that were encoded before.

    Texts repeat their words far more often than they bring new ones. ``encode``
    is asked for unknown pieces only, many at once; ids of whole texts are then
    gathered from one array. Beyond ``limit`` pieces the cache starts afresh,
    which bounds its memory.
    """

    def __init__(self, encode: Callable[[list], list[np.ndarray]], limit: int = 300_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._place: dict[Hashable, int] = {}
        self._ids = np.empty(0, dtype=np.uint32)
        self._start, self._size = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def ids(self, texts: list[list]) -> list[np.ndarray]:
        """The ids of each text, given as the list of its pieces."""
        if len(self._place) > self._limit:
            self._clear()
        new = [p for p in dict.fromkeys(p for text in texts for p in text) if p not in self._place]
        if new:
            parts = self._encode(new)
            sizes = np.array([len(x) for x in parts], dtype=np.int64)
            self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(sizes) - sizes])
            self._size = np.concatenate([self._size, sizes])
            self._ids = np.concatenate([self._ids, *parts]).astype(np.uint32)
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new)), strict=True))
        counts = np.array([len(t) for t in texts], dtype=np.int64)
        at = np.fromiter((self._place[p] for text in texts for p in text), dtype=np.int64, count=int(counts.sum()))
        sizes = self._size[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        gathered = self._ids[np.arange(ends[-1]) + np.repeat(self._start[at] - ends[:-1], sizes)]
        return np.split(gathered, ends[np.cumsum(counts)[:-1]]) if texts else []
