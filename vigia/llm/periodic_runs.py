"""Periodic runs in texts: stretches of words that repeat with one period, found with suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import mix64, prepare_workers

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SLICE_BYTES = 4_000_000


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``symbols``, whose last one occurs nowhere else.

    Returns the children by ``node * width + first symbol`` (``width`` is the
    largest symbol plus one), where each node's edge begins and ends in
    ``symbols``, and the suffix that ends in each node (-1 for inner nodes).
    """
    n, width = len(symbols), max(symbols) + 1
    children: dict[int, int] = {}
    first, last, link, suffix = [0], [0], [0], [-1]
    node = edge = depth = waiting = leaves = 0
    for i, c in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = i
            key = node * width + symbols[edge]
            below = children.get(key)
            if below is None:
                children[key] = len(first)
                above = node
            else:
                begin = first[below]
                size = min(last[below], i + 1) - begin
                if depth >= size:
                    edge, depth, node = edge + size, depth - size, below
                    continue
                if symbols[begin + depth] == c:
                    depth += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                above = len(first)
                first.append(begin)
                last.append(begin + depth)
                link.append(0)
                suffix.append(-1)
                children[key] = above
                first[below] = begin + depth
                children[above * width + symbols[begin + depth]] = below
                children[above * width + c] = len(first)
            first.append(i)
            last.append(n)
            link.append(0)
            suffix.append(leaves)
            leaves += 1
            if unlinked:
                link[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return children, first, last, suffix


class CommonExtensions:
    """Lengths of the longest common extensions of two positions, each in constant time.

    A tour through the suffix tree meets the suffixes in order; between two of
    them it comes up to their lowest common ancestor, whose depth is the length
    sought. A table of range minima over the tour answers any pair.
    """

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are positive; 0 is appended as their end."""
        text = [*symbols.tolist(), 0]
        self._children, self._first, self._last, self._suffix = suffix_tree(text)
        self._n, self._width = len(text), max(text) + 1
        order, lows = self._tour(False)
        self.rank = np.empty(self._n, dtype=np.int64)
        self.rank[order] = np.arange(self._n)
        self._minima = [np.array(lows, dtype=np.int32)]
        while 2 ** len(self._minima) <= self._n:
            low, half = self._minima[-1], 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(low[:-half], low[half:]))

    def _tour(self, backwards: bool) -> tuple[list[int], list[int]]:
        """Suffixes in ascending order, and the depth up to which each agrees with the one before it.

        ``backwards`` turns the order of the symbols around; the end stays first.
        """
        width, edges = self._width, np.fromiter(self._children, dtype=np.int64, count=len(self._children))
        below = np.fromiter(self._children.values(), dtype=np.int64, count=len(edges))
        parent, symbol = edges // width, edges % width
        symbol = np.where(backwards & (symbol > 0), width - symbol, symbol)
        below = below[np.lexsort((-symbol, parent))].tolist()
        starts = np.searchsorted(np.sort(parent), np.arange(len(self._first) + 1)).tolist()
        first, last, suffix = self._first, self._last, self._suffix
        order, lows, low = [], [], 0
        stack = [(0, 0, -1)]
        while stack:
            node, depth, came = stack.pop()
            if came >= 0:
                low = came
            if suffix[node] >= 0:
                order.append(suffix[node])
                lows.append(low)
                continue
            depth += last[node] - first[node]
            found = below[starts[node]:starts[node + 1]]
            stack += [(x, depth, depth) for x in found[:-1]]
            stack.append((found[-1], depth, -1))
        return order, lows

    def backwards_rank(self) -> np.ndarray:
        """Ranks of the suffixes when the order of the symbols is turned around."""
        rank = np.empty(self._n, dtype=np.int64)
        rank[self._tour(True)[0]] = np.arange(self._n)
        return rank

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from the positions ``a`` on equal those from the positions ``b`` on (``a`` differs from ``b``)."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._minima[k][low[at]], self._minima[k][high[at] - 2 ** k])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, the start of the next one that is smaller: where its longest Lyndon word ends."""
    ranks, out, waiting = rank.tolist(), [0] * len(rank), []
    for i, r in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > r:
            out[waiting.pop()] = i
        waiting.append(i)
    return np.array(out[:-1], dtype=np.int64)


def periodic_runs(symbols: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every maximal run that holds its smallest period twice or more.

    In one of the two orders of the symbols, a run holds the longest Lyndon word
    that starts at some position, one period long. So each such word is
    extended in both directions, with a tree of the text and one of its reversal.
    """
    n = len(symbols)
    if n < 2:
        return np.empty((0, 3), dtype=np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    onward, back = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    found = []
    for rank in (onward.rank, onward.backwards_rank()):
        i, j = np.arange(n), _next_smaller(rank)
        right = np.zeros(n, dtype=np.int64)
        right[j < n] = onward.lengths(i[j < n], j[j < n])
        left = np.zeros(n, dtype=np.int64)
        left[1:] = back.lengths(n - i[1:], n - j[1:])
        runs = np.stack([i - left, j + right - i + left, j - i], axis=1)
        found.append(runs[left + right >= j - i])
    return np.unique(np.concatenate(found), axis=0)


def _repeated_stretches(codes: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that windows which a text holds twice or more cover."""
    n = len(codes)
    if n < window:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    value = mix64(owner.astype(np.uint64), 1)[:n - window + 1]
    for k in range(window):
        value = mix64(value ^ codes[k:n - window + 1 + k].astype(np.uint64), k)
    value = np.where(owner[:n - window + 1] == owner[window - 1:], value, np.arange(len(value), dtype=np.uint64))
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    twice = np.zeros(len(value), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + window, -1)
    covered = np.cumsum(edge[:-1]) > 0
    first = covered & ~np.append(False, covered[:-1] & (owner[1:] == owner[:-1]))
    starts = np.flatnonzero(first)
    gone = np.flatnonzero(covered & ~np.append(covered[1:] & (owner[1:] == owner[:-1]), False))
    return starts, gone + 1


def _collapse(texts: pa.Array, min_length: int) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(words, "")
    words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_words = np.bincount(owner, minlength=len(texts))
    begin = np.cumsum(n_words) - n_words
    found = [np.empty((0, 3), dtype=np.int64)]
    for a, b in zip(*_repeated_stretches(codes, owner, max(1, min_length // 2)), strict=True):
        if b - a >= min_length:
            runs = periodic_runs(codes[a:b])
            found.append(runs[runs[:, 1] >= min_length] + [a, 0, 0])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    edge = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edge[:-1]) == 0
    left = np.bincount(owner[kept], minlength=len(texts))
    of = owner[runs[:, 0]]
    runs[:, 0] -= begin[of]
    cells = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields=list(RUN))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))]).astype(np.int32)
    word_offsets = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
    rest = pa.ListArray.from_arrays(pa.array(word_offsets), words.filter(pa.array(kept)))
    return [pa.array(n_words), pa.ListArray.from_arrays(pa.array(offsets), cells), pc.binary_join(rest, " ")]


def collapse_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to its first period.

    Words are what stands between white space. A run is a longest possible
    stretch of ``min_length`` words or more in which words one ``period`` apart
    are equal, and which is twice as long as that smallest period or longer.
    Returns ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, sorted) and ``text``, the words that stay, a space
    between them. A null text has no words. Every row gives one row.

    All words of a run lie in windows of half of ``min_length`` words that the
    text holds twice, so suffix trees are built for such stretches only.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(len(batch) * _SLICE_BYTES / max(batch.column(1).nbytes, 1)))
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                columns = _collapse(pc.fill_null(part.column(1), ""), min_length)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", "n_words", "runs", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumnRenamed("id", id_col)
