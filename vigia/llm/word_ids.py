"""Token ids of Arrow batches of texts, put together from those of their distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_START = "\ue000"
#: White space before a space, or the mark of a text's start: such texts can't be cut at their spaces.
_UNCUT = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] |\x{e000}"


class WordIds:
    """Keeps the token ids of words that were encoded before.

    Texts repeat their words far more often than they bring new ones. Arrow
    finds the distinct words of a batch, ``encode`` is asked for unknown ones
    only, and the ids of all words are gathered from one array. Beyond ``limit``
    words those that came only once are forgotten, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000):
        self._encode, self._limit = encode, limit
        self._place: dict[str, int] = {}
        self._ids = np.empty(0, dtype=np.uint32)
        self._start, self._size, self._uses = (np.empty(0, dtype=np.int64) for _ in range(3))

    def _keep(self, chosen: np.ndarray) -> None:
        sizes = self._size[chosen]
        ends = np.cumsum(sizes)
        self._ids = self._ids[np.arange(sizes.sum()) + np.repeat(self._start[chosen] - (ends - sizes), sizes)]
        self._start, self._size, self._uses = ends - sizes, sizes, self._uses[chosen] // 2
        fresh = np.full(len(self._place), -1)
        fresh[chosen] = np.arange(len(chosen))
        self._place = {w: k for w, k in zip(self._place, fresh.tolist(), strict=True) if k >= 0}

    def _add(self, words: list[str]) -> None:
        ids, sizes = self._encode(words)
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(sizes) - sizes])
        self._size = np.concatenate([self._size, sizes])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), dtype=np.int64)])
        self._ids = np.concatenate([self._ids, ids])
        self._place.update(zip(words, range(len(self._place), len(self._place) + len(words)), strict=True))

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after another, and how many each word has."""
        if len(self._place) > self._limit:
            order = np.argsort(-self._uses, kind="stable")[:self._limit // 2]
            self._keep(np.sort(order[self._uses[order] > 1]))
        coded = words.dictionary_encode()
        distinct, index = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        new = [w for w in distinct if w not in self._place]
        if new:
            self._add(new)
        at = np.fromiter(map(self._place.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        self._uses[at] += np.bincount(index, minlength=len(distinct))
        at = at[index] if len(index) else np.empty(0, dtype=np.int64)
        sizes = self._size[at]
        ends = np.cumsum(sizes)
        return self._ids[np.arange(sizes.sum()) + np.repeat(self._start[at] - (ends - sizes), sizes)], sizes


class Library:
    """A tokenizer of the tokenizers library, given as its JSON, without truncation, padding and added special tokens."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(tokenizer)
        self._model.no_truncation()
        self._model.no_padding()
        self._bar = int(self.texts([" |"])[0][0])

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.array(e.ids, dtype=np.uint32) for e in self._model.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[str], start: str = " ") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, each as it stands after a space or, with the mark ``start``, before any, and their numbers.

        Many words go to the library as one text, with a bar between them whose
        id tells where each ends. Words with a bar of their own, and those that
        start a text, go alone.
        """
        alone = np.fromiter(("|" in w or w[:1] == start for w in words), dtype=bool, count=len(words))
        joined = [w for w, x in zip(words, alone.tolist(), strict=True) if not x]
        runs = [" " + " | ".join(joined[i:i + 5000]) + " |" for i in range(0, len(joined), 5000)]
        single = self.texts([w[1:] if w[:1] == start else " " + w for w, x in zip(words, alone.tolist(), strict=True) if x])
        ids = np.concatenate([np.empty(0, dtype=np.uint32), *self.texts(runs)])
        ends = np.flatnonzero(ids == self._bar)
        sizes = np.zeros(len(words), dtype=np.int64)
        sizes[~alone] = np.diff(ends, prepend=-1) - 1
        sizes[alone] = [len(x) for x in single]
        out = np.empty(sizes.sum(), dtype=np.uint32)
        own = np.repeat(alone, sizes)
        out[~own], out[own] = ids[ids != self._bar], np.concatenate([np.empty(0, dtype=np.uint32), *single])
        return out, sizes


def _per_text(lists: pa.ListArray, known: WordIds) -> list[np.ndarray]:
    """The ids of each text, given as the list of its words."""
    ids, sizes = known.of(lists.flatten())
    words = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return np.split(ids, np.concatenate([[0], np.cumsum(sizes)])[words[:-1]])


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """Encode texts with a byte-level tokenizer of the tokenizers library, given as its JSON.

    Such a tokenizer never joins a space with what stands before it, unless that
    is white space too. So a text is cut at its spaces, and the library encodes
    each distinct word once. Texts with a space after other white space are
    encoded as they are.
    """
    library = Library(tokenizer)
    known = WordIds(lambda words: library.words(words, _START))

    def encode(texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        whole = pc.match_substring_regex(texts, pattern=_UNCUT)
        marked = pc.binary_join_element_wise(_START, texts.filter(pc.invert(whole)), "")
        cut = iter(_per_text(pc.split_pattern(marked, " "), known) if len(marked) else [])
        rest = iter(library.texts(texts.filter(whole).to_pylist()))
        return [next(rest) if w else next(cut) for w in whole.to_pylist()]

    return encode


@lru_cache(maxsize=1)
def word_level_encoder(tokenizer: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """Encode texts with a tokenizer that drops white space and never joins words, given as its JSON."""
    known = WordIds(Library(tokenizer).words)
    return lambda texts: _per_text(pc.ascii_split_whitespace(texts), known) if len(texts) else []


def encoded_slices(texts: pa.Array, encode: Callable[[pa.Array], list[np.ndarray]], size: int = 4_000_000):
    """``encode`` a batch in runs of whole texts of about ``size`` bytes; null is the empty text.

    Yields each text's position and ids. The words of a slice take several times
    the memory of their texts.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield from enumerate(encode(pc.fill_null(texts.slice(at, stop - at), "")), at)
        at = stop
