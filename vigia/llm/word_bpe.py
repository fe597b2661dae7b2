"""BPE encoding and decoding of whole corpora: numpy merges the symbols of many words at once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import prepare_workers, text_slices
from vigia.llm.piece_cache import PieceCache


class MergeTable:
    """The vocabulary and merges of a BPE tokenizer with word ends, from the JSON of the tokenizers library."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        spec, self._library = json.loads(tokenizer), Tokenizer.from_str(tokenizer)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None
        self._added = added
        self.tokens = np.empty(max([*vocab.values(), *added.values()]) + 1, dtype=object)
        for token, i in [*vocab.items(), *added.items()]:
            self.tokens[i] = token
        chars = [t for t in vocab if len(t) == 1]
        self._inner = np.full(max(map(ord, chars)) + 1, -1, dtype=np.int64)
        self._last = self._inner.copy()
        for c in chars:
            self._inner[ord(c)], self._last[ord(c)] = vocab[c], vocab.get(c + end, -1)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], dtype=np.int64) for k in (0, 1))
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._made = keys[order], order, made[order]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, all in one array, until no pair is left that the table has.

        Each round finds every pair by binary search and merges, in each word,
        the leftmost of those with the lowest rank. Finished words leave the array.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self._keys)
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, pair), none - 1)
            known = (self._keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self._rank[at], none), none)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            open_word = np.repeat(least < none, sizes)
            done.append((symbols[~open_word], word[~open_word]))
            hits = np.flatnonzero((rank == np.repeat(least, sizes)) & open_word)
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])] if len(hits) else hits
            symbols[hits] = self._made[at[hits]]
            open_word[hits + 1] = False
            symbols, word = symbols[open_word], word[open_word]
        symbols, word = (np.concatenate([d[k] for d in done]) if done else np.empty(0, np.int64) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word, as UTF-8 without white space.

        The library's own normalizer and splitter make the word's pieces.
        """
        owner: list[int] = []
        pieces: list[str] = []
        fixed: list[tuple[int, int]] = []
        for i, raw in enumerate(words):
            text = raw.decode("utf-8", "replace")
            parts = self._special.split(text) if self._special and "<" in text else [text]
            for part in parts:
                if part in self._added:
                    fixed.append((len(pieces), self._added[part]))
                    pieces.append("")
                    owner.append(i)
                elif part:
                    found = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(part))
                    pieces += [p for p, _ in found]
                    owner += [i] * len(found)
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        symbols = self._inner[codes]
        last = (np.cumsum(sizes) - 1)[sizes > 0]
        symbols[last] = self._last[codes[last]]
        ids, piece = self._merge(symbols, np.repeat(np.arange(len(pieces)), sizes))
        if fixed:
            ids = np.concatenate([ids, [f[1] for f in fixed]])
            piece = np.concatenate([piece, [f[0] for f in fixed]])
            order = np.argsort(piece, kind="stable")
            ids, piece = ids[order], piece[order]
        of_word = np.array(owner, dtype=np.int64)[piece] if len(piece) else piece
        return np.split(ids, np.searchsorted(of_word, np.arange(1, len(words)))) if words else []

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as the library gives them where the tokenizer names no decoder."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=1)
def _loaded(tokenizer: str) -> tuple[MergeTable, PieceCache]:
    """The tokenizer and the words that it has encoded, kept by a worker process from task to task."""
    table = MergeTable(tokenizer)
    return table, PieceCache(table.encode_words, limit=150_000)


def encode_and_decode(tokenizer: str):
    """A column function from a text to its ``ids`` (little-endian unsigned 32-bit integers) and their ``decoded`` text."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, cache = _loaded(tokenizer)
        for batch in batches:
            for texts in text_slices(batch):
                found = cache.ids([t.encode("utf-8", "replace").split() for t in texts])
                yield pd.DataFrame({"ids": [x.astype("<u4").tobytes() for x in found],
                                    "decoded": [table.decode(x) for x in found]})

    return F.pandas_udf(run, "ids binary, decoded string")


def with_token_ids(docs: DataFrame, tokenizer: str, name: str = "tokens", text_col: str = "text") -> DataFrame:
    """Add the struct ``name`` with the ``ids`` and the ``decoded`` text of each document.

    ``tokenizer`` is the JSON of a BPE tokenizer that splits at white space. Its
    truncation and padding are not applied. A null text counts as empty.
    """
    prepare_workers(docs.sparkSession)
    return docs.withColumn(name, encode_and_decode(tokenizer)(F.col(text_col)))


def count_ids(ids: Column) -> Column:
    """Number of token ids in a binary column of 32-bit integers."""
    return (F.octet_length(ids) / 4).cast("long")
