"""Helpers for code that works on Arrow batches of texts: slices of bounded size and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from vigia.runtime import ship_package

SLICE_CHARS = 1_000_000
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and let the session send texts to Python in batches of ``BATCH_ROWS`` at most.

    Spark's default of 10,000 rows suits numbers; that many documents would take
    hundreds of megabytes in each Python worker. A smaller setting stays.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def text_slices(texts: pd.Series, size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a batch into runs of whole texts of about ``size`` characters; null is the empty text.

    Word lists take many times the memory of their text, so a batch is worked
    off slice by slice. A text longer than ``size`` forms a slice of its own.
    """
    part: list[str] = []
    chars = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and chars + len(text) > size:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


def split_words(text: str) -> list[bytes]:
    """Runs of characters other than space and U+0009 to U+000D, as UTF-8.

    ``bytes.split`` cuts at exactly these six characters, unlike ``str.split``.
    """
    return text.encode("utf-8", "replace").split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    cells = np.empty(len(words), dtype=object)
    cells[:] = words
    return pd.util.hash_array(cells)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64), so that every bit depends on all others."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def free_name(df, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
