"""Words as all operators here cut them: runs of anything but ASCII white
space (space, tab, line feed, vertical tab, form feed, carriage return)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def folded_words(text: str | None) -> list[bytes]:
    """The words in UTF-8 with A-Z lower-cased (other letters keep their case)."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.  A shorter
    text counts as one shingle, an empty one has none."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs ^= hashed[k:k + len(runs)]
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)
