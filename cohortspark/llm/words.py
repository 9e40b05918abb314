"""Splits many texts into words at once: runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortspark.llm.common import SliceHash, byte_view
from cohortspark.llm.exchange import chunks

BLANK = 32
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: By byte, after lower-casing. Bytes over 127 are parts of characters beyond ASCII.
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)])


def spaced_words(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts [i, j) of about `size` bytes: their words with a single blank around each, text after text, and
    where each text begins and the last one ends. Every text begins with a blank, so no run of words crosses into the next."""
    empty, blank = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    padded = pc.binary_join_element_wise(empty, pc.fill_null(texts.cast(pa.large_string()), ""), empty, blank)
    data, bounds = byte_view(padded)
    for i, j in chunks(bounds, size):
        part, cuts = LOWER[data[bounds[i]:bounds[j]]], bounds[i:j + 1] - bounds[i]
        word = IN_WORD[part]
        kept = word.copy()
        kept[1:] |= word[:-1]
        kept[cuts[:-1]] = True
        part[~word] = BLANK
        before = np.zeros(len(part) + 1, np.int64)
        np.cumsum(kept, out=before[1:])
        yield i, j, part[kept], before[cuts]


def word_starts(spaced: np.ndarray) -> np.ndarray:
    """Where each word of spaced_words begins."""
    return np.flatnonzero((spaced[:-1] == BLANK) & (spaced[1:] != BLANK)) + 1


def word_hashes(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts [i, j): a 64-bit hash of every word, and how many words come before each text (and after the last)."""
    for i, j, spaced, bounds in spaced_words(texts, size):
        starts = word_starts(spaced)
        ends = np.flatnonzero((spaced[:-1] != BLANK) & (spaced[1:] == BLANK)) + 1
        yield i, j, SliceHash(spaced).of(starts, ends), np.searchsorted(starts, bounds)
