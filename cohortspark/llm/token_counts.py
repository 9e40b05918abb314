"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm.common import read_table, texts_of
from cohortspark.llm.packing import default_tokenizer, encoder

LEAF_CHARS = 256
#: Personal data that is masked: mail addresses, and numbers of eight digits or more with their separators.
MASKED = re.compile(r"(?P<mail>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<number>\+?\d(?:[ ()./-]{0,2}\d){7,})")

COUNTED = "doc_id long, n_tokens long, n_edits long, edited_tokens long, encoded_chars long"


def separate(left: str, right: str) -> bool:
    """Whether the tokenizer's splits left and right of a cut don't depend on each other.

    They don't where a blank or line end follows anything but white space: a pre-token has white space at its start only.
    """
    return right[0] in " \n" and not left[-1].isspace()


class TokenTree:
    """A text in leaves of whole pre-tokens, under a binary tree with the characters and tokens below each node."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self.leaves, start = [], 0
        while start < len(text):
            end = start + LEAF_CHARS
            while end < len(text) and not separate(text[end - 1], text[end]):
                end += 1
            self.leaves.append(text[start:end])
            start = end
        self.leaves = self.leaves or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.width + i], self.tokens[self.width + i] = len(leaf), count(leaf)
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i], self.tokens[i] = (x[2 * i] + x[2 * i + 1] for x in (self.chars, self.tokens))

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf with the at-th character (the last one for the text's end), and the character's place in it."""
        i = 1
        while i < self.width:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.width, at

    def replace(self, start: int, end: int, new: str) -> None:
        """Put `new` in place of characters [start, end) and encode the leaves that this touches.

        Where the change makes the splits on either side of a leaf's border depend on each other, the leaf beyond it is encoded too.
        """
        first, at = self._leaf_at(start)
        last, to = (first, at) if end == start else self._leaf_at(end - 1)
        to += end > start
        changed = self.leaves[first][:at] + new + self.leaves[last][to:]
        before, after = first - 1, last + 1
        while before >= 0 and (not self.leaves[before] or not changed or not separate(self.leaves[before], changed)):
            changed, first, before = self.leaves[before] + changed, before, before - 1
        while after < len(self.leaves) and (not self.leaves[after] or not changed or not separate(changed, self.leaves[after])):
            changed, last, after = changed + self.leaves[after], after, after + 1
        self.encoded += len(changed)
        self.leaves[first:last + 1] = [changed, *[""] * (last - first)]
        touched = range(first + self.width, last + self.width + 1)
        for i in touched:
            self.chars[i] = self.tokens[i] = 0
        self.chars[first + self.width], self.tokens[first + self.width] = len(changed), self.count(changed)
        while touched[0] > 1:
            touched = range(touched[0] // 2, touched[-1] // 2 + 1)
            for i in touched:
                self._sum(i)


def masked(text: str) -> list[tuple[int, int, str]]:
    """Edits (start, end, replacement) that mask a text's mail addresses and long numbers."""
    return [(m.start(), m.end(), f"[{m.lastgroup}]") for m in MASKED.finditer(text)]


def count_edited(docs: DataFrame, edits_of: Callable[[str], list[tuple[int, int, str]]] = masked, tokenizer: str | None = None) -> DataFrame:
    """Token counts of each whole text before and after its edits.

    `edits_of` gives a text's edits in order and apart. encoded_chars tells how much was encoded again for
    them. Null and empty texts have no tokens; rows with equal doc_id are counted each.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_ordinary
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                tree = TokenTree(text or "", lambda s: len(encode(s)))
                before, edits = tree.total, edits_of(text or "")
                for edit in reversed(edits):  # from the end, so that the places before stay right
                    tree.replace(*edit)
                rows.append((before, len(edits), tree.total, tree.encoded))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))],
                                                 names=[c.split()[0] for c in COUNTED.split(", ")])

    return texts_of(docs).mapInArrow(count, COUNTED)


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked."""
    return count_edited(read_table(spark, data_dir, "documents"))
