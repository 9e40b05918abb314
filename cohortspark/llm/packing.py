"""Packs tokenised documents into fixed-length training sequences by best-two-fit."""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import read_table, stored, texts_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: How the byte-level vocabulary's own tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: White space as the tokenizer's split knows it, in runs that are too long for its regular expression.
LONG_RUN = 10_000
LONG_BLANKS = re.compile(f"[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{{{LONG_RUN},}}")


class Encoder:
    """Encodes texts, also with very long runs of white space.

    The split takes such a run as one part, but leaves its last character to a word that follows. So a run is encoded
    as a part of its own, and the texts around it by themselves, with equal ids.
    """

    def __init__(self, encoding):
        self.encoding = encoding

    def encode_ordinary(self, text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return self.encoding.encode_ordinary(text)
        ids, done = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.encoding.encode_ordinary(text[done:run.start()]) + self.encoding._encode_single_piece(text[run.start():end])
            done = end
        return ids + self.encoding.encode_ordinary(text[done:])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """A fast encoder for a byte-level BPE tokenizer file; ids equal those of the tokenizers library.

    Byte-level vocabularies write each byte as a printable character: printable ones as they are,
    the others as the characters from U+0100 on, in order.
    """
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return Encoder(tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each document, end it with id 0 and cut what is longer than capacity, a shorter first piece first.

    `block` is the task that read the document and `nth` counts the block's earlier pieces of the
    same length, so that a piece's rank among all of its length follows from small counts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = encoder(tokenizer).encode_ordinary, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), block, int(seen[end - start])))
                    seen[end - start] += 1
                    start = end
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)],
                    names=[c.split()[0] for c in PIECES.split(", ")])

    return texts_of(docs).mapInArrow(cut, PIECES)


PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fill bins from counts[length] pieces; returns (lengths in a bin, number of such bins).

    A bin takes the longest piece that still fits, again and again. Then its smallest piece gives
    way to the two unpacked pieces that fit the gap it leaves more tightly, if there are any. Pieces
    of one length are interchangeable, so each filling is repeated while the counts allow it: the work
    depends on the number of lengths, not of pieces.
    """
    left = counts.astype(np.int64).copy()
    sizes = np.arange(capacity + 1)
    plan = []
    while left[1:].any():
        free, chosen, gap = left.copy(), [], capacity
        fitting = np.flatnonzero(free[1:gap + 1]) + 1
        while len(fitting):
            chosen.append(int(fitting[-1]))
            free[chosen[-1]] -= 1
            gap -= chosen[-1]
            fitting = fitting[fitting <= gap]
            fitting = fitting[free[fitting] > 0]
        if gap and len(chosen) > 1:
            room = gap + chosen[-1]
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))  # the longest free piece up to each size
            first = np.flatnonzero(free[1:room]) + 1
            second = longest[np.minimum(room - first, first)]
            alone = (second == first) & (free[first] < 2)
            second = np.where(alone, longest[first - 1], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > chosen[-1]:
                best = len(total) - 1 - int(np.argmax(total[::-1]))
                chosen[-1:] = [int(first[best]), int(second[best])]
        used = np.bincount(chosen, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        plan.append((chosen, times))
    return plan


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's tokens in sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null or
    empty text is one id (the end of document); rows with equal doc_id are separate documents; an empty
    table gives an empty one. Only counts by length (at most `capacity` numbers) reach the driver.
    """
    pieces = stored(token_pieces(docs, tokenizer or default_tokenizer(), capacity), "pieces")
    by_block = pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_block.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n

    slots, sequence = [], 0  # (length, first rank, first sequence, offset): ranks from there on take consecutive sequences
    taken = np.zeros(capacity + 1, np.int64)
    for lengths, times in best_two_fit(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    starts = (table[:, 0] << 50) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = table[np.searchsorted(starts, (batch.column("length").to_numpy() << 50) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                names=[c.split()[0] for c in PLACED.split(", ")])

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = by_block.select("block", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["block", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(place, PLACED))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack(read_table(spark, data_dir, "documents"))
