"""Context-triggered piecewise hashes: texts that share passages have fingerprints that share characters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import SliceHash, read_table, texts_of

WINDOW = 7
SMALLEST_BLOCK = 3
LENGTH = 64
COMMON_RUN = 4
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def fingerprint(text: str) -> str:
    """`block size:signature:signature at twice the block size`.

    A chunk ends where the hash of the last 7 bytes has a remainder that one in `block size` places has, so an
    edit moves no boundary further on. Each chunk gives a letter. The block size is 3 times a power of 2, such that the
    signature has 32 to 64 letters where the text is long enough. Equal texts have equal fingerprints.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    hashes = SliceHash(data)
    rolling = hashes.windows(WINDOW)

    def signature(block: int, most: int) -> str:
        ends = np.flatnonzero(rolling % np.uint64(block) == block - 1)[:most - 1] + WINDOW
        ends = np.append(ends[ends < len(data)], len(data))
        starts = np.concatenate([[0], ends[:-1]])
        return LETTERS[hashes.of(starts, ends) >> np.uint64(58)].tobytes().decode() if len(data) else ""

    block = SMALLEST_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    first = signature(block, LENGTH)
    while len(first) < LENGTH // 2 and block > SMALLEST_BLOCK:
        block //= 2
        first = signature(block, LENGTH)
    return f"{block}:{first}:{signature(2 * block, LENGTH // 2)}"


def common_letters(a: str, b: str) -> int:
    """Length of the longest common subsequence, a row of the edit table at a time in the bits of one integer."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & where.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over both lengths; 0 without a common run of letters."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or not any(a[i:i + run] in b for i in range(len(a) - run + 1)):
        return 0.0
    return 2 * common_letters(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1: 1 if equal, 0 if their block sizes are further apart than a factor of 2."""
    (size_a, first_a, second_a), (size_b, first_b, second_b) = a.split(":"), b.split(":")
    size_a, size_b = int(size_a), int(size_b)
    if size_a == size_b:
        return signature_likeness(first_a, first_b) if first_a == first_b else max(
            signature_likeness(first_a, first_b), signature_likeness(second_a, second_b) if len(second_a) >= COMMON_RUN else 0)
    if size_a == 2 * size_b:
        return signature_likeness(first_a, second_b)
    return signature_likeness(second_a, first_b) if size_b == 2 * size_a else 0.0


def with_next(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Cut the documents (doc_id, text), by descending id, into blocks of about as many rows: block, last, doc_id, text.

    Each block ends with a copy of the document that follows it (after the smallest id comes the largest),
    marked `last`, so that every document's successor is in its block and the texts are shuffled once.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    cuts = ids.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    bounds = np.unique(np.array(cuts or [], float).astype(np.int64))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest = {}
        for batch in batches:
            found = batch.column(0).to_numpy()
            block = np.searchsorted(bounds, found)
            for b in np.unique(block).tolist():
                largest[b] = max(largest.get(b, found[block == b][0]), found[block == b].max())
        yield pa.RecordBatch.from_arrays([pa.array(list(largest), pa.int32()), pa.array(list(largest.values()), pa.int64())], names=["block", "largest"])

    tops = ids.mapInArrow(number, "block int, largest long").groupBy("block").agg(F.max("largest").alias("largest")).orderBy("block").collect()
    follows = {tops[i - 1].largest: tops[i].block for i in range(len(tops))}  # the largest id overall follows the lowest block

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.array(list(follows), np.int64)
        for batch in batches:
            found = batch.column(0).to_numpy()
            again = np.flatnonzero(np.isin(found, carried))
            for rows, block, last in ((batch, np.searchsorted(bounds, found), False),
                                      (batch.take(pa.array(again)), [follows[i] for i in found[again].tolist()], True)):
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array([last] * len(block), pa.bool_()), *rows.columns], names=["block", "last", "doc_id", "text"])

    return (docs.mapInArrow(deal, "block int, last boolean, doc_id long, text string").repartition(blocks, "block")
            .sortWithinPartitions("block", "last", F.col("doc_id").desc(), "text"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and the document with its second half replaced by the start of the next one.

    The next document has the next smaller doc_id, and the largest follows the smallest. Returns both
    fingerprints and how like the document's is to the edited text's and to the next document's. Null texts count as
    empty; rows with equal doc_id follow each other by text; a document alone follows itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for last, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                text = text or ""
                if last and before is None:
                    continue
                own = fingerprint(text)
                if before:
                    an_id, a_text, a_print = before
                    half = len(a_text) // 2
                    edited = a_text[:len(a_text) - half] + text[:half]
                    edited_print = fingerprint(edited)
                    rows.append((an_id, len(a_text), hashlib.sha256(edited.encode()).hexdigest(), a_print, edited_print,
                                 likeness(a_print, edited_print), likeness(a_print, own)))
                before = None if last else (doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=[c.split()[0] for c in COMPARED.split(", ")])

    return with_next(texts_of(docs)).mapInArrow(compare, COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return compare_edits(read_table(spark, data_dir, "documents"))
