"""Ranked search for documents by the terms of queries, over bit-sliced Bloom signatures.

The index keeps for every document a Bloom filter of its terms, in blocks of documents with filters of one width. A block
is stored by filter position: one bitmap over its documents for each. The bitmaps of a term's positions, and-ed, tell which
documents may hold it, never leaving out one that does. Weighted and summed over a query's terms they give an upper bound of
each document's score. Only documents whose bound reaches the score of 20 (or however many are asked for) known ones are read and scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import mixed, read_table, stored, texts_of
from cohortspark.llm.words import word_hashes

#: A term is entered once for each of these counts it reaches in a document.
LEVELS = np.array([1, 2, 3, 5])
#: Filter positions of an entry, and least filter positions per entry.
POSITIONS, ROOM = 2, 8
#: Bytes of text whose documents share blocks, and of queries that are answered together.
BLOCK_BYTES, QUERY_BYTES = 1 << 23, 1 << 20
#: Cells of the term-by-document tables that a task holds at a time.
CELLS = 1 << 22

BLOCKS = "array<struct<width: int, ids: binary, sizes: binary, peaks: binary, slices: binary>>"


def term_counts(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: text, term hash and how often it occurs."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)])
    return owner[new], hashes[new], np.diff(np.append(new, len(hashes)))


def positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The filter positions (one row each) of terms at a level."""
    salts = np.arange(POSITIONS, dtype=np.uint64)[:, None] + np.uint64(POSITIONS * level + 1)
    return (mixed(hashes + salts * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(width - 1)).astype(np.int64)


def signature_blocks(ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """Blocks of documents with filters of one width, which grows with a document's entries."""
    entries = np.zeros(len(ids), np.int64)
    peaks = np.zeros(len(ids), np.int64)
    for low in LEVELS:
        entries += np.bincount(owner[counts >= low], minlength=len(ids))
    np.maximum.at(peaks, owner, counts)
    widths = np.where(entries > 0, 1 << np.frexp(ROOM * entries - 1.0)[1].astype(np.int64), 0)
    for width in np.unique(widths[widths > 0]):
        members = np.flatnonzero(widths == width)
        column = np.full(len(ids), -1)
        column[members] = np.arange(len(members))
        bits = np.zeros((width, len(members)), bool)
        for level, low in enumerate(LEVELS):
            chosen = (column[owner] >= 0) & (counts >= low)
            bits[positions(hashes[chosen], level, width), column[owner[chosen]]] = True
        yield {"width": int(width), "ids": ids[members].tobytes(), "sizes": sizes[members].tobytes(), "peaks": peaks[members].tobytes(),
               "slices": np.packbits(bits, axis=1).tobytes()}


def build_index(docs: DataFrame) -> DataFrame:
    """The search index of (doc_id, text), stored: per stretch of documents n_docs (with a term), n_terms, how many
    documents hold each term (terms, holders) and the signature blocks."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, j, hashes, at in word_hashes(batch.column(1), BLOCK_BYTES):
                sizes = np.diff(at)
                owner, terms, counts = term_counts(hashes, at)
                held, holders = np.unique(terms, return_counts=True)
                row = {"n_docs": int((sizes > 0).sum()), "n_terms": len(hashes), "terms": held.view(np.int64), "holders": holders,
                       "blocks": list(signature_blocks(ids[i:j], sizes, owner, terms, counts))}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    block = pa.struct([("width", pa.int32()), *((c, pa.binary()) for c in ("ids", "sizes", "peaks", "slices"))])
    schema = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64())),
                        ("blocks", pa.list_(block))])
    return stored(texts_of(docs).mapInArrow(index, f"n_docs long, n_terms long, terms array<long>, holders array<long>, blocks {BLOCKS}"), "signatures")


@dataclass
class Queries:
    """Queries as numbers of terms in a common vocabulary, and the corpus figures that weigh them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]
    weights: np.ndarray
    n_docs: int
    n_terms: int

    @classmethod
    def over(cls, index: DataFrame, texts: pa.Array) -> Queries:
        found = [(owner + i, terms, counts) for i, _, hashes, at in word_hashes(texts, BLOCK_BYTES) for owner, terms, counts in [term_counts(hashes, at)]]
        owner, hashes, counts = (np.concatenate([f[k] for f in found]) for k in range(3))
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        totals = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        wanted = index.sparkSession.createDataFrame(pa.table({"term": vocabulary.view(np.int64)}))
        held = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.holders").alias("n"))
                .join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("n").alias("n")).toArrow())
        holders = np.zeros(len(vocabulary))
        holders[np.searchsorted(vocabulary, held.column("term").to_numpy().view(np.uint64))] = held.column("n").to_numpy()
        weights = np.floor(1000 * np.log((2.0 * totals[0] + 2) / (2 * holders + 1))).astype(np.int64)
        return cls(vocabulary, np.split(numbers, cuts), np.split(counts, cuts), weights, *totals)

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """How long documents of so many terms are against the mean, in hundredths, a quarter of which counts."""
        return 75 + 25 * sizes * self.n_docs // max(1, self.n_terms)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """For each query and document the gains (term, document) of the query's terms, as often as they occur in it."""
        return np.stack([times.astype(gains.dtype) @ gains[terms] for terms, times in zip(self.terms, self.times, strict=True)])

    def bounds(self, block: dict, some: slice) -> np.ndarray:
        """Upper bounds of the scores of a block's documents (a slice that begins at a whole byte)."""
        sizes, peaks = (np.frombuffer(block[c], np.int64)[some] for c in ("sizes", "peaks"))
        lengths, n, width = self.lengths(sizes), len(np.frombuffer(block["ids"], np.int64)), block["width"]
        slices = np.frombuffer(block["slices"], np.uint8).reshape(width, -1)[:, some.start // 8:-(-min(some.stop, n) // 8)]
        gains, before, may = np.zeros((len(self.vocabulary), len(sizes)), np.float32), 0.0, None
        for level, most in enumerate([*(LEVELS[1:] - 1), 1 << 40]):
            rows = np.bitwise_and.reduce(slices[positions(self.vocabulary, level, width)], axis=0)
            may = rows if may is None else may & rows
            most = np.minimum(most, peaks)
            gain = 1e9 * most / (1000 * most + 12 * lengths)
            gains += np.unpackbits(may, axis=1, count=len(sizes)) * (gain - before).astype(np.float32)
            before = gain
        return self.sums(gains * self.weights[:, None].astype(np.float32)) * np.float32(1.0001)  # more than rounding can take away

    def scores(self, sizes: np.ndarray, owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Exact scores of documents, given their distinct terms."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        at, owner, counts = at[known], owner[known], counts[known]
        gains = np.zeros((len(self.vocabulary), len(sizes)), np.int64)
        gains[at, owner] = self.weights[at] * (1_000_000_000 * counts // (1000 * counts + 12 * self.lengths(sizes)[owner]))
        return self.sums(gains)


class Best:
    """The k highest values of each query, equal ones by ascending id."""

    def __init__(self, queries: int, k: int):
        self.k, self.ids, self.values = k, [np.zeros(0, np.int64)] * queries, [np.zeros(0)] * queries

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        for q, row in enumerate(values):
            least = self.values[q][-1] if len(self.values[q]) == self.k else 0
            chosen = np.flatnonzero((row >= least) & (row > 0))
            if len(chosen) > self.k:
                chosen = chosen[row[chosen] >= np.partition(row[chosen], -self.k)[-self.k]]
            if len(chosen):
                all_ids, all_values = np.concatenate([self.ids[q], ids[chosen]]), np.concatenate([self.values[q], row[chosen]])
                order = np.lexsort((all_ids, -all_values))[:self.k]
                self.ids[q], self.values[q] = all_ids[order], all_values[order]

    def rows(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate(self.ids)), pa.array(np.concatenate(self.values).astype(np.int64))],
                                          names=["query", "doc_id", "score"])


def highest(found: DataFrame, k: int) -> DataFrame:
    """query, rank, doc_id and score of the k highest rows of each query. Every task has sent its k highest ones only."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def scored(texts: DataFrame, queries, k: int) -> DataFrame:
    """The k best documents of every query among the texts, by exact score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        best = Best(len(asked.terms), k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, j, hashes, at in word_hashes(batch.column(1), BLOCK_BYTES):
                step = max(1, CELLS // len(asked.vocabulary))
                for a in range(0, j - i, step):
                    b = min(a + step, j - i)
                    part = at[a:b + 1]
                    best.add(ids[i + a:i + b], asked.scores(np.diff(part), *term_counts(hashes[part[0]:part[-1]], part - part[0])))
        yield best.rows()

    return highest(texts.select("doc_id", "text").mapInArrow(score, "query long, doc_id long, score long"), k)


def blocks_of(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """ids and upper bounds of all documents in rows of signature blocks."""
    step = max(8, CELLS // len(queries.vocabulary) // 8 * 8)
    for batch in batches:
        for row in range(batch.num_rows):
            for block in batch.column(0)[row].as_py():
                ids = np.frombuffer(block["ids"], np.int64)
                for a in range(0, len(ids), step):
                    yield ids[a:a + step], queries.bounds(block, slice(a, a + step))


def search(docs: DataFrame, index: DataFrame, texts: pa.Array, k: int = 20) -> DataFrame:
    """query (its number), rank, doc_id and score of the k highest-scoring documents for each query text.

    First the documents with the highest upper bounds are scored. The k-th score among them is a mark that the result
    can't fall below, so every document whose bound reaches it for any query is scored then, and no other.
    """
    spark = docs.sparkSession
    asked = Queries.over(index, texts)
    if not len(asked.vocabulary):
        return spark.createDataFrame([], "query long, doc_id long, score long, rank int")
    queries, blocks, texts = spark.sparkContext.broadcast(asked), index.select("blocks"), texts_of(docs)

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.value.terms), k)
        for ids, bounds in blocks_of(queries.value, batches):
            best.add(ids, bounds)
        yield best.rows()

    first = highest(blocks.mapInArrow(promising, "query long, doc_id long, score long"), k).select("doc_id").distinct()
    known = scored(texts.join(F.broadcast(first), "doc_id", "left_semi"), queries, k).filter(F.col("rank") == k)
    marks = np.ones(len(asked.terms))
    for row in known.collect():
        marks[row["query"]] = row["score"]

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in blocks_of(queries.value, batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids[(bounds >= marks[:, None]).any(0)])], names=["doc_id"])

    candidates = stored(blocks.mapInArrow(reaching, "doc_id long"), "candidates").distinct()
    return scored(texts.join(candidates, "doc_id", "left_semi"), queries, k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Per item (item_id, text): rank, doc_id and score of its k highest-scoring documents with a score above 0.

    Scores are Okapi BM25 in whole numbers; equal ones rank by ascending doc_id. Null texts have no terms; rows without an
    id are left out. Equal items are answered once, and so are other texts under the same item_id, each by itself. Rows of
    documents with equal doc_id are documents of their own. An empty table on either side gives an empty result. Items are
    answered in blocks of about `query_bytes`, over the same index.
    """
    index = build_index(docs)
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes))
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            names = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(part.num_rows), "item_id": part.column("item_id")}))
            found.append(search(docs, index, part.column("text").combine_chunks(), k).join(F.broadcast(names), "query"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
