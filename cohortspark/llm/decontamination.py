"""Finds passages of benchmark items in documents with the multi-pattern search of Wu and Manber (1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import SliceHash, read_table, stored, texts_of
from cohortspark.llm.words import BLANK, spaced_words, word_starts

#: Bytes of benchmark text that are searched for in one pass over the documents. Every task holds the tables of these.
ITEM_BYTES = 16 << 20
#: Positions that one lane of a search goes through.
LANE = 512
MIX = np.uint64(0x9E3779B97F4A7C15)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position the eight bytes from there on as one number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


class Patterns:
    """The search tables of patterns of similar lengths: slices [start, start + length) of `data`.

    A block is the last bytes of a window as long as the shortest pattern. `shift` says how far the window can move without
    missing a pattern, given its block's hash. Where it can't, the patterns whose own first window ends with this block
    are compared with the text byte by byte.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.words, self.least = eight_bytes(data), int(lengths.min())
        self.block = min(8, self.least)
        self.low_bytes = np.uint64(64 - 8 * self.block)
        steps = self.least - self.block
        bits = min(22, max(12, int(4 * len(starts) * (steps + 1)).bit_length()))
        self.high_bits = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, steps + 1, np.uint8 if steps < 255 else np.int64)
        for at in range(steps + 1):
            self.shift[self.hashes(self.words[starts + at])] = steps - at  # the last, smallest one stays
        ends = self.hashes(self.words[starts + steps])
        self.order = np.argsort(ends, kind="stable")
        self.ends, self.starts, self.lengths = ends[self.order], starts[self.order], lengths[self.order]

    def hashes(self, words: np.ndarray) -> np.ndarray:
        return ((words << self.low_bytes) * MIX >> self.high_bits).astype(np.int64)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a pattern stands in the text, with the pattern's number."""
        words, steps = eight_bytes(text), self.least - self.block
        last = len(text) - self.least + 1
        at = np.arange(0, max(0, last), LANE)
        until, found = np.minimum(at + LANE, last), []
        while len(at):
            hashes = self.hashes(words[at + steps])
            move = self.shift[hashes].astype(np.int64)
            stop = move == 0
            found.append(np.stack([at[stop], hashes[stop]]))
            at = at + np.maximum(move, 1)
            going = at < until
            at, until = at[going], until[going]
        places, hashes = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        first = np.searchsorted(self.ends, hashes)
        bucket = np.searchsorted(self.ends, hashes, "right") - first
        places = np.repeat(places, bucket)
        tried = np.arange(len(places)) - np.repeat(np.cumsum(bucket) - bucket, bucket) + np.repeat(first, bucket)
        fits = places + self.lengths[tried] <= len(text)
        places, tried = places[fits], tried[fits]
        done = 0
        while len(places) and done < self.lengths[tried].max():
            left = np.clip(self.lengths[tried] - done, 0, 8)
            unlike = words[places + np.minimum(done, self.lengths[tried])] ^ self.words[self.starts[tried] + np.minimum(done, self.lengths[tried])]
            same = (left == 0) | (unlike << (np.uint64(8) * (8 - np.maximum(left, 1)).astype(np.uint64)) == 0)
            places, tried, done = places[same], tried[same], done + 8
        return places, self.order[tried]


class Windows:
    """All runs of `width` words of benchmark items, each once, in tables by length; shorter items are one window."""

    def __init__(self, ids: pa.Array, texts: pa.Array, width: int):
        self.ids = ids
        data, starts, ends, counts, owners, before = [], [], [], [], [], 0
        for i, _, spaced, bounds in spaced_words(texts):
            at = word_starts(spaced)
            after = np.append(at[1:], len(spaced)) - 1  # the blank behind each word, or before the next text's first
            after = np.minimum(after, np.append(bounds[1:], len(spaced))[np.searchsorted(bounds, at, "right") - 1] - 1)
            cuts = np.searchsorted(at, bounds)
            for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
                first = np.arange(low, max(low + (high > low), high - width + 1))
                starts.append(at[first] - 1 + before)
                ends.append(after[np.minimum(first + width, high) - 1] + 1 + before)
                counts.append(np.minimum(high - first, width))
                owners.append(np.full(len(first), i + k))
            data.append(spaced)
            before += len(spaced)
        none = [np.zeros(0, np.int64)]
        text = np.concatenate([*data, np.zeros(0, np.uint8)])
        starts, ends, counts, owners = (np.concatenate(x or none) for x in (starts, ends, counts, owners))
        _, first, same = np.unique(SliceHash(text).of(starts, ends), return_index=True, return_inverse=True)
        order = np.argsort(same, kind="stable")
        self.counts, self.owners = counts[first], owners[order]
        self.owners_at = np.searchsorted(same[order], np.arange(len(first) + 1))
        lengths = (ends - starts)[first]
        sizes = np.frexp(lengths)[1].clip(max=7)  # patterns of at least half the longest one's length, or 64 bytes, share tables
        self.tables = [(np.flatnonzero(sizes == s), Patterns(text, starts[first][sizes == s], lengths[sizes == s])) for s in np.unique(sizes)]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and the windows found there."""
        found = [(places, numbers[which]) for numbers, table in self.tables for places, which in [table.search(text)]]
        return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))


def lists(owners: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """The values as one list per owner 0 to n - 1; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()), values)


def mark(windows: Windows, batch: pa.RecordBatch) -> list[pa.Array]:
    """n_words, hits and items of a batch (doc_id, text, hits, items), whose own hits and items stay."""
    n_words, hit_owner, hit_runs, item_owner, item_ids = [], [], [], [], []
    earlier = batch.column("hits")
    earlier_at, earlier_runs = earlier.offsets.to_numpy(), earlier.values
    for i, j, spaced, bounds in spaced_words(batch.column("text")):
        starts = word_starts(spaced)
        cuts = np.searchsorted(starts, bounds)
        places, found = windows.search(spaced)
        first = np.searchsorted(starts, places + 1)
        edges = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + windows.counts[found], -1)
        known = slice(earlier_at[i], earlier_at[j])
        offset = np.repeat(cuts[:-1], np.diff(earlier_at[i:j + 1]))
        np.add.at(edges, earlier_runs.field("first").to_numpy()[known] + offset, 1)
        np.add.at(edges, earlier_runs.field("last").to_numpy()[known] + offset + 1, -1)
        hit = np.cumsum(edges)[:-1] > 0
        begins, ends = hit.copy(), hit.copy()
        inner = cuts[(cuts > 0) & (cuts < len(hit))]
        begins[1:] &= ~hit[:-1]
        begins[inner] = hit[inner]
        ends[:-1] &= ~hit[1:]
        ends[inner - 1] = hit[inner - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        owner = np.searchsorted(cuts, begins, "right") - 1
        n_words.append(np.diff(cuts))
        hit_owner.append(owner + i)
        hit_runs.append(np.stack([begins, ends]) - cuts[owner])
        pairs = np.unique(np.stack([np.searchsorted(bounds, places, "right") - 1 + i, found]), axis=1)
        many = np.diff(windows.owners_at)[pairs[1]]
        inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pairs = np.unique(np.stack([np.repeat(pairs[0], many), windows.owners[np.repeat(windows.owners_at[pairs[1]], many) + inside]]), axis=1)
        item_owner.append(pairs[0])
        item_ids.append(pairs[1])
    n = batch.num_rows
    runs = np.concatenate(hit_runs, axis=1)
    hits = pa.StructArray.from_arrays([pa.array(runs[0]), pa.array(runs[1])], names=["first", "last"])
    new = lists(np.concatenate(item_owner), windows.ids.take(pa.array(np.concatenate(item_ids))), n)
    items = batch.column("items")
    if len(items.values):
        new = pa.array([a + b for a, b in zip(items.to_pylist(), new.to_pylist(), strict=True)], pa.list_(pa.string()))
    return [pa.array(np.concatenate(n_words)), lists(np.concatenate(hit_owner), hits, n), new]


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, hits (runs of words, from 0, that stand in any item's window) and items (ids as text).

    A window is `width` consecutive words of an item (item_id, text), or all words of a shorter one. Null texts have no
    words; documents and items without an id are left out; rows with equal doc_id have a row each; an item_id that
    occurs several times counts once. No items: no hits. An empty table of documents gives an empty result. Items are
    searched for in blocks of about `item_bytes`, one pass over the documents each, so no task holds a large benchmark whole.
    """
    spark = docs.sparkSession
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes))
    found = texts_of(docs).select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                                  F.expr("CAST(array() AS array<struct<first: bigint, last: bigint>>)").alias("hits"),
                                  F.expr("CAST(array() AS array<string>)").alias("items"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        windows = spark.sparkContext.broadcast(Windows(*(c.combine_chunks().cast(pa.string()) for c in part.columns), width))
        kept = ["doc_id", "text"] if block < blocks - 1 else ["doc_id"]  # the last pass needs no texts behind it

        def search(batches: Iterator[pa.RecordBatch], windows=windows, kept=kept) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *mark(windows.value, batch)],
                                                     names=[*kept, "n_words", "hits", "items"])

        types = {"doc_id": "long", "text": "string"}
        found = found.mapInArrow(search, ", ".join(f"{c} {types[c]}" for c in kept) +
                                 ", n_words long, hits array<struct<first: long, last: long>>, items array<string>")
        if block < blocks - 1:
            found = stored(found, "searched")
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and a hash of these items' ids."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
