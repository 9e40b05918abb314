"""Counts how conversations share their first turns: one row per distinct beginning, with sums over all that continue it.

Beginnings are known by 128-bit digests. Those of large subtrees are few; the rest falls into small subtrees, which
tasks take whole. Each task numbers its digests with a minimal perfect hash and keeps counts in flat arrays by number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import mixed, read_table, stored
from cohortspark.llm.exchange import bucket_count
from cohortspark.operators.ordering import group_positions, running_totals

#: Most turns below a beginning that one task handles with all of its subtree.
SUBTREE = 1 << 20
#: Conversations whose numbers agree but for the last two digits share the start of the first one; of up to so many turns.
FAMILY, MOST_SHARED = 100, 5

NODE = ["k1", "k2", "p1", "p2", "depth", "conv_id", "n_convs"]
COUNTED = ", ".join(f"{c} long" for c in [*NODE, "parent_conv_id", "n_children", "n_leaves", "saved_tokens"]) + ", top boolean"


class Slots:
    """A minimal perfect hash of distinct 128-bit keys: a slot from 0 to n - 1 for each, and -1 for any other key.

    Keys alone in their cell of a level are placed there; the others try the next, smaller level. A slot keeps its key, so a
    lookup is certain.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels, self.high, self.low, placed = [], np.zeros(len(high), np.uint64), np.zeros(len(high), np.uint64), 0
        while len(high):
            size = 2 << len(high).bit_length()
            cells = self.cells(high, low, size, len(self.levels))
            alone = np.bincount(cells, minlength=size) == 1
            slots = placed + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            settled = alone[cells]
            self.high[slots[cells[settled]]], self.low[slots[cells[settled]]] = high[settled], low[settled]
            placed += int(settled.sum())
            high, low = high[~settled], low[~settled]

    @staticmethod
    def cells(high: np.ndarray, low: np.ndarray, size: int, level: int) -> np.ndarray:
        return ((mixed(high + np.uint64(level)) + low) & np.uint64(size - 1)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, slots) in enumerate(self.levels):
            cells = self.cells(high[open_], low[open_], len(alone), level)
            settled = alone[cells]
            found[open_[settled]] = slots[cells[settled]]
            open_ = open_[~settled]
        known = np.flatnonzero(found >= 0)
        wrong = (self.high[found[known]] != high[known]) | (self.low[found[known]] != low[known])
        found[known[wrong]] = -1
        return found


def subtree_sums(table: pa.Table) -> pa.Table:
    """Adds up beginnings (k1, k2, their parents' p1, p2, and what is known from below) towards the shorter ones."""
    column = {c: table.column(c).to_numpy() for c in table.column_names}
    high, low, up_high, up_low = (column[c].view(np.uint64) for c in ("k1", "k2", "p1", "p2"))
    slots = Slots(high, low)
    own, parent = slots.find(high, low), slots.find(up_high, up_low)
    children, leaves, saved, convs, above, depth = (np.zeros(len(own), np.int64) for _ in range(6))
    for flat, name in ((children, "n_children"), (leaves, "n_leaves"), (saved, "saved_tokens"), (convs, "conv_id"), (above, "parent_conv_id"), (depth, "depth")):
        flat[own] = column[name]
    up = np.empty(len(own), np.int64)
    up[own] = parent
    np.add.at(children, up[up >= 0], 1)
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[up[level] >= 0]
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    above = np.where(up >= 0, convs[up], above)
    sums = {"parent_conv_id": above, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "top": up < 0}
    return pa.table({c: column[c] for c in NODE} | {name: flat[own] for name, flat in sums.items()})


def rebuilt(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns of conversations with their shared starts put back: conv_id, at (from 0), a, b (hashes of the turn), chars and
    below (how many turns follow). Also conv_id and length of every conversation, those without turns included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        *(F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")))
    placed = group_positions(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "a", "b"))], "at", "n").select(
        "conv_id", "at", "n", "a", "b", "chars", (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)).alias("h"),
        (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("first"))
    placed = stored(placed, "turns")
    starts = placed.filter((F.col("conv_id") == F.col("first")) & (F.col("at") < MOST_SHARED))
    sizes = starts.filter("at = 0").select("first", F.col("n").alias("n_first"))
    borrowed = F.least("h", F.coalesce("n_first", F.lit(0)))
    sized = placed.join(sizes, "first", "left").withColumn("borrowed", borrowed).withColumn("length", F.col("borrowed") + F.greatest(F.col("n") - F.col("h"), F.lit(0)))
    lengths = sized.filter("at = 0").select("conv_id", "length", "h", "first")
    own = sized.filter("at >= h").withColumn("at", F.col("at") - F.col("h") + F.col("borrowed"))
    given = lengths.join(starts.select("first", "at", "a", "b", "chars"), "first").filter("at < h")
    columns = ["conv_id", "at", "a", "b", "chars", (F.col("length") - F.col("at") - 1).alias("below")]
    return own.select(columns).unionByName(given.select(columns)), lengths.select("conv_id", "length")


def key_of(*sums) -> list:
    return [F.xxhash64(F.lit(seed), *sums) for seed in (1, 2)]


def beginnings(conversations: DataFrame) -> DataFrame:
    """For every conversation each of its beginnings, from none of its turns to all: conv_id, depth, its key (k1, k2) and that
    without the last turn (p1, p2), the last turn's chars, and below.

    A key comes from running sums of hashes of turn and place, so a long conversation is spread over tasks as well.
    """
    turns, lengths = rebuilt(conversations)
    whole = [F.xxhash64(F.lit(seed), "at", "a", "b") for seed in (1, 2)]
    halves = {f"s{i}": part for i, part in enumerate(p for w in whole for p in (F.shiftrightunsigned(w, 32), w.bitwiseAND(F.lit(0xFFFFFFFF))))}
    summed = running_totals(turns, ["conv_id"], [F.col("at")], halves, totals=False)
    own, before = key_of(*halves), key_of(*(F.col(s) - part for s, part in halves.items()))
    nothing = key_of(*[F.lit(0).cast("long")] * 4)
    zero = F.lit(0).cast("long")
    deeper = summed.select("conv_id", (F.col("at") + 1).alias("depth"), own[0].alias("k1"), own[1].alias("k2"), before[0].alias("p1"), before[1].alias("p2"), "chars", "below")
    root = lengths.select("conv_id", zero.alias("depth"), nothing[0].alias("k1"), nothing[1].alias("k2"), zero.alias("p1"), zero.alias("p2"), zero.alias("chars"),
                          F.col("length").alias("below"))
    return stored(deeper.unionByName(root), "beginnings")


def members_hash(ends: DataFrame) -> DataFrame:
    """k1, k2 and ends_sha256 of the ascending conv_ids, comma-joined, of each key. Ids are joined where they are sorted, so a key
    that many conversations have moves as a few long strings, which are hashed one after the other."""
    parts = bucket_count(ends) // 8
    pieces = (ends.repartitionByRange(parts, "k1", "k2", "conv_id").withColumn("part", F.spark_partition_id()).groupBy("k1", "k2", "part")
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running, done = None, None, []
        for batch in batches:
            for *k, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids")), strict=True):
                if k == key:
                    running.update(f",{ids}".encode())
                else:
                    if key:
                        done.append((*key, running.hexdigest()))
                    key, running = k, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["k1", "k2", "ends_sha256"])
                done = []
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, running.hexdigest())], names=["k1", "k2", "ends_sha256"])

    return pieces.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "part").mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def shared_beginnings(conversations: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """Per distinct beginning of the conversations (conv_id, turn, role, text): conv_id (the smallest that starts so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (characters that sharing saves, over all continuations) and ends_sha256.

    Turns are ordered by turn, null first, then role and a hash of the text; null roles and texts are empty. Repeated rows are
    turns of their own. Rows without a conv_id are left out; an empty table gives an empty result.
    """
    paths = beginnings(conversations)
    nodes = stored(paths.groupBy("k1", "k2", "p1", "p2", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("below").alias("below"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")).drop("chars"), "nodes")
    turns = nodes.filter("depth = 0").agg(F.coalesce(F.sum("below"), F.lit(0))).first()[0]
    buckets = max(bucket_count(nodes), -(-turns // subtree))
    # Turns below one depth are counted once, so at most `buckets` beginnings of each depth are large.
    large = stored(nodes.filter((F.col("below") > turns // buckets) | (F.col("depth") == 0)), "large")
    key, up = ["k1", "k2"], {"p1": "k1", "p2": "k2"}
    above = large.select(*(F.col(k).alias(p) for p, k in up.items()), F.col("conv_id").alias("parent_conv_id"))
    entries = paths.join(above, list(up)).join(large, key, "left_anti").select("conv_id", F.col("k1").alias("subtree"), "parent_conv_id")
    zero = F.lit(0).cast("long")
    small = (nodes.join(large, key, "left_anti").join(entries, "conv_id").withColumn("bucket", F.pmod("subtree", F.lit(buckets)))
             .select("bucket", *NODE, "parent_conv_id", zero.alias("n_children"), zero.alias("n_leaves"), "saved_tokens"))
    small = stored(small.groupBy("bucket").applyInArrow(subtree_sums, COUNTED), "small")
    below = small.filter("top").groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("more"))
    known = below.select(*(F.col(p).alias(k) for p, k in up.items()), "n_children", "n_leaves", "more")
    known = large.join(known, key, "left").fillna(0, ["n_children", "n_leaves", "more"]).select(
        zero.alias("bucket"), *NODE, zero.alias("parent_conv_id"), "n_children", "n_leaves", (F.col("saved_tokens") + F.col("more")).alias("saved_tokens"))
    counted = small.unionByName(known.groupBy("bucket").applyInArrow(subtree_sums, COUNTED))
    ends = members_hash(paths.filter("below = 0").select("k1", "k2", "conv_id"))
    return counted.join(ends, key, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """What conversations have in common from their first turn on."""
    return shared_beginnings(read_table(spark, data_dir, "conversations"))
