"""Links documents whose sets of word shingles are nearly equal, and joins links to groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import SliceHash, byte_view, mixed, read_table, stored, texts_of
from cohortspark.llm.components import components
from cohortspark.llm.exchange import PACKED, bucket_count, chunks, packed, unpacked

#: Shingles of the texts that one task compares; larger groups are cut into blocks.
BLOCK_SHINGLES = 4_000_000

#: Long lists that are searched before it is looked at again who can still share enough.
PROBES = 16

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
PART, WHOLE, SIZE, SAME, NEAR = range(5)

#: Size of the table that counts shingles (2 to this), and of the filter that tells which texts are compared.
SLOT_BITS, FILTER_BITS = 20, 25


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `width` words, lower-cased in A-Z; with fewer words, of them all."""
    data, bounds = byte_view(texts)
    sets = []
    for i, j in chunks(bounds):
        part, cuts = LOWER[data[bounds[i]:bounds[j]]], bounds[i:j + 1] - bounds[i]
        inside = ~SPACE[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        inner = cuts[(cuts > 0) & (cuts < len(part))]
        first[inner] = inside[inner]
        last[inner - 1] = inside[inner - 1]
        starts = np.flatnonzero(first)
        words = SliceHash(part).of(starts, np.flatnonzero(last) + 1)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mixed(runs + words[k:k + len(runs)])
        at = np.searchsorted(starts, cuts)
        for low, high in zip(at, at[1:], strict=False):
            if high - low >= width:
                sets.append(np.unique(runs[low:high - width + 1]))
            else:
                whole = np.full(int(high > low), high - low, np.uint64)
                for word in words[low:high]:
                    whole = mixed(whole + word)
                sets.append(whole)
    return sets


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have each shingle, at least: shingles are counted in a table of fixed size, several to a place."""
    pieces, size = 64, 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in batches:
            total += np.bincount(slots(np.concatenate([*shingle_sets(batch.column(0), width), np.zeros(0, np.uint64)])), minlength=size).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array([c.tobytes() for c in np.split(total, pieces)], pa.binary())],
                                         names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in table.column("counts").to_pylist())
        return pa.table({"piece": table.column("piece")[:1], "counts": [np.minimum(total, (1 << 32) - 1).astype(np.uint32).tobytes()]})

    counted = texts_of(docs).select("text").mapInArrow(count, "piece int, counts binary").groupBy("piece").applyInArrow(add, "piece int, counts binary")
    found = sorted(counted.collect(), key=lambda r: r.piece)
    return np.concatenate([np.frombuffer(r.counts, np.uint32) for r in found] or [np.zeros(size, np.uint32)])


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Parts:
    """Splits shingle sets so that two sets with a Jaccard similarity of `percent` or more have a part in common.

    Similar sets of at most u shingles differ in at most k = 2u (100 - percent) / (100 + percent). Dealt by hash into
    k + 1 + r parts, at least r + 1 parts are the same in both. So each set can do without the r parts that others share most
    easily: those whose rarest shingle is the most common. The best of the same parts then stays in both sets. Sizes are in classes
    with a k each; a set is also split for the next classes where similar larger sets can be. Empty parts count as the most common
    ones; sets that keep one get a part in common instead.
    """

    def __init__(self, percent: int, counts: np.ndarray):
        self.percent, self.counts = percent, counts
        self.classes, low = [], 0  # (smallest size, parts, k)
        while low < 1 << 40:
            high = max(low + 1, low * 27 // 20)
            k = 2 * high * (100 - percent) // (100 + percent)
            self.classes.append((low + 1, k + 1 + k // 4 + (k > 0), k))
            low = high
        self.lows = [c[0] for c in self.classes]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the parts that the set keeps, each with its class."""
        n, found = len(shingles), []
        values, high, common = mixed(shingles + np.uint64(1)), shingles >> np.uint64(32), self.counts[slots(shingles)]
        c = int(np.searchsorted(self.lows, n, "right")) - 1
        while c < len(self.lows) and (self.lows[c] <= n or self.lows[c] * self.percent <= 100 * n):
            _, parts, k = self.classes[c]
            part = high * np.uint64(parts) >> np.uint64(32)  # ascending, as the shingles are
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            keys = mixed(np.add.reduceat(values, starts) + mixed(part[starts] + np.uint64(c << 40)))
            found.append(keys[np.lexsort((keys, np.minimum.reduceat(common, starts)))[:k + 1]])
            if len(starts) <= k:
                found.append(mixed(np.array([c + (1 << 50)], np.uint64)))
            c += 1
        return np.concatenate(found)


def to_smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest id of each key, and a pair (id, smallest id) for every other entry: keys, smallest, others, theirs."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    smallest = ids[first][np.cumsum(first) - 1] if len(ids) else ids
    other = ids != smallest
    return keys[first], ids[first], ids[other], smallest[other]


def unique_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)]
    return a[new], b[new]


def shared_parts(docs: DataFrame, width: int, percent: int, counts: Broadcast) -> DataFrame:
    """kind, a, b: each document's number of shingles (SIZE), its link to an equal set (SAME) or to one with an equal part (NEAR).

    Links lead to the smallest id that shares the set or part. They are drawn within each batch first, which then
    sends one entry for each set or part, however many documents have it.
    """
    buckets = bucket_count(docs)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent, counts.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            sets = shingle_sets(batch.column(1), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield packed(SIZE, ids.astype(np.uint64), [ids, sizes], buckets)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            whole = np.array([mixed(s).sum(dtype=np.uint64) for s in sets if len(s)]) + sizes[full].astype(np.uint64)
            split_sets = [parts.of(sets[i]) for i in full]
            for kind, link, keys, owners in ((WHOLE, SAME, mixed(whole), ids[full]),
                                             (PART, NEAR, np.concatenate(split_sets), np.repeat(ids[full], [len(p) for p in split_sets]))):
                keys, smallest, a, b = to_smallest(keys, owners)
                yield packed(kind, keys, [keys, smallest], buckets)
                if len(a):
                    a, b = unique_pairs(a, b)
                    yield packed(link, a.astype(np.uint64), [a, b], buckets)

    def link(table: pa.Table) -> pa.Table:
        found = {SIZE: unpacked(table, SIZE, ["i8", "i8"])}
        for kind, link in ((WHOLE, SAME), (PART, NEAR)):
            near = unpacked(table, link, ["i8", "i8"])
            _, _, a, b = to_smallest(*unpacked(table, kind, ["u8", "i8"]))
            found[link] = unique_pairs(np.concatenate([near[0], a]), np.concatenate([near[1], b]))
        return pa.table({"kind": pa.array(np.repeat(list(found), [len(a) for a, _ in found.values()]), pa.int32()),
                         "a": np.concatenate([a for a, _ in found.values()]), "b": np.concatenate([b for _, b in found.values()])})

    return texts_of(docs).mapInArrow(split, PACKED).groupBy("bucket").applyInArrow(link, "kind int, a long, b long")


class InvertedLists:
    """For each shingle the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members, self.sizes = members, np.array([len(sets[m]) for m in members])
        shingles = np.concatenate([sets[m] for m in members])
        owners = np.repeat(np.arange(len(members)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners = owners[order]
        self.shingles, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.places = np.repeat(np.arange(len(self.shingles)), self.lengths) * len(members) + self.owners

    def search(self, query: np.ndarray, percent: int) -> list[int]:
        """The members whose similarity with the query is at least percent, by the DivideSkip method.

        They share at least `least` shingles with it. The longest `least` - 1 lists are set aside, so such a member
        is in one of the short ones, which are merged. What they hold is then looked up in the long ones by binary
        search, the shorter first, as long as it can still share enough.
        """
        least = -(-percent * len(query) // 100)
        at = np.searchsorted(self.shingles, query)
        known = at < len(self.shingles)
        at = at[known][self.shingles[at[known]] == query[known]]
        if len(at) < least:
            return []
        at = at[np.argsort(self.lengths[at], kind="stable")]
        short, long = at[:len(at) - least + 1], at[len(at) - least + 1:]
        merged = np.concatenate([self.owners[i:i + n] for i, n in zip(self.starts[short], self.lengths[short], strict=True)])
        members, shared = np.unique(merged, return_counts=True)
        needed = -(-percent * (len(query) + self.sizes[members]) // (100 + percent))
        for i in range(0, len(long), PROBES):
            able = shared + len(long) - i >= needed
            members, shared, needed = members[able], shared[able], needed[able]
            if not len(members):
                return []
            wanted = long[i:i + PROBES, None] * len(self.members) + members
            place = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            shared = shared + (self.places[place] == wanted).sum(0)
        return self.members[members[shared >= needed]].tolist()


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links between similar ones would.

    Searches spread from a set over those not reached yet; the lists are built anew when half of them are.
    """
    waiting, links = np.ones(len(sets), bool), []
    lists, left = InvertedLists(sets, np.arange(len(sets))), len(sets)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], left, reached = False, left - 1, [root]
        while reached and left:
            if 2 * left < len(lists.members):
                lists = InvertedLists(sets, np.flatnonzero(waiting))
            query = reached.pop()
            for other in lists.search(sets[query], percent):
                if waiting[other]:
                    waiting[other], left = False, left - 1
                    reached.append(other)
                    links.append((query, other))
    return links


def search_blocks(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within each block of rows (candidates, block, doc_id, text, asked, piece).

    Without `asked` rows, enough links to join what is similar. With them, each asked text is searched for among the
    others and linked once to each piece that it is similar to.
    """

    def search(table: pa.Table) -> pa.Table:
        ids, asked, pieces = (table.column(c).to_numpy() for c in ("doc_id", "asked", "piece"))
        sets = shingle_sets(table.column("text").combine_chunks(), width)
        links = []
        if not asked.any():
            links = [(ids[i], ids[j]) for i, j in spanning_links(sets, percent)]
        elif not asked.all():
            lists = InvertedLists(sets, np.flatnonzero(~asked))
            for i in np.flatnonzero(asked):
                links += {pieces[j]: (ids[i], ids[j]) for j in lists.search(sets[i], percent)}.values()
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("candidates", "block").applyInArrow(search, "a long, b long")


def part_keys(texts: DataFrame, width: int, percent: int, counts: Broadcast) -> DataFrame:
    """doc_id and the hash of each part of its set (part), for rows (doc_id, text)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent, counts.value)
        for batch in batches:
            found = [parts.of(s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in shingle_sets(batch.column(1), width)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])), pa.array(np.concatenate(found))],
                                                 names=["doc_id", "part"])

    return texts.select("doc_id", "text").mapInArrow(split, "doc_id long, part long")


def block_pairs(pieces: DataFrame, parts: DataFrame, block_shingles: int) -> DataFrame:
    """Rows for search_blocks that look for what is outside a group's largest piece in the blocks of the others.

    `pieces` has candidates, doc_id, n_shingles, block and piece. A document is searched for in those other blocks only
    where one of its parts is. What is searched for in a block is cut into blocks itself, each with a copy of that block.
    """
    largest = pieces.groupBy("candidates", "piece").count().groupBy("candidates").agg(F.max_by("piece", F.struct("count", "piece")).alias("largest"))
    apart = pieces.join(largest, "candidates").filter("piece <> largest").withColumnRenamed("block", "own").drop("largest")
    places = pieces.join(parts, "doc_id").select("candidates", "part", "block").distinct()
    asked = stored(apart.join(parts, "doc_id").join(places, ["candidates", "part"]).filter("block <> own")
                   .select("candidates", "block", "doc_id", "piece", "n_shingles").distinct(), "asked")
    turns = asked.groupBy("candidates", "block").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("turns"))
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), "turns")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))
    columns = ["candidates", F.struct("block", "turn").alias("block"), "doc_id", "piece", "asked"]
    return (asked.join(turns, ["candidates", "block"]).withColumn("turn", turn).withColumn("asked", F.lit(True)).select(columns)
            .unionByName(pieces.join(turns, ["candidates", "block"]).withColumn("turn", every).withColumn("asked", F.lit(False)).select(columns)))


def only_texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts whose doc_id is among `ids`, and a few more: a filter of fixed size keeps the rest out of the shuffle that follows."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    bit = lambda s: F.expr(f"shiftleft(1L, CAST({s} % 64 AS int))")
    words = (ids.select(slot.alias("s")).groupBy(F.floor(F.col("s") / 64).alias("word")).agg(F.bit_or(bit("s")).alias("bits")))
    return (texts.withColumn("_slot", slot).join(F.broadcast(words), F.floor(F.col("_slot") / 64) == F.col("word"))
            .filter(F.col("bits").bitwiseAND(bit("_slot")) != 0).select(texts.columns))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least `percent`. Null texts and
    those without a word have an empty set and no link. Rows with equal doc_id have a row each and share their links.

    Documents that share a part of their sets are candidates; of exact copies one stands for all. Each group of
    candidates is compared in one task, or in blocks if it is large: every block also gets the group's smallest document,
    and what isn't joined with the group's largest piece after that is searched for in the other blocks, a block of it at
    a time. So nothing is missed, no task holds more than two blocks, and near copies, however many, meet in their own
    block only.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))
    found = stored(shared_parts(docs, width, percent, counts), "shared")
    sizes = found.filter(F.col("kind") == SIZE).select(F.col("a").alias("doc_id"), F.col("b").alias("n_shingles"))
    same = found.filter(F.col("kind") == SAME).select("a", "b")
    near = found.filter(F.col("kind") == NEAR).select("a", "b")

    # Copies join their group's parts of the collection, so they are left out only after the groups are known.
    copies = same.select(F.col("a").alias("doc_id")).distinct().withColumn("copy", F.lit(True))
    grouped = (components(near.union(same)).select(F.col("node").alias("doc_id"), F.col("component").alias("candidates")).join(sizes, "doc_id")
               .groupBy("candidates", "doc_id").agg(F.sum("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("rows"))
               .join(copies, "doc_id", "left").filter("copy IS NULL OR rows > 1").drop("copy", "rows"))
    blocks = (grouped.groupBy("candidates").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"), F.count(F.lit(1)).alias("members"))
              .filter("members > 1").drop("members"))
    grouped = stored(grouped.join(blocks, "candidates"), "candidates")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    texts = only_texts_of(grouped, texts_of(docs))
    dealt = grouped.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("candidates"), everywhere).otherwise(F.array(own))))
    dealt = dealt.withColumn("asked", F.lit(False)).withColumn("piece", F.lit(0).cast("long"))
    links = stored(search_blocks(dealt.join(texts, "doc_id"), width, percent), "links")

    large = grouped.filter("blocks > 1")
    if not large.isEmpty():
        joined = components(links)
        pieces = stored(large.join(joined, F.col("doc_id") == F.col("node"), "left")
                        .select("candidates", "doc_id", "n_shingles", own.alias("block"), F.coalesce("component", "doc_id").alias("piece")), "pieces")
        parts = stored(part_keys(pieces.select("doc_id").join(texts, "doc_id"), width, percent, counts), "parts")
        again = block_pairs(pieces, parts, block_shingles)
        links = links.union(search_blocks(again.join(texts, "doc_id"), width, percent))

    joined = components(same.union(links))
    return (sizes.join(joined, sizes.doc_id == joined.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
