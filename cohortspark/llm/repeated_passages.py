"""Removes passages that already occurred earlier in a collection, found with a suffix array of many texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import SliceHash, byte_view, mixed, read_table, stored, texts_of
from cohortspark.llm.exchange import PACKED, bucket_count, chunks, packed, unpacked

#: Bytes that must recur for a passage to count as repeated.
MATCH_BYTES = 100
#: Length of the seeds that choose which passages are compared.
SEED_BYTES = 32
#: Passages in one suffix array; those around a seed that has more of them are compared window by window.
COLLECTION = 20_000

GONE, READ = 0, 1
SPANS = "doc_id long, start long, end long"


def runs_of_windows(data: np.ndarray, bounds: np.ndarray, match: int, seed: int) -> tuple[np.ndarray, ...]:
    """Cut every text's windows of `match` bytes into runs that share their smallest seed hash.

    Returns per run: that hash, a hash of all its bytes, the text, the first window's start, the number of windows
    and whether windows within it may be equal. Equal windows have equal seeds, so they are in runs with the same
    hash wherever they stand. Where they overlap by more than a seed, each seed in them recurs soon after, so
    looking at every so many seeds is enough to notice it.
    """
    span, found = match - seed + 1, []
    for i, j in chunks(bounds):
        part, cuts = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        if len(part) < match:
            continue
        hashes = SliceHash(part)
        low = seeds = hashes.windows(seed)
        width, step = 1, span // 2
        recurs = np.zeros(len(part) // step + 3, np.int64)
        for distance in range(1, span):
            later = seeds[distance::step]
            recurs[1:len(later) + 1] |= seeds[::step][:len(later)] == later
        recurs = recurs.cumsum()
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - span + width], low[span - width:])
        starts = np.unique(np.concatenate([np.flatnonzero(low[1:] != low[:-1]) + 1, cuts[:-1][cuts[:-1] < len(low)]]))
        text = np.searchsorted(cuts, starts, "right") - 1
        counts = np.minimum(np.append(starts[1:], len(low)), cuts[text + 1] - match + 1) - starts
        real = counts > 0
        starts, text, counts = starts[real], text[real], counts[real]
        pieces = -(-counts // span)  # texts that repeat themselves have long runs
        nth = np.arange(pieces.sum()) - np.repeat(pieces.cumsum() - pieces, pieces)
        starts, text, counts = np.repeat(starts, pieces) + nth * span, np.repeat(text, pieces), np.repeat(counts, pieces) - nth * span
        counts = np.minimum(counts, span)
        itself = recurs[(starts + counts + span - 2) // step + 1] > recurs[-(-starts // step)]
        found.append((low[starts], hashes.of(starts, starts + counts + match - 1), text + i, starts - cuts[text], counts, itself))
    kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool)
    return tuple(np.concatenate([np.zeros(0, k), *c]).astype(k) for k, c in zip(kinds, zip(*found, strict=True) if found else [()] * 6, strict=True))


def joined_spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Join spans that touch or overlap; they come by id and start, and their ends ascend too."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > ends[:-1])
    last = np.ones(len(ids), bool)
    last[:-1] = new[1:]
    return [ids[new], starts[new], ends[last]]


def sort_out(docs: DataFrame, match: int, seed: int) -> DataFrame:
    """kind, doc_id, start, size, seed: bytes that are repeated for sure (GONE), and passages to compare (READ).

    Of runs with the same bytes all but the first are repeated. The first ones are compared if their seed is in
    different runs, or if they may repeat themselves. Each batch sends one entry for runs with the same bytes, however many there are.
    """
    buckets = bucket_count(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            seeds, bytes_, text, starts, counts, itself = runs_of_windows(*byte_view(batch.column(1)), match, seed)
            ids = batch.column(0).to_numpy()[text]
            whole = mixed(seeds + bytes_)
            order = np.argsort(whole, kind="stable")  # the runs are by id and start, so the first of each kind stays
            again = np.zeros(len(order), bool)
            again[order[1:]] = whole[order[1:]] == whole[order[:-1]]
            spans = joined_spans(ids[again], starts[again], (starts + counts + match - 1)[again])
            yield packed(GONE, spans[0].astype(np.uint64), spans, buckets)
            yield packed(READ, seeds[~again], [seeds[~again], bytes_[~again], ids[~again], starts[~again].astype(np.uint32), (counts + 128 * itself)[~again].astype(np.uint8)], buckets)

    def compare(table: pa.Table) -> pa.Table:
        ids, starts, ends = unpacked(table, GONE, ["i8", "i8", "i8"])
        seeds, bytes_, owners, first, counts = unpacked(table, READ, ["u8", "u8", "i8", "u4", "u1"])
        itself, counts = counts > 127, counts & 127
        order = np.argsort(seeds, kind="stable")
        same = seeds[order[1:]] == seeds[order[:-1]]
        shared = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)] | itself[order]]
        shared = shared[np.lexsort((first[shared], owners[shared], bytes_[shared], seeds[shared]))]
        seeds, bytes_, owners, first, counts, itself = (c[shared] for c in (seeds, bytes_, owners, first.astype(np.int64), counts.astype(np.int64), itself))
        new_seed = np.concatenate([[True], seeds[1:] != seeds[:-1]])[:len(seeds)]
        new = new_seed | np.concatenate([[True], bytes_[1:] != bytes_[:-1]])[:len(seeds)]
        group = new_seed.cumsum() - 1
        several = np.bincount(group[new], minlength=1)[group] > 1 if len(group) else new
        read, sizes = new & (several | itself), counts + match - 1
        return pa.table({
            "kind": pa.array(np.repeat([GONE, READ], [len(ids) + (~new).sum(), read.sum()]), pa.int32()),
            "doc_id": np.concatenate([ids, owners[~new], owners[read]]), "start": np.concatenate([starts, first[~new], first[read]]),
            "size": np.concatenate([ends - starts, sizes[~new], sizes[read]]),
            "seed": np.concatenate([np.zeros(len(ids) + (~new).sum(), np.int64), seeds[read].view(np.int64)])})

    return (texts_of(docs).mapInArrow(cut, PACKED).groupBy("bucket")
            .applyInArrow(compare, "kind int, doc_id long, start long, size long, seed long"))


class Collection:
    """Burrows-Wheeler transform and common prefixes of many short texts, built column by column.

    The suffixes of all texts are in order; `before` has the byte before each and `common` how many bytes
    it shares with the one above. A round adds one byte of each text, from its end on: where the suffix c + S
    belongs follows from the number of suffixes above S that also have c before them, and what it
    shares with its neighbours from the smallest value of `common` between those. Byte 0 is kept for a
    text's beginning, so a text's own zero bytes are written as 255, which UTF-8 doesn't use.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        data = np.where(data == 0, 255, data).astype(np.uint8)
        begins, self.sizes = bounds[:-1], np.diff(bounds)
        n = len(begins)
        self.before, self.common = data[bounds[1:] - 1], np.zeros(n, np.uint8)
        place = np.arange(n)
        for length in range(1, int(self.sizes.max(initial=0)) + 1):
            order, rank = self._ranks()
            active = np.flatnonzero(self.sizes >= length)
            at = place[active]
            nth, zeros = rank[at], len(order) - np.count_nonzero(self.before)
            symbols, shared = self.before[order], np.append(self.common, np.uint8(0))

            def smallest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                by = np.argsort(high)
                out = np.empty(len(low), np.uint8)
                out[by] = np.minimum.reduceat(shared, np.stack([low[by] + 1, high[by] + 1], 1).ravel())[::2]
                return out

            above, below = nth - 1, np.minimum(nth + 1, len(order) - 1)
            has_above = (above >= zeros) & (symbols[above] == symbols[nth])
            has_below = (nth + 1 < len(order)) & (symbols[below] == symbols[nth])
            place[active] = new = n + nth - zeros
            next_byte = np.where(self.sizes[active] > length, data[np.maximum(bounds[active + 1] - length - 1, begins[active])], 0)

            old = np.ones(len(order) + len(active), bool)
            old[new] = False
            before, common = np.empty(len(old), np.uint8), np.empty(len(old), np.uint8)
            before[old], common[old] = self.before, self.common
            before[new], common[new] = next_byte, 0
            if has_above.any():
                common[new[has_above]] = 1 + smallest(order[above[has_above]], at[has_above])
            if has_below.any():
                common[new[has_below] + 1] = 1 + smallest(at[has_below], order[below[has_below]])
            self.before, self.common = before, common

    def _ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes by the byte before them, and each one's place in that order."""
        order = np.argsort(self.before, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return order, rank

    def windows(self, match: int) -> tuple[np.ndarray, np.ndarray]:
        """For each window of `match` bytes, by text and start, a number that equal windows share; and the first window of each text."""
        group = np.cumsum(self.common < match)
        _, rank = self._ranks()
        n, zeros = len(self.sizes), len(rank) - np.count_nonzero(self.before)
        counts = np.maximum(self.sizes - match + 1, 0)
        firsts = np.concatenate([[0], counts.cumsum()])
        found, place = np.zeros(firsts[-1], np.int64), np.arange(n)
        for length in range(1, int(self.sizes.max(initial=0)) + 1):
            active = np.flatnonzero(self.sizes >= length)
            place[active] = n + rank[place[active]] - zeros
            if length >= match:
                found[firsts[active] + self.sizes[active] - length] = group[place[active]]
        return found, firsts


def repeated_in(passages: DataFrame, match: int) -> DataFrame:
    """Spans whose windows of `match` bytes occur earlier within the same collection (collection, doc_id, start, passage)."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = table.column("passage").to_pylist()
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        group, firsts = Collection(np.frombuffer(b"".join(texts), np.uint8), bounds).windows(match)
        again = np.ones(len(group), bool)
        again[np.unique(group, return_index=True)[1]] = False  # the windows are by id and start
        at = np.flatnonzero(again)
        text = np.searchsorted(firsts, at, "right") - 1
        starts = table.column("start").to_numpy()[text] + at - firsts[text]
        return pa.table(dict(zip(("doc_id", "start", "end"), joined_spans(table.column("doc_id").to_numpy()[text], starts, starts + match), strict=True)))

    return passages.groupBy("collection").applyInArrow(search, SPANS)


def repeated_windows(passages: DataFrame, match: int) -> DataFrame:
    """The bytes that repeated_in finds, as a span for each window, for any number of passages around one seed.

    Spark deals out the windows by hash and keeps the earliest place of each, so no task needs all passages.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            sizes = np.array([len(t) for t in texts], np.int64)
            counts = np.maximum(sizes - match + 1, 0)
            text = np.repeat(np.arange(len(texts)), counts)
            at = np.arange(len(text)) - (counts.cumsum() - counts)[text]
            hashes = SliceHash(np.frombuffer(b"".join(texts), np.uint8)).windows(match)[(sizes.cumsum() - sizes)[text] + at]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(batch.column(0).to_numpy()[text]), pa.array(batch.column(1).to_numpy()[text] + at)],
                                             names=["window", "doc_id", "start"])

    windows = stored(passages.select("doc_id", "start", "passage").mapInArrow(cut, "window long, doc_id long, start long"), "windows")
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    return windows.join(first, "window").filter(place > F.col("first")).select("doc_id", "start", (F.col("start") + match).alias("end"))


def repeated_spans(docs: DataFrame, match: int = MATCH_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """Byte spans (doc_id, start, end) of each text that `match`-byte strings cover which start earlier in the collection too.

    Earlier is in a document of smaller doc_id, or further up in the same one. Spans can overlap.
    """
    found = stored(sort_out(docs, match, seed), "passages")
    sure = found.filter(F.col("kind") == GONE).select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
    reads = found.filter(F.col("kind") == READ)
    collections = max(1, reads.count() // COLLECTION)
    passage = F.expr("substring(cast(text AS binary), cast(start + 1 AS int), cast(size AS int))")
    crowded = stored(reads.groupBy("seed").count().filter(F.col("count") > COLLECTION).select("seed"), "crowded-seeds")

    def passages(some: DataFrame) -> DataFrame:
        return (some.join(texts_of(docs), "doc_id")
                .select(F.pmod("seed", F.lit(collections)).alias("collection"), "doc_id", "start", passage.alias("passage")))

    if crowded.isEmpty():
        return sure.union(repeated_in(passages(reads), match))
    return (sure.union(repeated_in(passages(reads.join(crowded, "seed", "left_anti")), match))
            .union(repeated_windows(passages(reads.join(crowded, "seed")), match)))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, text and the spans found in it."""
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts_of(docs).join(by_doc, "doc_id", "left")


def without(text: bytes, spans: list[dict] | None, whole_characters: bool = False) -> tuple[bytes, int]:
    """The text less its spans, and the number of runs removed; of characters removed in part all bytes stay if wanted so."""
    kept, end, runs = [], 0, 0
    closed = []
    for span in sorted((s["start"], s["end"]) for s in spans or ()):
        if closed and span[0] <= closed[-1][1]:
            closed[-1][1] = max(closed[-1][1], span[1])
        else:
            closed.append(list(span))
    for start, stop in closed:
        if whole_characters:
            while start < stop and text[start] & 0xC0 == 0x80:
                start += 1
            while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
                stop -= 1
        kept.append(text[end:start])
        end, runs = stop, runs + (stop > start)
    return b"".join([*kept, text[end:]]), runs


def removal_report(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 after its repeated passages are removed.

    Null texts count as empty. Rows with equal doc_id aren't expected; each is reported with the spans of both.
    """
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text = (text or "").encode()
                kept, runs = without(text, spans)
                rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], names=[c.split()[0] for c in schema.split(", ")])

    return with_spans(docs, repeated_spans(docs, match)).mapInArrow(report, schema)


def without_repeats(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """The documents with repeated passages cut from their texts, at whole characters; n_chars, if there, follows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without(t.encode(), s, True)[0].decode() for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["_id", "_text"])

    spans = repeated_spans(docs, match)
    changed = with_spans(docs, spans).filter("text IS NOT NULL AND spans IS NOT NULL").mapInArrow(cut, "_id long, _text string")
    cut_text = changed["_text"]
    new = {"text": F.coalesce(cut_text, docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut_text.isNotNull(), F.length(cut_text)).otherwise(docs["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return docs.join(changed, docs["doc_id"] == changed["_id"], "left").select(*[new.get(c, docs[f"`{c}`"]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 100 bytes that occur earlier leaves of every document."""
    return removal_report(read_table(spark, data_dir, "documents"))
