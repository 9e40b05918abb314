"""Mixes sources to target weights on a low-discrepancy schedule, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import read_table, stored
from cohortspark.operators.ordering import group_positions, running_totals

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
#: Where a word begins after white space.
BETWEEN_WORDS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def golden_point(i: Column) -> Column:
    """The i-th point of the golden-ratio sequence in [0, 1); split in two products to keep its precision for large i."""
    high, low = F.shiftright(i, 20), i.bitwiseAND(F.lit((1 << 20) - 1))
    x = high * F.lit(GOLDEN * (1 << 20) % 1) + low * F.lit(GOLDEN)
    return x - F.floor(x)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_no (from 0), source_size and target.

    The targets share out all words by weight. None exceeds `repeats` times its source; what is over is
    shared by weight among the others. With the sources in order of that limit per weight, those at their
    limit come first, so running sums tell where they end.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = group_positions(totals, ["one"], [F.col("source").isNull(), F.col("source")], "source_no", "sources")
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * repeats)
    lined = running_totals(ranked, ["one"], [F.col("limit") / F.col("weight"), F.col("source_no")],
                           {"limits": F.col("limit"), "weights": F.col("weight").cast("long"), "sizes": F.col("source_size")})
    rest = F.col("sizes_total") - (F.col("limits") - F.col("limit"))
    level = rest / (F.col("weights_total") - (F.col("weights") - F.col("weight")))  # words per weight if the earlier are at their limit
    lined = lined.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    shared = lined.filter(~F.col("full")).agg(F.max("level")).first()[0]  # the first source below its limit sets it
    return lined.select("source", "source_no", "source_size", F.when(F.col("full"), F.col("limit").cast("double"))
                        .otherwise(F.col("weight") * F.lit(float(shared or 0))).alias("target"))


def slots_by_source(targets: DataFrame, block_words: int) -> DataFrame:
    """slot, source_no, nth and slots: each slot's source, its rank among that source's slots and their number.

    Golden-ratio points fall evenly into the sources' shares of [0, 1). A source too small for any point
    gets one slot at the end.
    """
    spark = targets.sparkSession
    shares = running_totals(targets.filter("target > 0").withColumn("one", F.lit(1)), ["one"], [F.col("source_no")], {"upto": F.col("target")})
    total, cells = shares.agg(F.max("upto_total"), F.count(F.lit(1)) * 8).first()
    count = int(-(-(total or 0) // block_words))
    cell = lambda x: F.least(F.floor(x * F.lit(cells)), F.lit(cells - 1)).cast("long")
    low, high = (F.col("upto") - F.col("target")) / F.col("upto_total"), F.col("upto") / F.col("upto_total")
    spans = (shares.select("source_no", low.alias("low"), high.alias("high"))
             .withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))))
    points = spark.range(count).select(F.col("id").alias("slot"), golden_point(F.col("id") + 1).alias("at")).withColumn("cell", cell(F.col("at")))
    hit = points.join(spans, "cell").filter("at >= low AND at < high").groupBy("slot").agg(F.min("source_no").alias("source_no"))
    hit = stored(hit, "slots")
    missed = shares.join(hit, "source_no", "left_anti").select((F.col("source_no") + count).alias("slot"), "source_no")
    return group_positions(hit.unionByName(missed), ["source_no"], [F.col("slot")], "nth", "slots")


def schedule(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS,
             block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The mix: which words of which document each slot takes.

    Each source is a line of its documents in shuffled order, repeated up to `repeats` times and cut into
    as many equal blocks as it has slots; its k-th slot takes its k-th block. Returns doc_id, line_no (the
    document's place in its source), source_no, size, source_size, target, slot and words; a document of which
    nothing is taken has one row with a null slot. Null texts have no words; null is a source of its own; rows
    with equal doc_id are separate documents; an empty table gives an empty mix.
    """
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, repeats), "targets")
    slots = stored(slots_by_source(targets, block_words), "ranked")

    dealt = targets.join(slots.groupBy("source_no").agg(F.max("slots").alias("slots")), "source_no", "left")
    known = sizes.join(dealt, sizes.source.eqNullSafe(dealt.source)).drop("source")
    line = running_totals(known, ["source_no"], [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")],
                          {"upto": F.col("size"), "line_no": F.lit(1).cast("long")}, totals=False)
    line = line.withColumn("take", F.round("target").cast("long"))

    turn = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    parts = (line.filter("size > 0 AND take > 0").withColumn("turn", turn)
             .withColumn("from", F.col("turn") * F.col("source_size") + F.col("upto") - F.col("size"))
             .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("take"))).filter("from < to"))
    short, longer = F.expr("take div slots"), F.expr("take % slots")  # the first `longer` blocks have a word more
    block = lambda x: F.expr(f"IF({x} < (take % slots) * (take div slots + 1), {x} div (take div slots + 1), "
                             f"(take % slots) + ({x} - (take % slots) * (take div slots + 1)) div greatest(take div slots, 1))")
    begins = lambda k: k * short + F.least(k, longer)
    nth = F.col("nth")
    parts = (parts.withColumn("nth", F.explode(F.sequence(block("`from`"), block("(`to` - 1)"))))
             .withColumn("words", F.least(F.col("to"), begins(nth + 1)) - F.greatest(F.col("from"), begins(nth)))
             .join(slots.select("source_no", "nth", "slot"), ["source_no", "nth"]))
    columns = ["doc_id", "line_no", "source_no", "size", "source_size", "target", "slot", "words"]
    untaken = line.filter("size = 0 OR take <= upto - size").withColumn("slot", F.lit(None).cast("long")).withColumn("words", F.lit(0).cast("long"))
    return parts.select(columns).unionByName(untaken.select(columns))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words the mix takes with repeats."""
    keys = ["doc_id", "source_no", "line_no", "size", "source_size", "target"]
    return schedule(docs, **options).groupBy(*keys).agg(F.sum("words").alias("taken")).drop("source_no", "line_no")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their columns: as often as they are taken, the last time cut to the words taken.

    A document with equal doc_id rows is returned for each of them as often as the first one is taken.
    """
    taken = (taken_words(docs, **options).filter("taken > 0").groupBy("doc_id")
             .agg(F.struct(F.first("size").alias("size"), F.first("taken").alias("taken")).alias("_mix")))
    size, want = F.col("_mix.size"), F.col("_mix.taken")
    copies = docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(want / size))))
    words = want - (F.col("_copy") - 1) * size
    leading = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")  # then the first part has no word
    cut = F.array_join(F.slice(F.split("text", BETWEEN_WORDS), F.lit(1), (words + leading).cast("int")), "")
    partly = words < size
    changed = {"text": F.when(partly, cut).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(partly, F.length(cut)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    return taken_words(read_table(spark, data_dir, "documents"))
