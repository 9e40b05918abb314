"""Synthetic minority oversampling (SMOTE, Chawla et al. 2002) and its adaptive variant (ADASYN,
He et al. 2008), with exact k-nearest neighbours computed without comparing all pairs.

Neighbours: space is cut into boxes of about CELL_ROWS points each. A query first looks through its own
box. The k-th nearest point found there bounds how far off a nearer one can be, so after that the query only
visits the boxes that lie within this distance. Boxes are compared with their visitors as matrices, a
bounded number of rows at a time.

Synthetic rows get consecutive ids, a parent, a neighbour chosen by a seeded draw among the
parent's k nearest, and a seeded gap u in [0, 1): x + u (z - x).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import uniform
from cohortspark.operators.ordering import group_positions, running_totals

#: Points of a box, sampled points per box that decide where space is cut, visitors of a box in one task, and distances held at a time.
CELL_ROWS, CELL_SAMPLE, VISITORS, DISTANCES = 4096, 64, 200_000, 1 << 19


def _matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)


def cut_space(sample: np.ndarray, most: int) -> list[tuple[int, float, int, int]]:
    """Nodes (axis, cut, left, right) that halve the sample, each time along its widest axis, into boxes of at most `most` rows.
    A box is a node with axis -1, and its number stands in place of `left`."""
    nodes, waiting, boxes = [(0, 0.0, 0, 0)], [(0, sample)], 0
    while waiting:
        node, rows = waiting.pop()
        axis = int(rows.var(0).argmax()) if len(rows) else 0
        values = np.unique(rows[:, axis])
        if len(rows) <= most or len(values) < 2:
            nodes[node], boxes = (-1, 0.0, boxes, 0), boxes + 1
            continue
        cut = min(np.median(rows[:, axis]), values[-2])
        nodes[node] = (axis, float(cut), len(nodes), len(nodes) + 1)
        left = rows[:, axis] <= cut
        waiting += [(len(nodes), rows[left]), (len(nodes) + 1, rows[~left])]
        nodes += [(0, 0.0, 0, 0)] * 2
    return nodes


def boxes_of(nodes: list[tuple[int, float, int, int]], values: np.ndarray) -> np.ndarray:
    """The number of the box that each row lies in."""
    found, waiting = np.zeros(len(values), np.int32), [(0, np.arange(len(values)))]
    while waiting:
        node, rows = waiting.pop()
        axis, cut, left, right = nodes[node]
        if axis < 0:
            found[rows] = left
            continue
        low = values[rows, axis] <= cut
        waiting += [(left, rows[low]), (right, rows[~low])]
    return found


def nearest_in_box(ids: np.ndarray, points: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query's row, point's id, distance) of the k nearest points within each query's radius, smaller ids first at equal distance."""
    centre = points.mean(0)
    near, squares = points - centre, ((points - centre) ** 2).sum(1)
    step = max(1, DISTANCES // len(points))
    for first in range(0, len(queries), step):
        some = queries[first:first + step] - centre
        own = (some ** 2).sum(1)
        rough = squares - 2 * (some @ near.T)  # squared distances less the query's own square
        bound = radius[first:first + step] ** 2 - own
        if len(points) > k:
            far = ~np.isfinite(bound)
            bound[far] = np.partition(rough[far], k - 1, axis=1)[:, k - 1]
        # Rounding may move a rough distance by a few units in the last place of the largest square.
        row, column = np.nonzero(rough <= (bound + 1e-12 * (own + squares.max()))[:, None])
        total = np.zeros(len(row))
        for axis in range(points.shape[1]):
            total += (queries[first + row, axis] - points[column, axis]) ** 2
        distance = np.sqrt(total)
        order = np.lexsort((ids[column], distance, row))
        row, column, distance = row[order], column[order], distance[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = (place < k) & (distance <= radius[first + row])
        yield first + row[kept], ids[column[kept]], distance[kept]


def nearest_neighbours(points: DataFrame, queries: DataFrame, k: int, dim: int, id_col: str = "id", feat: str = "f") -> DataFrame:
    """Exact k nearest points (other than itself) of every query: (qid, nid, rank, dist).

    Queries must be points too. Ties at equal distance are broken by the smaller id.

    Identical vectors are collapsed first: of a vector shared by many points only its k + 1
    smallest ids can be anyone's neighbour (more than k copies at the same distance always win on
    id), so a vector repeated by a third of all rows costs k + 1 rows, not all pairs. Each distinct vector of a
    query is searched for once, under its smallest id.
    """
    pts = points.select(F.col(id_col).alias("pid"), F.col(feat).alias("pf"))
    members = group_positions(pts, ["pf"], [F.col("pid").asc()], pos="mpos", total="mult").checkpoint(eager=True)
    firsts = members.filter(F.col("mpos") <= k)
    single = members.filter("mult = 1").select(F.col("pid").alias("qid"), F.col("pid").alias("vid"))
    shared = members.filter("mult > 1").select(F.col("pid").alias("qid"), "pf").join(
        members.filter("mult > 1 AND mpos = 0").select(F.col("pid").alias("vid"), "pf"), "pf").select("qid", "vid")
    asked = queries.select(F.col(id_col).alias("qid")).join(single.unionByName(shared), "qid").checkpoint(eager=True)

    n = firsts.count()
    boxes = max(1, -(-n // CELL_ROWS))
    chance = F.pmod(F.xxhash64("pid"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = firsts.filter(chance < boxes * CELL_SAMPLE / max(1, n)).select("pf").toArrow() if boxes > 1 else None
    nodes = cut_space(_matrix(sample.column(0), dim), CELL_SAMPLE) if sample else [(-1, 0.0, 0, 0)]
    boxes = sum(node[0] < 0 for node in nodes)

    @F.arrow_udf("int")
    def box(column: pa.Array) -> pa.Array:
        return pa.array(boxes_of(nodes, _matrix(column, dim)))

    found_type = "id long, f array<double>, box int, found array<struct<dist: double, nid: long>>"

    def search(table: pa.Table) -> pa.Table:
        """Points (is_point) and queries (with a radius) of one box: the queries with their nearest points here."""
        rows = table.column("is_point").to_numpy()
        wanted = table.filter(table.column("radius").is_valid())
        values, radius = _matrix(table.column("f"), dim), wanted.column("radius").to_numpy()
        parts = list(nearest_in_box(table.column("id").to_numpy()[rows], values[rows], _matrix(wanted.column("f"), dim), radius, k + 1)) if rows.any() else []
        row, nid, dist = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        ends = np.searchsorted(row, np.arange(len(wanted) + 1)).astype(np.int32)
        found = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(dist), pa.array(nid)], ["dist", "nid"]))
        return pa.table({"id": wanted.column("id"), "f": wanted.column("f").cast(pa.list_(pa.float64())), "box": wanted.column("box"), "found": found})

    wanted = asked.select(F.col("vid").alias("pid")).distinct().withColumn("radius", F.lit(float("inf")))
    placed = firsts.select("pid", "pf", box("pf").alias("box")).join(wanted, "pid", "left").select(
        F.col("pid").alias("id"), F.col("pf").alias("f"), "box", F.lit(True).alias("is_point"), "radius")
    if boxes > 1:
        placed = placed.repartition(2 * boxes, "box").checkpoint(eager=True)
    found = placed.groupBy("box").applyInArrow(search, found_type)
    if boxes > 1:
        found = found.checkpoint(eager=True)
        corners = placed.groupBy("box").agg(F.array(*[F.min(F.col("f")[i]) for i in range(dim)]).alias("low"),
                                            F.array(*[F.max(F.col("f")[i]) for i in range(dim)]).alias("high")).collect()
        numbers, low, high = (np.array([r[c] for r in corners]) for c in ("box", "low", "high"))
        parts = -(-n // VISITORS)

        @F.arrow_udf("array<int>")
        def boxes_within(column: pa.Array, radius: pa.Array, own: pa.Array) -> pa.Array:
            values, limit = _matrix(column, dim), radius.to_numpy() * (1 + 1e-12)
            gap = np.zeros((len(values), len(numbers)))
            for axis in range(dim):
                value = values[:, axis, None]
                gap += np.maximum(0, np.maximum(low[:, axis] - value, value - high[:, axis])) ** 2
            row, column = np.nonzero((np.sqrt(gap) <= limit[:, None]) & (numbers != own.to_numpy()[:, None]))
            return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(values) + 1)).astype(np.int32), pa.array(numbers[column].astype(np.int32)))

        radius = F.when(F.size("found") > k, F.col("found")[k]["dist"]).otherwise(float("inf"))
        visits = found.withColumn("radius", radius).select(
            "id", "f", F.explode(boxes_within("f", "radius", "box")).alias("box"), F.lit(False).alias("is_point"), "radius",
            F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
        hosts = placed.withColumn("radius", F.lit(None).cast("double")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        further = hosts.unionByName(visits).repartition(2 * boxes * parts, "box", "part").groupBy("box", "part").applyInArrow(search, found_type)
        found = (found.unionByName(further.filter(F.size("found") > 0)).groupBy("id")
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found")))
    # Each query takes its vector's list without itself.
    best = asked.join(found.select(F.col("id").alias("vid"), "found"), "vid").select(
        "qid", F.posexplode(F.slice(F.filter("found", lambda p: p["nid"] != F.col("qid")), 1, k)).alias("rank", "_p"))
    return best.select("qid", "_p.nid", (F.col("rank") + 1).alias("rank"), "_p.dist")


def _consecutive_ids(quotas: DataFrame) -> DataFrame:
    """Rows (id, quota) -> (id, quota, start): start of each row's block of synthetic ids."""
    totals = running_totals(quotas.withColumn("_all", F.lit(0)), ["_all"], [F.col("id").asc()],
                            {"_end": F.col("quota").cast("long")}, totals=False)
    return totals.select("id", "quota", (F.col("_end") - F.col("quota")).alias("start"))


def _generate(minority: DataFrame, quotas: DataFrame, neighbours: DataFrame, seed: int) -> DataFrame:
    """Synthetic rows x + u (z - x) for each (parent, j < quota)."""
    starts = _consecutive_ids(quotas.filter(F.col("quota") > 0))
    k_eff = neighbours.groupBy("qid").agg(F.max("rank").alias("k_eff"))
    rows = (starts.join(k_eff, starts["id"] == k_eff["qid"], "inner")
            .select("id", "start", "k_eff", F.explode(F.sequence(F.lit(0), F.col("quota") - 1)).alias("j"))
            .withColumn("synthetic_id", F.col("start") + F.col("j"))
            .withColumn("rank", (F.floor(uniform(seed, "synthetic_id", F.lit("nn")) * F.col("k_eff")) + 1).cast("int"))
            .withColumn("u", uniform(seed, "synthetic_id", F.lit("gap"))))
    with_z = rows.join(neighbours.select(F.col("qid").alias("id"), "rank", "nid"), ["id", "rank"], "inner")
    x = minority.select(F.col("id"), F.col("f").alias("xf"))
    z = minority.select(F.col("id").alias("nid"), F.col("f").alias("zf"))
    out = with_z.join(x, "id", "inner").join(z, "nid", "inner")
    return out.select("synthetic_id", F.col("id").alias("parent_id"),
                      F.zip_with("xf", "zf", lambda a, b: a + F.col("u") * (b - a)).alias("f"))


def smote(minority: DataFrame, n_synthetic: int, dim: int, k: int = 5, seed: int = 42) -> DataFrame:
    """n_synthetic rows spread evenly over the minority rows (seeded order decides who gets the
    remainder), each interpolated towards one of the parent's k nearest minority rows.
    `minority` has columns id and f (array of doubles)."""
    m = minority.count()
    if m < 2 or n_synthetic <= 0:
        return minority.sparkSession.createDataFrame([], "synthetic_id long, parent_id long, f array<double>")
    base, extra = divmod(n_synthetic, m)
    order = group_positions(minority.select("id").withColumn("_all", F.lit(0)), ["_all"],
                            [uniform(seed, "id").asc(), F.col("id").asc()], pos="_p", total="_n")
    quotas = order.select("id", (F.lit(base) + (F.col("_p") < extra).cast("int")).alias("quota"))
    neighbours = nearest_neighbours(minority, minority, min(k, m - 1), dim)
    return _generate(minority, quotas, neighbours, seed)


def adasyn(rows: DataFrame, minority_label: int, n_synthetic: int, dim: int, k: int = 5, seed: int = 42) -> DataFrame:
    """Quotas follow each minority row's share of majority rows among its k nearest rows of
    either class, rounded by largest remainder so they sum to n_synthetic; rows whose neighbours
    are all minority get none. `rows` has columns id, f and label."""
    minority = rows.filter(F.col("label") == minority_label).select("id", "f")
    m = minority.count()
    empty = rows.sparkSession.createDataFrame([], "synthetic_id long, parent_id long, f array<double>")
    if m < 2 or n_synthetic <= 0:
        return empty
    mixed = nearest_neighbours(rows.select("id", "f"), minority, k, dim)
    labels = rows.select(F.col("id").alias("nid"), "label")
    # Read by three actions below (total, remainder, ranking): keep one row per minority point in
    # the checkpoint folder instead of repeating the neighbour search for each.
    ratio = (mixed.join(labels, "nid", "inner").groupBy("qid")
             .agg(F.avg((F.col("label") != minority_label).cast("double")).alias("r"))
             .checkpoint(eager=True))
    total_r = ratio.agg(F.sum("r")).first()[0] or 0.0
    if total_r == 0:
        return empty
    share = ratio.select(F.col("qid").alias("id"), (F.col("r") * n_synthetic / total_r).alias("q"))
    floors = share.withColumn("base", F.floor("q").cast("long")).withColumn("frac", F.col("q") - F.col("base"))
    remainder = n_synthetic - (floors.agg(F.sum("base")).first()[0] or 0)
    ranked = group_positions(floors.withColumn("_all", F.lit(0)), ["_all"], [F.col("frac").desc(), F.col("id").asc()],
                             pos="_p", total="_n")
    quotas = ranked.select("id", (F.col("base") + (F.col("_p") < remainder).cast("long")).alias("quota"))
    neighbours = nearest_neighbours(minority, minority, min(k, m - 1), dim)
    return _generate(minority, quotas, neighbours, seed)
