"""Admission panels across a patient's stays: validation, kinetics and event-by-horizon labels.

Rows are admissions ordered per patient by (time, episode). Positions come from range-partitioned
running counts, and look-back features join each row to the rows before it on (patient, position):
the shuffle key includes the position, so a patient with very many admissions is spread over
tasks instead of filling one window partition. Patient-level facts (first event time, last
admission) are aggregates joined back on the patient, which adaptive execution can split when one
patient is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.columns import bound_flag
from cohortspark.operators.ordering import group_positions

ENTITY_CANDIDATES = ["subject_id", "hadm_id", "stay_id"]


def find_entity(df: DataFrame, candidates: list[str] = ENTITY_CANDIDATES) -> str:
    """The first present of the candidate entity columns."""
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of {candidates} is a column")


def parse_time(c: Column) -> Column:
    """A timestamp without zone from a timestamp or text column; unparseable text becomes null."""
    return c.cast("string").try_cast("timestamp_ntz")


def validate_panel(panel: DataFrame, time: str = "admittime", end: str = "dischtime", episode: str = "hadm_id",
                   strict: bool = False, candidates: list[str] = ENTITY_CANDIDATES) -> DataFrame:
    """One row per check with the number of offending admissions: null entity, null or
    unparseable start, null end, end before start, and episodes on more than one row.

    In strict mode a null or unparseable start time fails the job.
    """
    entity = find_entity(panel, candidates)
    t, e = parse_time(F.col(time)), parse_time(F.col(end))
    per_episode = panel.groupBy(episode).agg(F.count(F.lit(1)).alias("_rows"))
    dup_rows = per_episode.filter(F.col("_rows") > 1).agg(F.sum("_rows").alias("dup"))
    counts = panel.agg(
        F.count_if(F.col(entity).isNull()).alias("null_entity"),
        F.count_if(t.isNull()).alias("null_admittime"),
        F.count_if(e.isNull()).alias("null_dischtime"),
        F.count_if(e < t).alias("dischtime_before_admittime"),
    ).withColumn("_k", F.lit(1)).join(dup_rows.withColumn("_k", F.lit(1)), "_k", "left")
    checks = ["null_entity", "null_admittime", "null_dischtime", "dischtime_before_admittime"]
    stacked = F.explode(F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_rows")) for c in checks],
        F.struct(F.lit("duplicate_admission").alias("check"), F.coalesce("dup", F.lit(0)).cast("long").alias("n_rows"))))
    report = counts.select(stacked.alias("r")).select("r.*")
    if strict:
        bad = report.filter((F.col("check") == "null_admittime") & (F.col("n_rows") > 0)).count()
        if bad:
            raise ValueError("panel has admissions with a null or unparseable admission time")
    return report


def order_panel(panel: DataFrame, entity: str = "subject_id", time: str = "admittime",
                episode: str = "hadm_id") -> DataFrame:
    """Add _pos, the 0-based position of each admission in its patient's (time, episode) order."""
    return group_positions(panel, [entity], [F.col(time).asc(), F.col(episode).asc()], pos="_pos",
                           total="_npos").drop("_npos")


def lookback(ordered: DataFrame, entity: str, values: dict[str, Column], n: int) -> DataFrame:
    """For each row, the values of the rows 0..n-1 positions back, as arrays `{name}_back` with
    index k holding the value k rows back (null where there is no such row)."""
    names = list(values)
    sent = ordered.select(entity, "_pos", *[values[k].alias(f"_s_{k}") for k in names],
                          F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_lag"))
    targets = sent.withColumn("_target", F.col("_pos") + F.col("_lag"))
    gathered = targets.groupBy(entity, "_target").agg(*[
        F.array(*[F.max(F.when(F.col("_lag") == k, F.col(f"_s_{nm}"))) for k in range(n)]).alias(f"{nm}_back")
        for nm in names], F.max("_lag").alias("_depth"))
    return ordered.join(gathered.withColumnRenamed("_target", "_pos"), [entity, "_pos"], "left")


def _sample_std(arr: Column) -> Column:
    """Sample standard deviation of the non-null elements of an array; null under two values."""
    vals = F.filter(arr, lambda x: x.isNotNull())
    cnt = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / cnt
    ss = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(cnt >= 2, F.sqrt(ss / (cnt - 1)))


def kinetics(panel: DataFrame, signals: dict[str, str], rules: dict[str, tuple[float | None, float | None]],
             entity: str = "subject_id", time: str = "admittime", episode: str = "hadm_id", n: int = 3) -> DataFrame:
    """Per admission and signal: previous admission's value (_last), _delta, hourly _slope (null
    for a zero gap), rolling sample std over the last n admissions (_vol, needs two values) and,
    where a rule exists, an inclusive abnormal flag (_abn_flag, null as 0) with its rolling mean
    (_abn_burden, null on a patient's first admission).

    `signals` maps output names to panel columns; `rules` is keyed by output name.
    """
    # The order is found by shuffling and storing whole rows, so only the columns used here go in.
    ordered = order_panel(panel.select(*dict.fromkeys([entity, episode, time, *signals.values()])), entity, time, episode)
    vals: dict[str, Column] = {"_t": F.col(time)}
    for name, col in signals.items():
        vals[name] = F.col(col).cast("double")
        if name in rules:
            low, high = rules[name]
            vals[f"{name}__flag"] = bound_flag(F.col(col), low, high, inclusive=True).cast("double")
    back = lookback(ordered, entity, vals, n)
    prev_t = F.col("_t_back")[1]
    hours = F.timestamp_diff("MICROSECOND", prev_t, F.col(time)) / F.lit(3.6e9)
    out = [F.col(entity), F.col(episode), F.col(time)]
    for name, col in signals.items():
        cur, last = F.col(f"{name}_back")[0], F.col(f"{name}_back")[1]
        delta = cur - last
        out += [last.alias(f"{name}_last"), delta.alias(f"{name}_delta"),
                F.when(hours != 0, delta / hours).alias(f"{name}_slope"),
                _sample_std(F.col(f"{name}_back")).alias(f"{name}_vol")]
        if name in rules:
            flags = F.filter(F.col(f"{name}__flag_back"), lambda x: x.isNotNull())
            rows = F.size(flags)
            burden = F.aggregate(flags, F.lit(0.0), lambda a, x: a + x) / rows
            out += [F.col(f"{name}__flag_back")[0].cast("int").alias(f"{name}_abn_flag"),
                    F.when(rows >= 2, burden).alias(f"{name}_abn_burden")]
    return back.select(*out)


def _event_column(markers: list[tuple[str, float]], columns: list[str]) -> Column:
    """True when any marker column reaches its threshold; a null or absent marker is false."""
    expr = F.lit(False)
    for col, thr in markers:
        if col in columns:
            expr = expr | F.coalesce(F.col(col) >= F.lit(thr), F.lit(False))
    return expr


def criteria_score(criteria: list[tuple[str, str, float]], columns: list[str]) -> Column:
    """How many escalation criteria hold; a null or absent column does not count."""
    total = F.lit(0)
    for col, op, value in criteria:
        if col not in columns:
            continue
        c = F.col(col)
        if op == ">":
            hit = c > F.lit(value)
        elif op == ">=":
            hit = c >= F.lit(value)
        elif op == "glucose_extreme":
            hit = (c <= F.lit(70.0)) | (c >= F.lit(180.0))
        else:
            raise ValueError(f"unknown operator {op}")
        total = total + F.coalesce(hit, F.lit(False)).cast("int")
    return total


def horizon_labels(panel: DataFrame, entity: str = "subject_id", episode: str = "hadm_id",
                   time: str = "admittime", end: str = "dischtime", death_flag: str = "hospital_expire_flag",
                   horizons: dict[str, int] = presets.HORIZONS,
                   markers: dict[str, list[tuple[str, float]]] = presets.EVENT_MARKERS,
                   criteria: list[tuple[str, str, float]] = presets.DETERIORATION_CRITERIA,
                   min_score: int = presets.DETERIORATION_MIN_SCORE) -> DataFrame:
    """Long labels (keys, event, horizon, y, censored) per admission.

    y = 1 when t < event time <= t + h. Infarction and heart failure use the patient's first
    admission showing the event; discharge and death use the admission's own end time (death only
    where the death flag is 1). Deterioration is a criteria score of at least min_score with no
    discharge within the horizon. censored: t + h is later than the patient's last admission time.
    """
    p = panel.withColumn("_t", parse_time(F.col(time))).filter(F.col("_t").isNotNull())
    p = p.withColumn("_end", parse_time(F.col(end)))
    event_cols = {name: _event_column(m, panel.columns) for name, m in markers.items()}
    firsts = p.groupBy(entity).agg(
        *[F.min(F.when(expr, F.col("_t"))).alias(f"_first_{name}") for name, expr in event_cols.items()],
        F.max("_t").alias("_last_t"))
    p = p.join(firsts, entity, "left")
    score = criteria_score(criteria, panel.columns)
    death_time = F.when(F.col(death_flag) == 1, F.col("_end"))

    def within(event_time: Column, hours: int) -> Column:
        upper = F.col("_t") + F.make_dt_interval(F.lit(0), F.lit(hours))
        return F.coalesce((F.col("_t") < event_time) & (event_time <= upper), F.lit(False))

    items = []
    for hname, hours in horizons.items():
        upper = F.col("_t") + F.make_dt_interval(F.lit(0), F.lit(hours))
        censored = upper > F.col("_last_t")
        discharged = within(F.col("_end"), hours)
        labels = {
            "Acute_MI": within(F.col("_first_Acute_MI"), hours) if "Acute_MI" in markers else F.lit(False),
            "Heart_Failure": within(F.col("_first_Heart_Failure"), hours) if "Heart_Failure" in markers else F.lit(False),
            "Deterioration": (score >= min_score) & ~discharged,
            "Discharge": discharged,
            "Death": within(death_time, hours),
        }
        for ev in presets.EVENTS:
            items.append(F.struct(F.lit(ev).alias("event"), F.lit(hname).alias("horizon"),
                                  labels[ev].cast("int").alias("y"), censored.alias("censored")))
    return p.select(entity, episode, F.inline(F.array(*items)))
