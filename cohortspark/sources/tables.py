"""Declared schemas of the hospital tables and a reader that applies them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "prescription_rows": _schema(
        ("rx_row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("admittime", _TS), ("dischtime", _TS),
        ("admission_type", _S), ("insurance", _S), ("marital_status", _S), ("race", _S), ("gender", _S),
        ("anchor_age", _I), ("hospital_expire_flag", _I), ("drg_code", _S), ("drg_severity", _S),
        ("drg_mortality", _S), ("drug", _S), ("route_rx", _S), ("starttime", _TS),
    ),
    "diagnoses_icd": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd_code", _S), ("icd_version", _S),
    ),
    "stay_diagnoses": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd_code", _S), ("icd_version", _S),
    ),
    "lab_events": _schema(
        ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _L), ("charttime", _TS),
        ("storetime", _TS), ("value", _S), ("valuenum", _D), ("valueuom", _S), ("ref_range_lower", _D),
        ("ref_range_upper", _D), ("flag", _S), ("priority", _S), ("comments", _S),
    ),
    "chart_events": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("charttime", _TS), ("storetime", _TS),
        ("itemid", _L), ("value", _S), ("valuenum", _D), ("valueuom", _S), ("warning", _I),
    ),
    "lab_items": _schema(("itemid", _L), ("label", _S), ("fluid", _S), ("category", _S)),
    "chart_items": _schema(
        ("itemid", _L), ("label", _S), ("abbreviation", _S), ("unitname", _S), ("category", _S),
    ),
    "head_scores": _schema(
        ("score_id", _L), ("model", _S), ("fold", _I), ("hadm_id", _L), ("head", _S), ("y", _I),
        ("prob", _D),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
