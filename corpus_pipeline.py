"""Turns raw documents into packed training sequences.

Keeps documents in a known language, one of each group of near copies, cuts passages that occurred
before, mixes the sources to their target weights and packs the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import language, mixing, near_duplicates, packing, repeated_passages
from cohortspark.llm.common import read_table, stored


#: Least score of a text in a known language. The lowest of 10,440 held-out labelled documents was 0.32; encoded data, code and lists of numbers stayed below 0.2.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without texts that resemble no language of the labelled documents; if none is labelled, without those that have no letter."""
    model = language.fit(docs.filter(~language.held_out()))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs, model).filter(F.col("score") >= LEAST_SCORE).select("doc_id")
    return docs.join(known, "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles."""
    first = near_duplicates.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return repeated_passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in turn, each over the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
