"""Language identification by a string kernel: shared n-grams with landmark texts, and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import mixed, read_table, texts_of

#: Lengths of the n-grams of the blended spectrum, in code points.
LENGTHS = (1, 2, 3, 4)
#: N-grams are hashed into so many buckets.
BUCKETS = 1 << 18
MAX_TRAINING_ROWS = 2000
LANDMARKS = 256
RIDGE = 1e-3
#: Bytes of each row's presence bits that fit() unpacks at a time.
SLICE = 128
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

PREDICTED = "doc_id long, lang_pred string, score double"


def present_grams(text: str) -> np.ndarray:
    """Buckets of every n-gram of the text; white space counts as one blank, upper case as lower. Repeats stay."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    points = np.where(points < 33, np.uint64(32), points)
    key, found = np.zeros(len(points), np.uint64), []
    for n in range(1, max(LENGTHS) + 1):
        key = key[:len(points) - n + 1] * np.uint64(0x110001) + points[n - 1:]
        if n in LENGTHS:
            found.append(mixed(key + np.uint64(n)) >> np.uint64(46))
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    """`column` maps an n-gram bucket to its row of `weights`; the last row, for n-grams of no landmark, is zero.

    A text's kernel with each landmark is a product of its presence row with the landmarks' matrix, and the
    scores are a product of those kernels with the regression's coefficients. Both matrices are fixed, so
    they are multiplied once, into `weights` (n-grams x languages).
    """

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        present = np.zeros((len(texts), len(self.weights)), np.float32)
        for row, text in zip(present, texts, strict=True):
            row[self.column[present_grams(text)]] = 1
        present[:, -1] = 0
        return present @ self.weights / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def training_rows(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """A sample of at most about max_rows labelled rows, as many of each language where there are enough; by id, so reruns agree."""
    labelled = docs.filter("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return labelled.select("doc_id", "text", "lang")
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, max_rows / len(counts) / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.filter(chance < F.element_at(shares, F.col("lang"))).select("doc_id", "text", "lang")


def fit(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel | None:
    """Learn from labelled documents (doc_id, text, lang); None if no row has a text and a label.

    The driver receives a fixed number of bits per sampled row, whatever its length. The landmarks are
    the first rows of each language in turn. Kernel ridge regression, one language against the
    rest, is solved in the landmarks' span (the Nystroem approximation).
    """

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for text in batch.column(1).to_pylist():
                row = np.zeros(BUCKETS, bool)
                row[present_grams(text)] = True
                bits.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary()), batch.column(2)], names=["doc_id", "bits", "lang"])

    rows = training_rows(docs, max_rows).mapInArrow(presence, "doc_id long, bits binary, lang string").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.lang, bytes(r.bits)))
    languages = sorted({r.lang for r in rows})
    turn = {lang: 0 for lang in languages}
    order = []
    for i, r in enumerate(rows):
        order.append((turn[r.lang], r.lang, i))
        turn[r.lang] += 1
    marks = [i for _, _, i in sorted(order)[:landmarks]]

    bits = np.stack([np.frombuffer(r.bits, np.uint8) for r in rows])
    labels = [r.lang for r in rows]
    del rows
    column, known = np.full(BUCKETS, -1, np.int32), 0
    shared, sizes = np.zeros((len(bits), len(marks)), np.float32), np.zeros(len(bits))
    for i in range(0, bits.shape[1], SLICE):  # a slice of the n-grams at a time, so that only bits are held of all
        present = np.unpackbits(bits[:, i:i + SLICE], axis=1)
        of_marks = np.flatnonzero(present[marks].any(0))
        present = present[:, of_marks].astype(np.float32)
        shared += present @ present[marks].T
        sizes += present.sum(1)
        column[i * 8 + of_marks] = known + np.arange(len(of_marks))
        known += len(of_marks)
    sizes = np.sqrt(np.maximum(sizes, 1))
    kernel = shared / sizes[:, None] / sizes[marks]
    wanted = np.array([[label == lang for lang in languages] for label in labels], float)
    system = kernel.T @ kernel + ridge * len(labels) * kernel[marks]
    coefficients = np.linalg.lstsq(system, kernel.T @ wanted, rcond=None)[0]

    column[column < 0] = known
    weights, scaled = np.zeros((known + 1, len(languages)), np.float32), (coefficients / sizes[marks][:, None]).astype(np.float32)
    for i in range(0, bits.shape[1], SLICE):
        present = np.unpackbits(bits[marks, i:i + SLICE], axis=1)
        weights[column[i * 8:i * 8 + present.shape[1]]] = present.T.astype(np.float32) @ scaled
    weights[-1] = 0
    return LanguageModel(languages, column, weights)


def identify(docs: DataFrame, model: LanguageModel | None, batch_rows: int = 64) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score (0 to 1).

    A null text, one without a letter, and every text when there is no model are `und` with score 0. Of
    equal scores the first language in code-point order wins. Rows with equal doc_id are predicted each.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            lettered = [i for i, text in enumerate(texts) if model and text and LETTER.search(text)]
            for k in range(0, len(lettered), batch_rows):
                some = lettered[k:k + batch_rows]
                found = model.scores([texts[i] for i in some])
                best = found.argmax(1)
                scores[some] = np.clip(found[np.arange(len(some)), best], 0, 1)
                for i, b in zip(some, best, strict=True):
                    languages[i] = model.languages[b]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return texts_of(docs).mapInArrow(predict, PREDICTED)


def held_out(doc_id="doc_id"):
    """The fifth of the documents that no model learns from, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
