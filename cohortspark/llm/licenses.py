"""Finds short license notices in texts, also where a few letters differ."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm.common import read_table, texts_of

#: Phrases that count word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices of common licenses.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
}
#: One edit is allowed for so many letters of a notice.
LETTERS_PER_EDIT = 12

#: Upper-case A-Z to lower case; what can't be in a word to a blank. Bytes over 127 are parts of word characters.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

MATCHES = "doc_id long, n_words long, matches array<struct<label: string, phrase: string, first_word: long, start: int, end: int, edits: int>>"


@dataclass(frozen=True)
class Match:
    """A notice found in a text's words joined by blanks: its characters [start, end) and the edits from the phrase."""

    label: str
    phrase: str
    first_word: int
    start: int
    end: int
    edits: int


class NoticeFinder:
    """Finds phrases with at most k edits each.

    A phrase split in k + 1 parts has at least one part intact wherever it stands with k edits. All parts are
    searched for at once; around each hit the regex library looks for the whole phrase with its allowed edits.
    """

    def __init__(self, phrases: dict[str, str], letters_per_edit: int = LETTERS_PER_EDIT):
        import ahocorasick
        import regex

        parts: dict[str, list[tuple[str, int]]] = {}
        self.edits, self.patterns = {}, {}
        for phrase in phrases:
            k = self.edits[phrase] = len(phrase) // letters_per_edit
            bounds = [len(phrase) * i // (k + 1) for i in range(k + 2)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                parts.setdefault(phrase[start:end], []).append((phrase, start))
            self.patterns[phrase] = regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(phrase)}){{e<={k}}}(?![^ ])")
        self.phrases = phrases
        self.seeds = ahocorasick.Automaton()
        for part, where in parts.items():
            self.seeds.add_word(part, (len(part), where))
        self.seeds.make_automaton()

    def find(self, words: str) -> list[Match]:
        """Matches in words joined by single blanks, in order; each holds whole words."""
        found, seen = {}, set()
        for last, (size, where) in self.seeds.iter(words):
            for phrase, offset in where:
                begin, k = last + 1 - size - offset, self.edits[phrase]
                if (phrase, begin) in seen:
                    continue
                seen.add((phrase, begin))
                hit = self.patterns[phrase].search(words, max(0, begin - k), begin + len(phrase) + k + 1)
                if hit and self._whole(words, hit):
                    found[phrase, hit.start()] = hit
        out, word, at = [], 0, 0
        for (phrase, start), hit in sorted(found.items(), key=lambda x: (x[0][1], x[0][0])):
            word, at = word + words.count(" ", at, start), start
            out.append(Match(self.phrases[phrase], phrase, word, start, hit.end(), sum(hit.fuzzy_counts)))
        return out

    @staticmethod
    def _whole(words: str, hit) -> bool:
        """The search saw a window only; words may go on beyond it."""
        return (not hit.start() or words[hit.start() - 1] == " ") and (hit.end() == len(words) or words[hit.end()] == " ")


@functools.lru_cache(maxsize=4)
def finder(phrases: tuple[tuple[str, str], ...]) -> NoticeFinder:
    return NoticeFinder(dict(phrases))


def find_notices(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Search every whole text for the phrases (text to label, lower-case words with single blanks).

    Returns doc_id, n_words and matches. Null and empty texts have no word and no match; rows with equal doc_id
    are searched each.
    """
    wanted = tuple(phrases.items())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(wanted).find
        for batch in batches:
            counts, matches = [], []
            for text in pc.fill_null(batch.column(1), "").cast(pa.large_binary()).to_pylist():
                words = text.translate(TO_WORDS).split()
                counts.append(len(words))
                matches.append([vars(m) for m in find(b" ".join(words).decode())])
            kind = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, pa.list_(kind))], names=["doc_id", "n_words", "matches"])

    return texts_of(docs).mapInArrow(search, MATCHES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: word-for-word phrases, and all labels with near matches.

    The score is the likeness of the closest match to its phrase, 0 without a match.
    """
    found = find_notices(read_table(spark, data_dir, "documents"), PHRASES | NOTICES)
    exact = "filter(matches, m -> m.edits = 0 AND m.phrase IN ({}))".format(", ".join(f"'{p}'" for p in PHRASES))
    labels = "array_join(array_sort(array_distinct(transform({}, m -> m.label))), ',')".format
    return found.selectExpr(
        "doc_id", "n_words", f"cast(size({exact}) AS bigint) AS n_base",
        f"array_min(transform({exact}, m -> m.first_word)) AS first_word", f"array_max(transform({exact}, m -> m.first_word)) AS last_word",
        f"{labels(exact)} AS base_labels", f"{labels('matches')} AS labels",
        "coalesce(array_max(transform(matches, m -> 1D - m.edits / length(m.phrase))), 0D) AS score", "matches")
