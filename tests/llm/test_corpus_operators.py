"""Corpus operators against brute force, round trips and held-out labels, with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortspark.llm import (archives, fingerprints, language, licenses, mixing, near_duplicates, packing, quality,
                             repeated_passages, token_counts)
from tests.helpers import scale_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, long = text(60), text(9000)
    texts = [None, "", " \n\t ", "12 34", "Ab", "ab", text(3), "ha " * 90, passage, f"{text(40)} {passage} {text(30)}",
             f"{text(25)} {passage}", long, long, text(200), "Released under the MIT License.\nReleased under the MIT License."]
    for _ in range(12):
        words = texts[13].split()
        for k in rng.sample(range(200), rng.randint(0, 12)):
            words[k] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls in every column but the id, and columns named as the operators' own."""
    rows = [(i, t, None, ("a", "b", None)[i % 3], None, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 10**6), (5, 80, 10**6), (5, 80, 700)])
def test_near_copies_equal_brute_force(docs, texts, width, percent, block):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        words = WORDS.findall((t or "").translate(lower))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[i]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = by_id(near_duplicates.near_duplicates(docs, width, percent, block), "n_shingles", "component_id")
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_meet_through_copies_in_other_partitions(spark):
    """11 and 2 are alike, but the parts they share are also in 10 and its copy 1, which lead each partition's links."""
    rows = [(10, "w27 w25 w16 w43"), (11, "w27 w20 w3 w16"), (1, "w27 w25 w16 w43"), (2, "w27 w9 w3 w16")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs, 1, 60), "component_id")
    assert found == {1: (1,), 10: (1,), 2: (2,), 11: (2,)}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_keep_a_part_in_common(percent):
    rng = np.random.default_rng(percent)
    parts = near_duplicates.Parts(percent, rng.integers(0, 9, 1 << near_duplicates.SLOT_BITS).astype(np.uint32))
    for _ in range(2000):
        shared = rng.integers(0, 1 << 63, rng.integers(1, 300)).astype(np.uint64)
        rest = len(shared) * (100 - percent) // percent  # at most so many more in both sets together
        own = rng.integers(0, 1 << 63, rest).astype(np.uint64)
        cut = rng.integers(0, rest + 1)
        sets = [np.unique(np.concatenate([shared, own[:cut]])), np.unique(np.concatenate([shared, own[cut:]]))]
        assert len(np.intersect1d(*map(parts.of, sets)))


def test_no_task_compares_a_large_group_of_unlike_documents(spark, monkeypatch):
    compared, search = [], near_duplicates.search_blocks
    monkeypatch.setattr(near_duplicates, "search_blocks", lambda rows, *how: compared.append(rows) or search(rows, *how))
    # Any two share at most two of four words, but no word is rare, so all are candidates of one group.
    docs = spark.createDataFrame([(i, f"a{i % 20} b{i // 20} c{i % 19} d{i % 17}") for i in range(200)], "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs, 1, 60, 80), "component_id")
    assert found == {i: (i,) for i in range(200)}
    assert len(compared) == 2
    for rows in compared:
        assert 0 < rows.groupBy("candidates", "block").count().agg(F.max("count")).first()[0] <= 80  # 20 documents fill a block


@pytest.mark.parametrize("collection", [repeated_passages.COLLECTION, 2])
def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch, collection):
    monkeypatch.setattr(repeated_passages, "COLLECTION", collection)
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    assert by_id(repeated_passages.removal_report(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    kept = repeated_passages.without_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts)


def test_no_collection_holds_all_passages_around_a_common_line(spark, monkeypatch):
    compared, search = [], repeated_passages.repeated_in
    monkeypatch.setattr(repeated_passages, "COLLECTION", 50)
    monkeypatch.setattr(repeated_passages, "repeated_in", lambda passages, match: compared.append(passages) or search(passages, match))
    rng = random.Random(6)
    text = lambda: "".join(rng.choices("abcdefgh ", k=150))
    docs = spark.createDataFrame([(i, f"{text()} This line of fifty bytes stands in every document. {text()}") for i in range(400)], "doc_id long, text string")
    assert repeated_passages.removal_report(docs).filter("n_removed > 0").isEmpty()
    assert (compared[0].groupBy("collection").count().agg(F.max("count")).first()[0] or 0) <= 100


def test_collection_orders_all_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(40):
        some = [bytes(rng.integers(97, 99, rng.integers(1, 25)).astype(np.uint8)) for _ in range(rng.integers(1, 9))]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in some])])
        found = repeated_passages.Collection(np.frombuffer(b"".join(some), np.uint8), bounds)
        suffixes = sorted(t[k:] for t in some for k in range(len(t) + 1))
        common = [next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
                  for a, b in zip(suffixes, suffixes[1:], strict=False)]
        assert found.common.tolist() == [0, *common]


def test_packing_places_every_token_once(docs, texts):
    encode = packing.encoder(packing.default_tokenizer()).encode_ordinary
    placed = packing.pack(docs, capacity=512).toPandas()
    tokens = {i: len(encode(t or "")) + 1 for i, t in texts.items()}
    assert placed.groupby("doc_id").length.sum().to_dict() == tokens
    placed = placed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 512
    assert placed.sequence_id.nunique() <= -(-sum(tokens.values()) // 512) + 1


def test_encoder_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(packing.default_tokenizer())
    other.encode_special_tokens = True
    for text in [t or "" for t in made_up_texts()] + ["It's  1 234\n\n <|endoftext|> x", "日本語 \U0001f600"]:
        assert packing.encoder(packing.default_tokenizer()).encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 2_000_000, " \t\n\u3000" * 5_000])
def test_long_runs_of_white_space_keep_their_ids(run):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(packing.default_tokenizer())
    for text in (f"A word{run}and more", f"{run}", f"end.{run}", f"{run}'s \n{run}x"):
        assert packing.encoder(packing.default_tokenizer()).encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids


def test_mix_meets_its_targets(docs, texts):
    found = mixing.taken_words(docs).toPandas()
    assert sorted(found.doc_id) == sorted(texts)
    assert (found.taken <= 3 * found["size"]).all()
    sums = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums.target - sums.taken) <= 1).all()
    mixed = mixing.mixed_documents(docs)
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert mixed.columns == docs.columns and words == found.taken.sum()


def test_quality_counts_equal_brute_force(docs, texts):
    expected = {}
    for i, t in texts.items():
        words = WORDS.findall(t or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in (t or "").split("\n") if WORDS.search(line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
    statistics = quality.document_statistics(docs)
    assert by_id(statistics, *quality.COUNTS) == expected
    assert quality.judge(statistics, None).filter("kept AND n_words < 50").isEmpty()


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) - x[:, 1] + rng.normal(0, 0.1, 3000) > 0).astype(float)
    trees = quality.fit_trees(x[:2000], y[:2000], [1, -1, 0])
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)])
    assert (np.diff(trees.probability(grid)) >= -1e-12).all()


def test_languages_of_held_out_documents(spark, docs, nothing):
    data_dir = scale_dir("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, data_dir).join(labels, "doc_id").filter("held_out AND lang IS NOT NULL")
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    assert language.fit(nothing) is None and language.fit(docs) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_numbers_that_look_like_letters_have_no_language(spark):
    rows = [(i, f"some words of text {i}", "en", 0) for i in range(20)] + [(20, "\u00bd \u00b2 \u2167", None, 0), (21, "\u65e5\u672c", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, count int")
    found = by_id(language.identify(docs, language.fit(docs)), "lang_pred")
    assert found[20] == ("und",) and found[21] == ("en",) and found[3] == ("en",)


def test_repeats_are_cut_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a repeated passage " * 9, "mine", 5) for i in range(2)], "doc_id long, text string, _text string, _id int")
    assert by_id(repeated_passages.without_repeats(docs), "_text", "_id") == {0: ("mine", 5), 1: ("mine", 5)}


def test_known_languages_are_kept_with_and_without_labels(spark, docs, texts):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {i for i, t in texts.items() if re.search(r"[^\W\d_]", t or "")}

    labelled = spark.read.parquet(f"{scale_dir('sf0.01')}/documents.parquet").filter("lang IS NOT NULL").select("doc_id", "text", "lang")
    letters = "".join(random.Random(5).choices("ABCDEFGHabcdefgh0123456789+/", k=2000))  # made up to look like encoded data
    kept = corpus_pipeline.keep_known_languages(spark, labelled.union(spark.createDataFrame([(-1, letters, None)], labelled.schema)), "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in labelled.select("doc_id").collect()}


def test_notices_with_and_without_edits(spark):
    rows = [(1, "Released under the MIT License."), (2, "under the MIT Licence"), (3, "under the MITx permit"), (4, None), (5, "CC BY-NC, cc by-nc")]
    found = by_id(licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.PHRASES), "n_words", "matches")
    assert [(m.label, m.first_word, m.edits) for m in found[1][1]] == [("mit", 1, 0)]
    assert [(m.label, m.edits) for m in found[2][1]] == [("mit", 1)]
    assert found[3][1] == [] and found[4] == (0, [])
    assert [m.first_word for m in found[5][1]] == [0, 3]


def test_token_tree_follows_edits(docs, texts):
    encode = packing.encoder(packing.default_tokenizer()).encode_ordinary
    rng = random.Random(4)
    for text in (t for t in texts.values() if t):
        tree = token_counts.TokenTree(text, lambda s: len(encode(s)))
        for _ in range(8):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 400]))
            new = rng.choice(["", " ", "x", "  \n", "two words", "'s"])
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text() == text and tree.total == len(encode(text))
    assert token_counts.count_edited(docs).count() == len(texts)


def test_archives_round_trip(spark, out_dir):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/", "<p>é</p>"), (4, "u", ""), *[(i, "u", f"<p>{i}</p>" * 50) for i in range(5, 40)]]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{out_dir}/a")
    found = {r.page_id: r for r in archives.read_archives(spark, f"file://{out_dir}/a").collect()}
    assert len(found) == len(pages) and not any(r.error for r in found.values())
    assert (found[3].record_type, found[3].refers_to, found[3].payload_bytes) == ("revisit", 1, 9)
    assert (found[4].record_type, found[4].refers_to) == ("revisit", 2)
    assert all(bytes(found[i].payload).decode() == html for i, _, html in pages if i > 4)


def test_broken_archives_are_reported():
    good = archives.record(7, "u", b"abc", None)
    data = archives.archive([good, good.replace(b"abc", b"abd"), good[:-3]])
    errors = [archives.parsed(raw)["error"] for raw, _ in archives.records_of(data)]
    assert errors[0] is None and "digest" in errors[1] and "Content-Length" in errors[2]
    assert [e for _, e in archives.records_of(data[:-5])][-1]


def test_fingerprints_of_edited_documents(docs, texts):
    order = sorted(texts, reverse=True)
    expected = {}
    for i, j in zip(order, order[1:] + order[:1], strict=True):
        own, other = texts[i] or "", texts[j] or ""
        half = len(own) // 2
        expected[i] = (len(own), hashlib.sha256((own[:len(own) - half] + other[:half]).encode()).hexdigest())
    found = fingerprints.compare_edits(docs)
    assert by_id(found, "n_chars", "edited_sha256") == expected
    likeness = by_id(found, "near_edited", "near_next", "fingerprint")
    assert likeness[22][1] == 1 and likeness[22][2] == likeness[21][2]  # the same text
    assert likeness[23][1] < 0.2 < likeness[23][0]


def test_empty_tables(nothing):
    for job in (near_duplicates.near_duplicates, repeated_passages.removal_report, repeated_passages.without_repeats, packing.pack,
                mixing.taken_words, mixing.mixed_documents, quality.document_statistics, token_counts.count_edited, fingerprints.compare_edits):
        assert job(nothing).isEmpty(), job.__name__
