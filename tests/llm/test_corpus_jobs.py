"""The corpus jobs against direct computations, on small made-up texts with
nulls, empty texts, repeated rows and missing ids among them."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from castbook.llm import (
    chunk_dedup,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    suffix_dedup,
    toxicity,
    warc,
    winnowing,
)

WORDS = ["".join(random.Random(i).choices("abcdefghiklmnoprstuéß", k=3 + i % 5)) for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


PASSAGE = prose("passage", 120)


@pytest.fixture(scope="module")
def texts():
    found = [prose(i, 5 + 12 * i) for i in range(20)]
    found += [f"{prose(30 + i, 40)}\n{PASSAGE}\n{prose(60 + i, 40)}" for i in range(6)]
    near = prose("near", 200).split()
    found += [" ".join(near[:i] + ["other"] + near[i + 1 :]) for i in (3, 90, 150)] + [found[15], None, "", " \n ", "one", "ONE"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[12], "no id"), (15, texts[15], "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed string").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, n_removed string")


def by_id(rows):
    return {r.doc_id: r for r in rows if r.doc_id is not None}


@pytest.mark.parametrize("most_runs", [2000, 2])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings(docs, texts, monkeypatch, most_runs, keep_first):
    monkeypatch.setattr(suffix_dedup, "MOST_RUNS", most_runs)
    docs = docs.where("doc_id IS NOT NULL AND n_removed = 'kept'")
    got = by_id(suffix_dedup.remove_repeated_strings(docs, length=100, keep_first=keep_first).collect())
    raw = [(t or "").encode() for t in texts]
    places = Counter(t[i : i + 100] for t in raw for i in range(len(t) - 99))
    seen = set()
    for doc, text in enumerate(raw):
        gone = set()
        for i in range(len(text) - 99):
            window = text[i : i + 100]
            if places[window] > 1 and (not keep_first or window in seen):
                gone.update(range(i, i + 100))
            seen.add(window)
        assert bytes(got[doc].text or b"") == bytes(b for i, b in enumerate(text) if i not in gone)
        assert got[doc].n_removed == len(gone)


def test_repeated_passages_keep_one_copy(docs, no_docs):
    for remove in (chunk_dedup.remove_repeated_chunks, line_dedup.remove_repeated_lines):
        rows = remove(docs).collect()
        got = by_id(rows)
        assert len(rows) == docs.count() and got[30].text is None and got[31].text == ""
        assert got[12].n_removed == 0
        assert remove(no_docs).count() == 0
    chunks = by_id(chunk_dedup.remove_repeated_chunks(docs).collect())
    middle = PASSAGE[len(PASSAGE) // 3 : -len(PASSAGE) // 3]
    assert [middle in chunks[i].text for i in range(20, 26)] == [True] + [False] * 5


def test_copies_of_short_documents_go(spark):
    long = prose("long", 60)
    twice = "Two chunks make up this short text, 60 bytes or more in all é."
    texts = ["Not found.", "Not found.", "Not found. Sorry.", twice, twice, long + twice[:40], ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(chunk_dedup.remove_repeated_chunks(rows).collect())
    assert [got[i].text for i in range(7)] == [texts[0], "", texts[2], twice, "", texts[5], ""]
    assert (got[1].n_removed, got[1].n_spans) == (10, 1)


def test_repeated_lines(spark):
    block = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, block), (2, block), (3, "alone\n" + "first line"), (4, None)]
    got = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [got[i].text for i in (1, 2, 3, 4)] == [block, "", "alone\nfirst line", None]


@pytest.mark.parametrize("least", [2, 3])
def test_every_repeated_run_of_lines_goes(spark, least):
    rng = random.Random(11)
    texts = ["\n".join(rng.choices(WORDS[:12], k=rng.randrange(12))) + rng.choice(["", "\n"]) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(line_dedup.remove_repeated_lines(rows, least_lines=least, least_bytes=1).collect())
    seen = set()
    for doc, text in enumerate(texts):
        lines = text.splitlines(keepends=True)
        runs = [tuple(x.rstrip("\n") for x in lines[i : i + least]) for i in range(len(lines) - least + 1)]
        gone = {i + k for i, run in enumerate(runs) if run in seen or run in runs[: max(0, i - least + 1)] for k in range(least)}
        seen.update(runs)
        assert got[doc].text == "".join(x for i, x in enumerate(lines) if i not in gone)


def test_runs_of_lines_that_share_a_hash_stay(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "run_hashes", lambda lines, length: np.zeros(len(lines) - length + 1, np.uint64))
    rows = spark.createDataFrame([(1, "a\nb"), (2, "c\nd"), (3, "a\nb")], "doc_id long, text string")
    assert {r.text for r in line_dedup.remove_repeated_lines(rows).collect()} == {"a\nb", "c\nd"}


def components(texts, size, percent):
    """The shingle sets of all texts, and the smallest linked text of each."""
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(*(words[k:] for k in range(size)), strict=False)) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a + 1, len(sets)):
            if group[a] != group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_duplicates(docs, texts, no_docs):
    got = near_dedup.near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert len(got) == docs.count()
    sets, group = components(texts, 3, 85)
    for i, row in by_id(got).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), group[i], group[i] == i)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_near_copies_of_one_text(spark):
    """Copies with any number of changes, some of them shared: many are linked to others, but not to most."""
    rng, base, found = random.Random(9), prose("copied", 150).split(), []
    for _ in range(260):
        words = list(rng.choice(found)) if found and rng.random() < 0.4 else list(base)
        for _ in range(rng.randrange(10)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], ["new%d" % rng.randrange(30)], [words[at], "more%d" % rng.randrange(9)]])
        found.append(words)
    texts = [" ".join(w) for w in found]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, shingle_words=3, percent=85).collect()
    _, group = components(texts, 3, 85)
    assert len(set(group.values())) > 20
    assert {r.doc_id: r.component_id for r in got} == group


def test_shingle_counts_come_without_a_python_object_each(docs, monkeypatch):
    def fails(df):
        raise AssertionError("one Python object for each row")

    monkeypatch.setattr(type(docs), "toPandas", fails)
    rare = near_dedup.shared_rare_shingles(docs.select(F.col("doc_id").alias("id"), "text"), 3, 85)
    assert rare.columns == ["key", "side", "class"]


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 700)
    for rule in ("norm", "dot"):
        of, offsets = packing.best_fit(lengths, np.array([100, 4, 6000.0]), np.array([1.0, 0.5, 0.5]), rule)
        for b in range(of.max() + 1):
            at = np.flatnonzero(of == b)
            at = at[np.argsort(offsets[at])]
            assert len(at) <= 4 and lengths[at].sum() <= 100
            assert len(at) == 1 or (lengths[at] ** 2).sum() <= 6000 or (lengths[at] ** 2).sum() <= 10000 and len(at) == 1
            assert (offsets[at] == np.cumsum(lengths[at]) - lengths[at]).all()


def test_packing_keeps_all_tokens(docs, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file, most_tokens=64).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.length <= 64 and (r.length == 64 or r.piece == 0) and zlib.crc32(r.ids) == r.ids_crc32
        whole.setdefault(r.doc_id, []).append(bytes(r.ids))
    for row in docs.where("doc_id <> 15").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert b"".join(whole[row.doc_id]) == np.array(ids, "<u4").tobytes()
    used = Counter()
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 64
    assert packing.pack_documents(no_docs, file).count() == 0


def test_token_ids_of_uneven_texts():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(file), packing.encoding(file).encode_to_numpy
    texts = ["a  b", " a", "a ", "a\n b", "a\n\nb c\t", "it's  a b \u3000c", "\n", "", "a b", "a\x1cb \x1d c", "\x85q", "\x00\x0b",
             "\u00bd \u0663 e\u0301", "I'LL don't '", "<|endoftext|>a", " " * 5000 + "b", "ab1" * 2000]
    for text in texts:
        assert encode(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, out_dir):
    htmls = ["<p>a</p>", "<p>a</p>", None, "", "WARC/1.1\r\n\r\nin a page é", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://b{i % 2}.example/{i}\n", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    got = warc.archive_pages(pages, f"{out_dir}/archive").orderBy("page_id").collect()
    latest = {"<p>a</p>": 5, "": 3, htmls[4]: 4}
    for i, (row, html) in enumerate(zip(got, htmls, strict=True)):
        html = html or ""
        assert row.payload_bytes == len(html.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if latest[html] == i else ("revisit", latest[html]))


def test_merge_of_sorted_runs():
    rng = random.Random(3)
    for k in range(9):
        runs = [sorted(((rng.choice("ab"), "t", str(rng.randrange(50)), 0, "", "", None, str(r), i) for i in range(rng.randrange(8))), key=warc.order) for r in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(sum(runs, []), key=warc.order)


def test_winnowing_keeps_the_rightmost_smallest(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    long = [t for t in texts if t and len(t) >= 200]
    for row in df.select("text", winnowing.places(winnowing.winnowed(F.col("text"))).alias("at")).where(F.length("text") >= 200).collect():
        n = len(row.text.split()) - 3 + 1
        assert all(b - a <= 8 for a, b in zip(row.at, row.at[1:])) and row.at[0] < 8 and row.at[-1] >= n - 8
    assert long
    same = spark.createDataFrame([("a b " * 60,)], "text string").select(winnowing.places(winnowing.winnowed(F.col("text"))).alias("at")).first().at
    assert same == list(range(same[0], same[-1] + 1, 2))  # of equal hashes the rightmost in each window


def test_short_texts_are_like_longer_ones_that_hold_them(spark):
    short = prose("short", 28)
    unspaced = "".join(random.Random(4).choices([chr(0x4E00 + i) for i in range(900)], k=150))
    pairs = [(short, f"{short} {prose('more', 12)}"), (unspaced, unspaced + unspaced[::-1][:100]), (" \n ", "")]
    assert all(len(a) < 200 <= len(b) for a, b in pairs[:2])
    kept = [winnowing.winnowed(F.col(c)) for c in ("a", "b")]
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(winnowing.likeness(*kept)).collect()]
    assert min(got[:2]) > 0.4 and got[2] == 1


def test_next_row_by_id(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in (5, -3, 70_000, 9)], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in winnowing.with_next(rows, "doc_id", ["text"]).collect()}
    assert got == {70_000: "9", 9: "5", 5: "-3", -3: "70000"}


def test_benchmark_passages(spark, docs, texts, no_docs):
    words = lambda t: decontamination.words_of((t or "").encode())
    items = [(1, " ".join(PASSAGE.split()[5:25])), (2, texts[3][:40].rpartition(" ")[0]), (3, None), (4, "..."), (5, prose("x", 30)), (6, "one")]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.find_benchmark_passages(docs, items).collect())
    phrases = {}
    for item in items.collect():
        w = words(item.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[k : k + 10]), set()).add(item.item_id)
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for phrase, of in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= of
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(w), len(hit), sorted(found))
    assert decontamination.find_benchmark_passages(no_docs, items).count() == 0


def test_words_near_each_other():
    segment = decontamination.Segment(b"a b c", np.array([2, 1, 1], np.int32).tobytes(), np.array([0, 50, 3, 5], np.int32).tobytes())
    assert segment.near((b"c", b"a", b"b"), 5).tolist() == [5] and not len(segment.near((b"a", b"b"), 2))
    assert segment.exact((b"a", b"x")).tolist() == []


def test_toxicity(spark, no_docs):
    # Made-up insults: words that begin with "grumpf".
    rows = [(f"{prose(i, 60)} {'grumpf' + WORDS[i] if i % 4 == 0 else ''} {prose(-i, 60)}", int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows[:120] + [(None, 1), ("x", None)], "text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled)
    tests = spark.createDataFrame(rows[120:], "text string, toxic int")
    scored = toxicity.score_toxicity(tests, lexicon).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in scored) >= 78
    odd = spark.createDataFrame([(None,), ("",), ("You 1D1ОT!",), ("an idiot",)], "text string")
    assert [r.score > 0 for r in toxicity.score_toxicity(odd, toxicity.seed_lexicon()).collect()] == [False, False, True, True]
    assert toxicity.learn_lexicon(no_docs.selectExpr("text", "1 AS toxic")) == toxicity.seed_lexicon()


def test_pipeline(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert rows.count() and {"doc_id", "sequence_id", "offset", "ids"} <= set(rows.columns)
