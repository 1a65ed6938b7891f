"""Benchmark decontamination against a plain search for every window."""

import random
import re

import pytest
from pyspark.sql import Row

from marketflow.llm.decontaminate import find_items, remove_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    """Hit positions and found ids, window by window."""
    own, hits, found = words(text), set(), set()
    for item_id, item in items:
        test = words(item)
        size = min(10, len(test))
        windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hits.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), sorted(hits), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["the", "Öl", "ärger", "x1", "of", "Tea", "cup", "é"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "  "]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 30]) + 2)) for i in range(12)] + [(5, text(14)), (90, None), (91, "?!"), (None, text(12))]
    docs = []
    for i in range(60):
        passage = rng.choice(items)[1] or ""
        docs.append((i, text(rng.randrange(40)) + rng.choice(["", passage, passage.upper()]) + text(rng.randrange(5))))
    docs += [(60, None), (61, ""), (62, " ,; "), (3, docs[3][1]), (None, items[3][1]), (63, text(30_000) + items[4][1])]
    frame = spark.createDataFrame([Row(doc_id=i, text=t, items="own", n_words=None) for i, t in docs], "doc_id long, text string, items string, n_words int")
    return docs, items, frame, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part_words", [1_000_000, 40])
def test_every_window_is_found(tables, part_words):
    docs, items, frame, benchmark = tables
    key = lambda r: (str(r[0]), r[1])
    got = sorted(((r.doc_id, r.n_words, r.hits, r["items"]) for r in find_items(frame, benchmark, part_words=part_words).collect()), key=key)
    named = [(i, t) for i, t in items if i is not None]
    want = sorted(((i, search(t, items)[0], search(t, items)[1], search(t, named)[2]) for i, t in docs), key=key)
    assert got == want
    assert any(r[2] for r in want) and not all(r[2] for r in want)


def test_documents_or_passages_are_removed(tables):
    docs, items, frame, benchmark = tables
    clean = remove_items(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(i) for i, t in docs if not search(t, items)[1])
    cut = {(str(r.doc_id), r.text) for r in remove_items(frame, benchmark, spans_only=True).collect()}
    for i, t in docs:
        n, hits, _ = search(t, items)
        kept = [w for k, w in enumerate(words(t)) if k not in set(hits)]
        assert any(a == str(i) and words(b) == kept for a, b in cut)


def test_empty_tables(tables):
    _, _, frame, benchmark = tables
    assert find_items(frame.limit(0), benchmark).count() == 0
    assert all(r.hits == [] for r in find_items(frame, benchmark.limit(0)).collect())
    assert remove_items(frame, benchmark.limit(0)).count() == frame.count()
