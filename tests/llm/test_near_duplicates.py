"""Near-duplicate groups against a comparison of all pairs."""

import random

import corpus_pipeline
import pytest
from marketflow.llm import near_duplicates as nd
from marketflow.llm.components import components
from marketflow.llm.queries import duplicate_groups


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(docs, size=4):
    """Smallest reachable id by id, and the sizes of all sets."""
    sets = {i: shingles(t, size) for i, t in docs if i is not None}
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeÄß") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    docs = []
    for _ in range(25):  # chains of edits, some around the limit, and a passage in unlike texts
        text = [word() for _ in range(rng.choice([1, 3, 4, 5, 12, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            docs.append(" ".join(text).upper() if rng.random() < 0.2 else rng.choice([" ", "\n", "  "]).join(text))
            text[rng.randrange(len(text))] = word()
    docs += [f"{passage} {' '.join(word() for _ in range(rng.randrange(1, 60)))}" for _ in range(40)]
    docs = [(i * 3, t) for i, t in enumerate(docs)]
    return docs + [(1000, None), (1001, ""), (1002, " \n"), (1003, None), (None, docs[0][1]), (1004, "long " * 50_000), (1005, "Long " * 60_000)]


@pytest.mark.parametrize("members", [512, 4])
def test_same_groups_as_all_pairs(spark, docs, monkeypatch, members):
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", members)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, class string")
    got = nd.near_duplicates(frame, shingle_words=4).collect()
    want = groups(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_a_group_without_links_is_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 10)
    largest, join_blocks = [], nd._join_blocks

    def counted(rows, alike):
        largest.append(rows.groupBy("block").count().agg({"count": "max"}).first()[0])
        return join_blocks(rows, alike)

    monkeypatch.setattr(nd, "_join_blocks", counted)
    own = lambda i: range(1000 * i, 1000 * i + 30)  # besides 70 values that all have
    sets = [[*range(-70, 0), *own(1 + (i // 2 if i < 20 else i))] for i in range(100)]
    frame = spark.createDataFrame([(0, i, 100, s) for i, s in enumerate(sets)], "group long, node long, size long, items array<long>")
    got = {r.node: r.label for r in nd._join_groups(frame, nd._alike(False, 80)).collect()}
    assert got == {i: i // 2 * 2 for i in range(20)}
    assert len(largest) == 2 and max(largest) < 50


def test_one_row_of_each_group_stays(spark, docs):
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs + docs[:5]], "doc_id long, text string, class string")
    left = nd.keep_first(frame, shingle_words=4)
    assert left.columns == frame.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(i for i, (_, top) in groups(docs).items() if i == top)
    assert nd.near_duplicates(frame.limit(0)).count() == 0


def test_rows_of_a_repeated_id_are_judged_by_their_own_text(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    docs = [(1, a), (2, a), (2, b), (3, c), (3, c + " more"), (3, b), (3, None), (3, ""), (4, c)]
    left = nd.keep_first(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "-")[0]) for r in left) == [(1, "a"), (2, "b"), (3, "-"), (3, "c")]


def test_documents_alike_by_four_words_only_all_stay(spark, folder):
    text = [f"w{i}" for i in range(42)]
    docs = [(1, " ".join(text)), (2, " ".join([*text[:20], "other", *text[21:]]))]
    assert groups(docs, 4)[2][1] == 1 and groups(docs, 5)[2][1] == 2
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, frame, folder).collect()) == [1, 2]
    frame.write.parquet(f"{folder}/documents.parquet")
    assert {r.component_id for r in duplicate_groups(spark, folder).collect()} == {1}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.label for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}}
