"""The trie of conversation beginnings against a plain count of all of them."""

import hashlib
import random
from collections import defaultdict

from marketflow.llm.prefix_trie import prefix_trie
from marketflow.llm.zfast_trie import ZFastTrie, two_fattest

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"  # a column of the result's name


def brute_force(rows):
    members = defaultdict(list)
    paths = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns, _ in rows if c is not None]
    for c, turns in paths:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c, turns in sorted(paths) if turns == node)
        parent = min(members[node[:-1]]) if node else -1
        found.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def nodes(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(df).collect())


def test_nodes_of_conversations_in_many_tasks(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "", None, "é😀"]))
    rows = []
    for c in range(300):
        turns = [turn() for _ in range(rng.randrange(6))]
        if rows and rng.random() < 0.6:  # many share a beginning, and some are the same
            other = rng.choice(rows)[1] or []
            turns = other[: rng.randrange(len(other) + 1)] + turns[: rng.randrange(3)]
        rows.append((c, turns, "x"))
    rows += [(7, [("user", "another with the id 7")], "x"), (8, rows[8][1], "x"), (None, [("user", "a")], "x"), (301, None, "x")]
    assert nodes(spark.createDataFrame(rows, SCHEMA).repartition(6)) == brute_force(rows)


def test_one_very_long_conversation_and_an_empty_table(spark):
    rows = [(1, [("user", str(k)) for k in range(3000)], ""), (2, [("user", str(k)) for k in range(2000)], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert nodes(df) == brute_force(rows)
    assert nodes(df.limit(0)) == []


def test_look_ups_grow_with_the_logarithm_of_the_length():
    assert [two_fattest(0, 7), two_fattest(4, 7), two_fattest(5, 6), two_fattest(8, 20)] == [4, 6, 6, 16]
    trie = ZFastTrie()
    long = list(range(100_001))
    for end in range(1000, 100_001, 1000):
        trie.insert(long[: end + 1], end)

    class Counted(dict):
        asked = 0

        def get(self, key):
            self.asked += 1
            return super().get(key)

    trie.handles = Counted(trie.handles)
    assert trie.locate(long[:54_322]).end == 54_000
    assert trie.handles.asked <= 18
