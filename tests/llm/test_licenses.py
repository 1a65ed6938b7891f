"""Licence statements: nested matches, fixed phrases against a plain word-by-word search, and odd texts."""

import random
import re

from marketflow.llm.license_rules import PHRASES
from marketflow.llm.license_scan import find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def statements(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    rows = sorted(find_licenses(df).collect(), key=lambda r: r.doc_id)
    return [[(s.label, s.kind, s.first, s.words) for s in r.statements] for r in rows]


def test_the_better_of_nested_matches_stays(spark):
    got = statements(
        spark,
        "This file is licensed under the GNU Lesser General Public License, version 3.0 or later.",
        "Text: CC BY-NC-SA 4.0 licence. Code: SPDX-License-Identifier: Apache-2.0",
        "Released under the MIT License.",
        "Wir kommen mit dem Zug; die License liegt bei.",
    )
    assert got[0] == [("lgpl-3", "notice", 3, 11)]
    assert got[1] == [("cc-by-nc", "phrase", 1, 3), ("cc-by-nc-sa", "name", 1, 7), ("apache-2", "tag", 9, 6)]
    assert got[2] == [("mit", "notice", 0, 5), ("mit", "phrase", 1, 4)]
    assert got[3] == []


def test_fixed_phrases_at_every_place(spark):
    rng = random.Random(5)
    parts = ["under the mit license", "apache license version 2", "Apache License, Version 2.0", "cc by", "nc", "CC-BY-NC", "under", "the", "é", "2", "license", "licence", "\x00", "İ"]
    texts = [None, "", "   ", *(" ".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(150)), "cc by nc " * 40_000]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(None, texts[5], ""), (5, texts[5], "")], "doc_id long, text string, statements string")
    rows = find_licenses(df).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[5 if row.doc_id is None else row.doc_id] or ""
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        want = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert sorted((s.first, s.label) for s in row.statements if s.fixed) == sorted(want)
    assert find_licenses(df.limit(0)).collect() == []
