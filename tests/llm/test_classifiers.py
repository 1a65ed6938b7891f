"""Line quality and language identification: exact counts, and accuracy on documents not learned from."""

import collections
import re

from pyspark.sql import functions as F

from marketflow.llm import language_id, line_quality
from marketflow.llm.queries import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {r for r, n in collections.Counter(runs).items() if n > 1}
    inside = {i + k for i, r in enumerate(runs) if r in often for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_quality_counts_and_verdicts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").withColumn("kept", F.lit(1))
    known = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    field = line_quality.fit_on(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), known)
    more = spark.createDataFrame([(-1, "a b\na b\n\n\na b"), (-2, None), (-3, ""), (-4, "\n"), (-5, "w " * 50_000)], "doc_id long, text string")
    docs = docs.unionByName(more, allowMissingColumns=True)
    got = line_quality.line_quality(docs, field).collect()
    texts = collections.Counter((r.doc_id, *counts(r.text)) for r in docs.collect())
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == texts
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    assert line_quality.keep_content(docs, field).count() == sum(r.kept for r in got)


def test_good_documents_stay(spark, data_dir):
    docs, known = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    learned = F.col("doc_id") % 2 == 0
    field = line_quality.fit_on(docs, known.where(learned))
    judged = line_quality.line_quality(docs, field).join(known.where(~learned), "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.2


def test_lines_of_one_document_are_told_apart(spark):
    # Made-up documents: bad ones hold good lines too.
    prose = [f"The {a} went to the {b} and stayed there for a while." for a in ("fox", "man", "ship", "child") for b in ("river", "old town", "hill", "sea")]
    junk = ["*** $$ WIN 1000 $$ *** !!! ||| ###", "<<<>>> | A | B | C | 99 || 88 ||", "$$$ FREE $$$ %% CLICK %% NOW !!!"]
    rows = [(k, "\n".join(prose[(k + i) % 16] for i in range(8)), 1) for k in range(40)]
    rows += [(100 + k, "\n".join([*(prose[(k + i) % 16] for i in range(4)), *(junk[(k + i) % 3] for i in range(4 + k % 8))]), 0) for k in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_quality.fit_on(df.drop("quality"), df.select("doc_id", "quality"))
    mixed = "\n".join([*prose[:5], *junk, *prose[5:7]])
    got = line_quality.line_quality(spark.createDataFrame([(1, mixed), (2, "\n".join(prose))], "doc_id long, text string"), field).orderBy("doc_id").collect()
    words = lambda lines: sum(len(line.split()) for line in lines)
    assert abs(got[0].content_share - words(prose[:7]) / words([*prose[:7], *junk])) < 1e-9
    assert got[1].content_share == 1


def test_without_labels_all_is_content(spark):
    docs = spark.createDataFrame([(1, "good words " * 20 + "x y z"), (2, None)], "doc_id long, text string")
    field = line_quality.fit_on(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.content_share for r in line_quality.line_quality(docs, field).orderBy("doc_id").collect()] == [1.0, 1.0]


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").withColumn("score", F.lit("own"))
    model = language_id.train(docs.where(~held_out()))
    right = language_id.identify(docs.where(held_out()), model).where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ Ⅷ ² 3",), ("é",), ("the of and is " * 30_000,)], "text string")
    got = language_id.identify(odd, model).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and [r.score for r in got[:3]] == [0.0] * 3
    assert got[4].lang_pred == "en" and all(0 <= r.score <= 1 for r in got)
    assert language_id.keep_identified(docs, model, 0.3).columns == docs.columns


def test_nothing_to_learn_from(spark):
    model = language_id.train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert [tuple(r) for r in language_id.identify(spark.createDataFrame([("a b",)], "text string"), model).collect()] == [("a b", "und", 0.0)]
