"""From raw documents to training data: filter, identify, deduplicate, decontaminate, encode.

Each stage takes a session, the documents that the stage before it kept, and the folder with the
other tables. Its result is written as Parquet and read again, so a stage never runs twice. All
stages but the last return documents in the columns that they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.llm import byte_bpe, decontaminate, language_id, line_quality, near_duplicates, queries
from marketflow.llm.shared import written

#: Least probability of a document's language. A text in one of the learned languages has far more.
MIN_LANGUAGE_SCORE = 0.3


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly content, by their lines."""
    return line_quality.keep_content(docs, line_quality.fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that could be told."""
    model = language_id.train(docs.where(F.col("doc_id").isNotNull() & ~queries.held_out()))
    return language_id.keep_identified(docs, model, MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.remove_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' ids and token ids."""
    return byte_bpe.encode(docs.select("doc_id", "text"), queries.rank_file()).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", keep_good_lines),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_untested),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
