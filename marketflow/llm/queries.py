"""Reports of the language-model data operators over a folder of tables.

Each function takes a session and the folder with ``documents``, ``pages``, ``benchmark`` and
``labels`` as ``<name>.parquet``, and covers every row. Tokenizer files are in the folder that
the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm import byte_bpe, decontaminate, language_id, license_scan, line_quality, near_duplicates, style_tree, token_files, whitening, word_pieces
from marketflow.llm.shared import written
from marketflow.sources.tables import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return style_tree.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Word pieces of every document, by the pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model or _tokenizer_file("piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    first = [p for p in pieces if p.startswith("▁")]
    as_bytes = sum(map(model.is_byte, ids)) == 256
    return word_pieces.count_pieces(_table(spark, folder, "documents").select("doc_id", "text"), first, pieces, "▁", as_bytes).drop("text")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document by runs of four words, and which document of it is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def token_index(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all documents as token files, and say where in them each one is, with a checksum of its ids."""
    with open(tokenizer or _tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    out = scratch_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), definition, out, end_id)
    return token_files.read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = _table(spark, folder, "documents")
    return line_quality.line_quality(docs, line_quality.fit_on(docs, _table(spark, folder, "labels")))


def rank_file(path: str | None = None) -> str:
    """Text of the rank file for byte-level BPE."""
    with open(path or _tokenizer_file("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    ranks = rank_file(ranks)
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ranks)
    decoded = byte_bpe.decode(encoded.drop("text"), ranks)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are in passages of test items, and how many items these are of."""
    found = decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.size("hits").cast("long")
    items = F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), *items, (hit > 0).alias("contaminated"))


def held_out() -> Column:
    """Whether a document is kept for testing: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


#: Embedding entries are rounded down to multiples of 1 / 1024, and moved up to be positive.
STEPS, OFFSET = 1024, 100_000


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Every usable embedding along the principal directions of all of them, one row for each direction."""
    vectors = _table(spark, folder, "embeddings").where(whitening.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    vectors = vectors.select("vec_id", steps.cast("array<long>").alias("x"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(vectors, "x", components)
    if model is None:
        return spark.createDataFrame([], columns)
    found = written(whitening.whiten(vectors, "x", model).drop("x"), "whitened")
    error = whitening.identity_error(found, len(model.variances))
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    rows = found.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, and where fixed phrases of them stand."""
    found = license_scan.find_licenses(_table(spark, folder, "documents"))
    found = found.withColumn("fixed", F.filter("statements", lambda s: s["fixed"]))
    labels = lambda statements: F.array_join(F.array_sort(F.array_distinct(F.col(statements)["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size("fixed").cast("long").alias("n_base"), F.array_min("fixed.first").alias("first_word"), F.array_max("fixed.first").alias("last_word"),
        labels("fixed").alias("base_labels"), labels("statements").alias("labels"), F.coalesce(F.array_max("statements.weight"), F.lit(0.0)).alias("score"),
    )
