"""Token ids of a corpus in binary files, in ascending order of documents.

Documents are dealt out by ranges of doc_id and sorted, each task encodes its range and writes
it as files of bounded size. A file holds, as little-endian numbers:

    8 bytes    the letters S8BTOKEN
    3 x 8      numbers of documents, ids and words
    8 each     doc_id of each document
    8 each     number of ids of each document
    2 each     number of words of each block
    8 each     the words, see ``word_packing``

The blocks of a document follow from its number of ids, so block offsets are running sums and
any document can be decoded without those before it. Files are written under a temporary name
and then renamed. A task that runs again writes the same files, so lost executors do no harm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketflow.llm.word_ids import BATCH_BYTES, encode_texts, spread
from marketflow.llm.word_packing import blocks_of, pack, unpack
from marketflow.llm.words import slices

#: Ids after which a file ends; a document is never split over files.
FILE_IDS = 2_000_000
#: Words that are encoded as one text.
JOINED_WORDS = 4096
_NAME = b"S8BTOKEN"
_OTHER_SPACE = r"\t-\r\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: White space besides one space before a word.
_MORE_SPACE = rf"(?s)^.+[ {_OTHER_SPACE}]|^ ?$|^[{_OTHER_SPACE}]"


@lru_cache(1)
def _tokenizer(definition: str):
    """The tokenizer and its id of a line break, once for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer, tokenizer.encode("\n", add_special_tokens=False).ids


def _encode_matches(words: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words or other matches one after the other, and how many each has.

    Most are joined by line breaks and encoded as one text. No token crosses a single line
    break beside letters, so its id tells where the words' ids end.
    """
    tokenizer, line_break = _tokenizer(definition)
    alone = pc.match_substring_regex(words, _MORE_SPACE).to_numpy(zero_copy_only=False)
    alone |= len(line_break) != 1
    joined, single = np.flatnonzero(~alone), np.flatnonzero(alone)
    texts = words.take(pa.array(joined)).to_pylist()
    texts = ["\n".join(texts[k : k + JOINED_WORDS]) + "\n" for k in range(0, len(texts), JOINED_WORDS)]
    found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([*texts, *words.take(pa.array(single)).to_pylist()], add_special_tokens=False)]
    ids = np.concatenate([np.zeros(0, np.uint32), *found[: len(texts)]])
    ends = np.flatnonzero(ids == line_break[0])
    if len(ends) != len(joined):
        raise ValueError("the tokenizer joins line breaks with words")
    sizes = np.zeros(len(words), np.int64)
    sizes[joined] = np.diff(ends, prepend=-1) - 1
    sizes[single] = [len(f) for f in found[len(texts) :]]
    ids = np.concatenate([np.delete(ids, ends), *found[len(texts) :]])
    order = np.concatenate([joined, single])
    return spread(ids, sizes[order], np.argsort(order))[0], sizes


def _encode(texts: pa.Array, definition: str, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and how many each text has."""
    ids, sizes = encode_texts(texts, lambda matches: _encode_matches(matches, definition))
    if end_id is not None:
        ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
    return ids, sizes


def _file(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    words, block_words = pack(ids, sizes)
    head = np.array([len(sizes), len(ids), len(words)], "<i8")
    return b"".join([_NAME, *(x.tobytes() for x in (head, doc_ids.astype("<i8"), sizes.astype("<i8"), block_words.astype("<u2"), words.astype("<u8")))])


def read_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, numbers of ids, and all ids of a token file."""
    if content[:8] != _NAME:
        raise ValueError("not a token file")
    docs, n, words = np.frombuffer(content, "<i8", 3, 8).tolist()
    doc_ids, sizes = np.frombuffer(content, "<i8", 2 * docs, 32).reshape(2, docs)
    blocks = int(blocks_of(sizes)[0].sum())
    return doc_ids, sizes, unpack(np.frombuffer(content, "<u8", words, 32 + 16 * docs + 2 * blocks), n)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode docs into token files in a new folder that all nodes share. Returns (file, doc_count, id_count).

    tokenizer is the JSON definition of a byte-level BPE tokenizer with the common split
    pattern. A null text has no ids but end_id. Documents without an id come first, as
    doc_id -2**63. docs needs doc_id (an integer) and text; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    folder = folder.rstrip("/")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, n, number = TaskContext.get(), [], 0, 0
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)

        def written() -> pa.RecordBatch:
            name = f"{task.partitionId():06d}-{number:06d}.tokens"
            doc_ids, ids, sizes = (np.concatenate(x) for x in zip(*held))
            part = f"{root}/_{name}-{task.taskAttemptId()}"
            with files.open_output_stream(part) as out:
                out.write(_file(doc_ids, sizes, ids))
            files.move(part, f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "doc_count": len(sizes), "id_count": len(ids)}])

        for batch in slices(batches, "text", BATCH_BYTES):
            ids, sizes = _encode(batch.column("text"), shared.value, end_id)
            doc_ids, ends, at = batch.column("doc_id").fill_null(-(2**63)).to_numpy(), np.cumsum(sizes), 0
            while at < len(sizes):  # a file ends with the document that fills it
                before = int(ends[at - 1]) if at else 0
                to = min(int(np.searchsorted(ends, before + file_ids - n)) + 1, len(sizes))
                held.append((doc_ids[at:to], ids[before : ends[to - 1]], sizes[at:to]))
                n, at = n + int(ends[to - 1]) - before, to
                if n >= file_ids:
                    yield written()
                    held, n, number = [], 0, number + 1
        if held:
            yield written()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(scan, "file string, doc_count long, id_count long")
    index.write.parquet(f"{folder}/_index")
    return docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/_index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a folder of token files: doc_id, start, n_tokens and its ids.

    start is the number of ids of all documents before it. ids are binary: each one as a
    little-endian unsigned 32-bit number.
    """
    folder = folder.rstrip("/")
    index = spark.read.schema("file string, doc_count long, id_count long").parquet(f"{folder}/_index")
    # One row for each file of millions of ids, so this order by name stays small.
    before = F.sum("id_count").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = index.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                doc_ids, sizes, ids = read_file(content.as_buffer().to_pybytes())
                ends = np.cumsum(sizes)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(sizes), pa.string()), pa.array(doc_ids), pa.array(ends - sizes), pa.array(sizes), found], ["file", "doc_id", "first", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    docs = files.mapInArrow(scan, "file string, doc_id long, first long, n_tokens long, ids binary")
    doc_id = F.when(F.col("doc_id") > -(2**63), F.col("doc_id")).alias("doc_id")
    return docs.join(starts, "file").select(doc_id, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
