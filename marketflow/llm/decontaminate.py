"""Benchmark decontamination: find passages of test items in documents, and take them out.

Every window of ``size`` consecutive words of the test items is hashed (an item with fewer
words is one shorter window). The sorted hashes are broadcast and each document's own
windows are looked up in them. A hit is then verified word by word against the item's text.
The broadcast is bounded: larger benchmarks are cut into parts of at most ``part_words``
words, and the documents are scanned once for each part.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
A null text has no words and is never contaminated. Items that are null or have no words
match nothing. Repeated items are found under each of their ids; a null id is left out of
the lists of items. Repeated documents are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.shared import written
from marketflow.llm.words import NOT_ALPHANUMERIC, Words, slices, split_words

WINDOW_WORDS = 10
#: Words of test items that one broadcast may hold, about 100 bytes each in a task.
PART_WORDS = 1_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class TestWindows:
    """Windows of test items by size, with the items and words they come from."""

    def __init__(self, items: list[tuple[int | str | None, str]], size: int = WINDOW_WORDS):
        self.ids = [i for i, _ in items]
        self.words = [[w.encode() for w in _WORD.findall(t.translate(_UPPER))] for _, t in items]
        self.by_size: dict[int, tuple[np.ndarray, ...]] = {}
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        batch = split_words(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        for n in sorted({min(size, int(c)) for c in batch.counts if c}):
            at, hashes = batch.windows(n)
            item = batch.row[at]
            fits = np.minimum(batch.counts[item], size) == n
            found.setdefault(n, []).append((hashes[fits], item[fits], (at - batch.first[item])[fits]))
        for n, parts in found.items():
            hashes, item, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes >> np.uint64(44)] = True
            self.by_size[n] = (hashes[order], item[order], at[order], maybe)

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(index of the first word, window size, item) for every verified window in the texts."""
        for size, (hashes, items, starts, maybe) in self.by_size.items():
            at, own = words.windows(size)
            likely = np.flatnonzero(maybe[own >> np.uint64(44)])
            lo = np.searchsorted(hashes, own[likely], "left")
            hi = np.searchsorted(hashes, own[likely], "right")
            for k in np.flatnonzero(hi > lo):
                first = int(at[likely[k]])
                text = [words.data[s:e].tobytes().lower() for s, e in zip(words.start[first : first + size], words.end[first : first + size])]
                for j in range(lo[k], hi[k]):
                    if self.words[items[j]][starts[j] : starts[j] + size] == text:
                        yield first, size, int(items[j])


def _parts(benchmark: DataFrame, part_words: int) -> Iterator[list[tuple]]:
    """The test items in lists of bounded size, one at a time in the driver."""
    part, n = [], 0
    for item_id, text in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        words = len(_WORD.findall(text))
        if part and n + words > part_words:
            yield part
            part, n = [], 0
        part.append((item_id, text))
        n += words
    yield part


def _find(batch: pa.RecordBatch, tests: TestWindows) -> tuple[Words, np.ndarray, list[set]]:
    """Words of the batch, which of them are hit, and the ids of the items found in each text."""
    words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
    edge, found = np.zeros(len(words.start) + 1, np.int64), [set() for _ in range(batch.num_rows)]
    for first, size, item in tests.hits(words):
        edge[first] += 1
        edge[first + size] -= 1
        found[words.row[first]].add(item)
    return words, np.cumsum(edge)[:-1] > 0, found


def find_items(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, part_words: int = PART_WORDS) -> DataFrame:
    """One row for each document: doc_id, n_words, the ascending positions of its hit words,
    and the ids of the items with windows in it as sorted strings.

    docs needs doc_id and text, benchmark needs item_id and text; other columns are ignored.
    """
    found = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, hits array<long>, items array<string>"
    for n, part in enumerate(_parts(benchmark, part_words)):
        tests = docs.sparkSession.sparkContext.broadcast(TestWindows(part, size))

        def scan(batches: Iterator[pa.RecordBatch], tests=tests, again=n > 0) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words, hit, found = _find(batch, tests.value)
                ids = tests.value.ids
                items = [{str(ids[i]) for i in f if ids[i] is not None} for f in found]
                if again:
                    for row, (hits, names) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())):
                        hit[words.first[row] + np.array(hits, np.int64)] = True
                        items[row].update(names)
                at = np.flatnonzero(hit)
                hits = pa.ListArray.from_arrays(np.searchsorted(at, words.first).astype(np.int32), at - words.first[words.row[at]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(words.counts, pa.int64()), hits, pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "hits", "items"],
                )

        found = (written(found, "benchmark-hits") if n else found).mapInArrow(scan, schema)
    return found.drop("text")


def remove_items(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, size: int = WINDOW_WORDS, part_words: int = PART_WORDS) -> DataFrame:
    """docs, in its own columns, without the documents that hold windows of test items.

    With ``spans_only`` every document stays and loses just the hit words, from the first
    byte of each run of them to its last.
    """
    for n, part in enumerate(_parts(benchmark, part_words)):
        tests = docs.sparkSession.sparkContext.broadcast(TestWindows(part, size))

        def scan(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words, hit, found = _find(batch, tests.value)
                if not spans_only:
                    yield batch.filter(pa.array([not f for f in found], pa.bool_()))
                    continue
                texts = batch.column("text").to_pylist()
                for row in {int(r) for r in words.row[hit]}:
                    texts[row] = _cut(texts[row].encode(), words, hit, row)
                at = batch.schema.get_field_index("text")
                yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

        docs = (written(docs, "benchmark-free") if n else docs).mapInArrow(scan, docs.schema)
    return docs


def _cut(text: bytes, words: Words, hit: np.ndarray, row: int) -> str:
    """The text without its runs of hit words."""
    own = slice(words.first[row], words.first[row + 1])
    steps = np.diff(np.concatenate([[0], hit[own].astype(np.int8), [0]]))
    start = int(words.offset[row])
    kept, at = [], 0
    for first, end in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)):
        kept.append(text[at : int(words.start[own][first]) - start])
        at = int(words.end[own][end - 1]) - start
    return b"".join([*kept, text[at:]]).decode()
