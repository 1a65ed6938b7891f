"""Near-duplicate documents from bottom-k sketches of their word shingles.

A document's set is its distinct runs of ``SHINGLE_WORDS`` words, as 64-bit hashes of one
function. The k smallest hashes of a set are its sketch, and the sketches of two sets
together hold a uniform sample of the union. The steps:

1. Documents with equal sets form one class; only one document of a class goes on.
2. Sets as similar as asked for share at least ``_needed`` sketch values, but for about one
   pair in ten million. So a class goes on only if that many of its values occur in other
   classes, and it enters the inverted lists of just its rarest values: enough of them for
   two such classes to meet in a list. Values that everybody shares are hardly ever among them.
3. Inside an inverted list, overlaps of the sketches estimate the similarity from the union
   sketch. Classes with a high enough estimate are joined into candidate groups.
4. Inside a candidate group, the full sets are compared exactly.

Steps 3 and 4 never build the pairs of a group. A group is cut into blocks of bounded size,
a block returns one edge for each member at most, and what is not yet in the group's largest
component is cut into blocks again. Each of these then meets each other one and each block of
the largest component, two at a time. So every pair that could still join two components is
compared, and copies that are joined already are not.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketflow.llm.components import components
from marketflow.llm.shared import with_columns, written
from marketflow.llm.words import SPACES, mix, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH_SIZE = 64
#: Share of pairs with just the least similarity that a sketch may miss.
MISSED_PAIRS = 1e-7
#: Members and set elements that are compared in one block.
BLOCK_MEMBERS, BLOCK_VALUES = 512, 2_000_000
#: A list of so many document ids (8 bytes each) may be broadcast.
BROADCAST_IDS = 1_000_000


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, the text each belongs to, and the sets' ends."""
    words = split_words(texts, SPACES, lower=True)
    at, hashes = words.windows(shingle_words)
    rows = [words.row[at]]
    hashes = [hashes]
    for n in range(1, shingle_words):  # a shorter text is one shingle
        short = np.flatnonzero(words.counts == n)
        if len(short):
            at, whole = words.windows(n)
            first = np.isin(words.row[at], short)
            rows.append(words.row[at[first]])
            hashes.append(whole[first] + np.uint64(n))
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    return value, row, np.searchsorted(row, np.arange(len(texts) + 1))


def _class_keys(value: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A 64-bit hash of each set; null for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(0x5851F42D4C957F2D)))])
    return pa.array(mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64), mask=ends[1:] == ends[:-1])


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, the size and class key of its set, and the set's sketch in ascending order."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, row, ends = _shingle_sets(batch.column("text"), shingle_words)
            low = np.arange(len(value)) - ends[row] < SKETCH_SIZE
            sketch = pa.ListArray.from_arrays(np.searchsorted(row[low], np.arange(batch.num_rows + 1)).astype(np.int32), value[low].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends)), _class_keys(value, ends), sketch], ["doc_id", "n", "class", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, class long, sketch array<long>")


def _sampled(percent: int) -> int:
    """Common values that the union sketch of a similar enough pair has, but for MISSED_PAIRS of them."""
    p, below = percent / 100, 0.0
    for found in range(SKETCH_SIZE + 1):
        below += math.comb(SKETCH_SIZE, found) * p**found * (1 - p) ** (SKETCH_SIZE - found)
        if below > MISSED_PAIRS:
            return found
    return SKETCH_SIZE


def _needed(n: Column, percent: int) -> Column:
    """Sketch values that a set of size n shares with any set similar enough to it.

    Small sets have whole sets as sketches, also the sets similar to them.
    """
    return F.least(F.ceil(n * percent / 100), F.lit(_sampled(percent)))


def _alike(estimate: bool, percent: int) -> Callable:
    """Whether pairs (i, j) with c common values are similar enough."""

    def sets(i, j, c, size, offsets, values):
        return 100 * c >= percent * (size[i] + size[j] - c)

    def sketches(i, j, c, size, offsets, values):
        whole = size <= SKETCH_SIZE
        last = np.where(whole, np.uint64(2**64 - 1), values[offsets[1:] - 1])
        upto = np.minimum(last[i], last[j])
        owner = np.repeat(np.arange(len(size)), np.diff(offsets))
        table = np.full((len(size), SKETCH_SIZE), np.uint64(2**64 - 1))
        table[owner, np.arange(len(values)) - offsets[owner]] = values
        held = lambda k: np.minimum((table[k] <= upto[:, None]).sum(1), np.diff(offsets)[k])
        union = held(i) + held(j) - c
        return c >= np.where(whole[i] & whole[j], percent / 100 - 1e-9, _sampled(percent) / SKETCH_SIZE) * union

    return sketches if estimate else sets


def _join_block(key, node, size, offsets, values, alike) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the members of each key whose value lists are alike, one a member at most."""
    n = len(node)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    column, owner = column[common], owner[order][common]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    both = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((n, min(4096, int(column[-1]) + 1 - at)), np.float32)
        has[owner[lo:hi], column[lo:hi] - at] = 1
        both += has @ has.T
    i, j = np.nonzero(np.triu((both > 0) & (key[:, None] == key[None, :]), 1))
    label = np.arange(n)
    for at in range(0, len(i), 20_000):
        a, b = i[at : at + 20_000], j[at : at + 20_000]
        ok = alike(a, b, both[a, b].astype(np.int64), size, offsets, values)
        both[a[~ok], b[~ok]] = 0
    ok = both[i, j] > 0
    i, j = i[ok], j[ok]
    while True:
        low = np.minimum(label[i], label[j])
        if (label[i] == low).all() and (label[j] == low).all():
            break
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
    # Lists with the same members name the same smallest one, so their edges are the same too.
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, node)
    moved = np.flatnonzero(smallest[label] != node)
    return node[moved], smallest[label[moved]]


def _join_blocks(rows: DataFrame, alike: Callable) -> DataFrame:
    """Edges (a, b) inside the blocks of rows (block, node, size, items)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def joined(rows: pa.RecordBatch) -> pa.RecordBatch:
            items = rows.column("items")
            offsets = items.offsets.to_numpy()
            values = items.values.to_numpy()[offsets[0] : offsets[-1]].view(np.uint64)
            a, b = _join_block(*(rows.column(c).to_numpy() for c in ("block", "node", "size")), offsets - offsets[0], values, alike)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([*held, batch])
            block = rows.column("block").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
            items = rows.column("items").offsets.to_numpy()
            at = 0
            for start in starts[1:]:  # the last block may go on in the next batch
                if start - at >= 128 or items[start] - items[at] >= BLOCK_VALUES:
                    yield joined(rows.slice(at, start - at))
                    at = start
            held = [rows.slice(at)]
        if held:
            yield joined(held[0])

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(scan, "a long, b long")


def _blocks(members: Column, values: Column) -> Column:
    """Blocks for so many members with so many values in all."""
    return F.ceil(F.greatest(members / BLOCK_MEMBERS, values / BLOCK_VALUES))


def _join_groups(rows: DataFrame, alike: Callable) -> DataFrame:
    """Components (node, label) of all nodes that are alike to another one in one of their groups.

    rows: group, node, size, items (array<long>, ascending).
    """
    blocks = rows.groupBy("group").agg(F.count("*").alias("members"), F.sum(F.size("items")).alias("values")).where("members > 1")
    blocks = blocks.select("group", _blocks(F.col("members"), F.col("values")).alias("blocks"))
    rows = written(rows.join(blocks, "group"), "groups")
    edges = written(_join_blocks(rows.select(F.xxhash64("group", F.pmod(F.xxhash64("node"), "blocks")).alias("block"), "node", "size", "items"), alike), "edges")
    labels = components(edges)
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return labels
    large = large.join(written(labels, "labels"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    parts = large.groupBy("group", "label").agg(F.count("*").alias("n"), F.sum(F.size("items")).alias("values"))
    parts = parts.groupBy("group").agg(F.max(F.struct("n", "label", "values")).alias("most"), F.sum("n").alias("n"), F.sum("values").alias("values"))
    parts = parts.select("group", F.col("most.label").alias("most"), _blocks(F.col("most.n"), F.col("most.values")).alias("joined"), _blocks(F.col("n") - F.col("most.n"), F.col("values") - F.col("most.values")).alias("rest"))
    large = large.join(parts.where("rest > 0"), "group").withColumn("part", F.pmod(F.xxhash64("node"), F.when(F.col("label") == F.col("most"), F.col("joined")).otherwise(F.col("rest"))))
    # A pair of blocks has one key: that of two of the rest, or of one of them and one of the largest component.
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    with_joined = F.transform(up_to("joined"), lambda k: F.xxhash64("group", "part", k))
    with_rest = F.transform(F.filter(up_to("rest"), lambda k: k != F.col("part")), lambda k: F.xxhash64("group", F.least("part", k), F.greatest("part", k), F.lit("rest")))
    pairs = F.when(F.col("label") == F.col("most"), F.transform(up_to("rest"), lambda k: F.xxhash64("group", k, "part"))).otherwise(F.concat(with_joined, with_rest))
    more = _join_blocks(large.select(F.explode(pairs).alias("block"), "node", "size", "items"), alike)
    return components(edges.unionByName(more))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets' common shingles are at least ``percent`` percent of
    all their shingles. component_id is the smallest doc_id reachable over links; the document
    of that id is kept. Words end at ASCII white space, and A-Z count as lower case. A text
    with fewer words than a shingle is one shingle; a null text or one without words is linked
    with nothing. A document without an id can represent no other: it is kept, with a null
    component_id. Other columns are ignored.
    """
    return _judged(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _judged(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of near_duplicates with the class of the text and the label of its component, null for a text without words."""
    sketches = written(_sketches(docs, shingle_words), "sketches")
    # Columns: class, n, first (smallest id), sketch
    classes = written(sketches.where("class is not null and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "classes")
    values = classes.select("class", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().where("count > 1")
    rarest = (
        values.join(common, "value").groupBy("class", "n").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("found"))
        .withColumn("needed", _needed(F.col("n"), percent)).where("size(found) >= needed")
    )
    rarest = rarest.select("class", F.explode(F.expr("slice(found, 1, cast(size(found) - needed + 1 as int)).value")).alias("group"))
    lists = rarest.join(classes, "class").select("group", F.col("class").alias("node"), F.col("n").alias("size"), F.col("sketch").alias("items"))
    candidates = written(_join_groups(lists, _alike(True, percent)), "candidates")
    labels = written(_join_groups(_full_sets(docs, classes, candidates, shingle_words), _alike(False, percent)), "linked")

    linked = classes.join(labels, classes["class"] == labels["node"]).select("class", "label", "first")
    firsts = linked.groupBy("label").agg(F.min("first").alias("component"))
    linked = linked.join(firsts, "label").select("class", "label", "component")
    firsts = classes.join(linked, "class", "left").select("class", F.coalesce("label", "class").alias("label"), F.coalesce("component", "first").alias("component"))
    found = sketches.select("doc_id", "n", "class").join(firsts, "class", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"), "class", "label")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """docs, in its own columns, with one document of each group of near-duplicates.

    If an id occurs more than once, each of its rows is judged by its own text. Documents without
    an id all stay.
    """
    found = written(_judged(docs, shingle_words, percent).where("doc_id is not null"), "judged")
    ids = written(found.groupBy("doc_id").agg(F.count("*").alias("_rows_of_id"), F.max("kept").alias("_any_kept")).where("_rows_of_id > 1 or not _any_kept"), "dropped").withColumnRenamed("doc_id", "_repeated_id")
    small = ids.count() <= BROADCAST_IDS
    judged = docs.join(F.broadcast(ids) if small else ids, docs["doc_id"] == ids["_repeated_id"], "left")
    once = judged.where("_repeated_id is null").select(*(docs[c] for c in docs.columns))
    repeated = _with_class(judged.where("_any_kept").select(*(docs[c] for c in docs.columns)), shingle_words)
    kept = found.where("kept").join(ids.where("_rows_of_id > 1"), F.col("doc_id") == F.col("_repeated_id")).select("_repeated_id", F.col("class").alias("_kept_class"), F.col("label").alias("_label")).distinct()
    repeated = repeated.join(kept, (repeated["doc_id"] == kept["_repeated_id"]) & repeated["_class"].eqNullSafe(kept["_kept_class"]))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "_label"]).select(*docs.columns))


def _with_class(docs: DataFrame, shingle_words: int) -> DataFrame:
    """docs with the class key of each text last (_class)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, _, ends = _shingle_sets(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([*batch.columns, _class_keys(value, ends)], [*batch.schema.names, "_class"])

    return docs.mapInArrow(scan, with_columns(docs, "_class long"))


def _full_sets(docs: DataFrame, classes: DataFrame, candidates: DataFrame, shingle_words: int) -> DataFrame:
    """The full sets of all classes in candidate groups, from one document of each."""
    wanted = written(classes.join(candidates, classes["class"] == candidates["node"]).select(F.col("first").alias("doc_id"), F.col("class").alias("wanted"), "label"), "wanted")
    small = wanted.count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if small else wanted, "doc_id")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, _, ends = _shingle_sets(batch.column("text"), shingle_words)
            sets = pa.ListArray.from_arrays(ends.astype(np.int32), value.view(np.int64))
            rows = pa.RecordBatch.from_arrays([batch.column("label"), batch.column("wanted"), pa.array(np.diff(ends)), sets, _class_keys(value, ends)], ["group", "node", "size", "items", "class"])
            same = np.flatnonzero((rows.column("class").fill_null(0).to_numpy() == rows.column("node").to_numpy()))
            yield rows.take(pa.array(same)).select(["group", "node", "size", "items"])  # an id may occur with other texts

    return texts.mapInArrow(scan, "group long, node long, size long, items array<long>")
