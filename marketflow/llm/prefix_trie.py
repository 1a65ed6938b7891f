"""The trie of all conversations' beginnings: which ones are shared, by whom, and what sharing them saves.

A serving cache or a trainer that packs branches computes a shared beginning once. Each task
enters its conversations, batch by batch, into a z-fast trie (``zfast_trie``) of fingerprints, sums up
the trie's edges from the leaves, and expands them into one row for each beginning. So a
beginning that very many conversations share leaves a task as one row, and rows of all tasks are
then added up by fingerprint.

Sums over subtrees need no walk over the whole trie. Each node has an owner, the smallest of its
members. Owners below a node are members of it too, so adding up what each member owns on
its own path counts every node of the subtree once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.shared import written
from marketflow.llm.zfast_trie import Node, ZFastTrie

#: Nodes that a task holds, at about 500 bytes each, before it passes them on and starts anew.
TASK_NODES = 200_000


def _paths(conversations: DataFrame, kind: str) -> DataFrame:
    """conv_id, two fingerprints of each beginning (a, b), the last a (last), and the characters of each turn. The first of all are those of no turns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            offsets = turns.offsets.to_numpy()
            sizes, values = np.diff(offsets), turns.flatten()
            row = np.repeat(np.arange(len(sizes)), sizes + 1)
            first = np.cumsum(sizes + 1) - sizes - 1
            behind = np.ones(len(row), bool)
            behind[first] = False
            columns = []
            for name in ("a", "b", "chars"):
                column = np.zeros(len(row), np.int64)
                column[behind] = values.field(name).to_numpy(zero_copy_only=False)
                if name != "chars":  # sums wrap around, as hashes may
                    sums = np.cumsum(column.view(np.uint64))
                    column = (sums - sums[first][row]).view(np.int64)
                columns.append(column)
            last = pa.array(columns[0][first + sizes])
            ends = np.concatenate([first, [len(row)]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), last, *(pa.ListArray.from_arrays(ends, c) for c in columns)], ["conv_id", "last", "a", "b", "chars"])

    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    turn = lambda t, k: F.struct(F.xxhash64(k, text(t, "role"), text(t, "text")).alias("a"), F.xxhash64(text(t, "text"), text(t, "role"), k).alias("b"), F.length(text(t, "text")).cast("long").alias("chars"))
    turns = F.transform(F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>")), turn)
    return conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")).mapInArrow(scan, f"conv_id {kind}, last long, a array<long>, b array<long>, chars array<long>")


def _expand(trie: ZFastTrie, columns: dict[str, list]) -> None:
    """Add a row to the columns for every beginning in the trie."""
    below: dict[Node, tuple] = {}
    for node in trie.from_leaves():
        ends = [below.pop(child) for child in node.children.values()] + node.values
        n = sum(e[0] for e in ends)
        owner = min(e[1] for e in ends)
        owned_from = min(e[2] for e in ends)
        leaves, spent, kept = (sum(e[k] for e in ends) for k in (3, 4, 5))
        a, b, chars = node.path or ([0], [0], [0])
        for depth in range(node.end, node.parent.end if node.parent else -1, -1):
            spent += n * chars[depth]
            kept += chars[depth] if depth >= owned_from else 0
            row = (a[depth], b[depth], depth, a[depth - 1] if depth else None, b[depth - 1] if depth else None, n, *owner, leaves, spent, kept)
            for column, value in zip(columns.values(), row):
                column.append(value)
        below[node] = (n, owner, owned_from, leaves, spent, kept)


def _beginnings(paths: DataFrame, kind: str) -> DataFrame:
    """Rows for the beginnings of all paths, several for one that several tasks have.

    paths may say from which depth on (owned_from) a conversation owns the nodes on its path, and how many
    leaves (leaves) it owns. spent and kept are characters in the subtree: those of all members' turns,
    and those of owned nodes.
    """
    schema = f"a long, b long, depth int, parent_a long, parent_b long, n long, conv_id {kind}, last long, leaves long, spent long, kept long"
    never = 1 << 62

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()

        def passed_on() -> pa.RecordBatch:
            columns: dict[str, list] = {part.split()[0]: [] for part in schema.split(", ")}
            _expand(trie, columns)
            return pa.RecordBatch.from_arrays([pa.array(c, id_type if name == "conv_id" else pa.int32() if name == "depth" else pa.int64()) for name, c in columns.items()], list(columns))

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, last, a, b, chars, owned_from, leaves in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "last", "a", "b", "chars", "owned_from", "leaves"))):
                trie.insert(a, (1, (conv_id, last), never if owned_from is None else owned_from, leaves, 0, 0), (a, b, chars))
                if trie.depths > TASK_NODES:
                    yield passed_on()
                    trie = ZFastTrie()
        if trie.depths or trie.root.values:
            yield passed_on()

    return paths.mapInArrow(scan, schema)


def _end_digests(paths: DataFrame, kind: str) -> DataFrame:
    """(a, b, ends_sha256) for every node where conversations end: the digest of their ids, ascending, with commas between.

    Ids are dealt out and sorted by range, so those of one node may be joined by many tasks. Only
    the joined strings, of thousands of ids each, then meet in one task, which reads them as a stream.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])).tolist()
        return zip(starts, [*starts[1:], len(a)])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = [str(i) for i in batch.column("conv_id").to_pylist()]
                spans = list(runs(batch))
                joined = pa.array([",".join(ids[i:j]) for i, j in spans], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array([i for i, _ in spans])).columns, joined], ["a", "b", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == now:
                    sha.update(b"," + ids.encode())
                else:
                    if now:
                        done.append((*now, sha.hexdigest()))
                    now, sha = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        if now:
            yield _digests([(*now, sha.hexdigest())])

    ends = paths.select("last", F.element_at("b", -1).alias("b"), "conv_id").select(F.col("last").alias("a"), "b", "conv_id")
    joined = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(join, f"a long, b long, conv_id {kind}, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, sha = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations: a node of their trie.

    conversations: conv_id and turns (array of role and text), one row for each conversation. Null
    roles and texts are empty, and null turns are none. A row with a null conv_id is left out; repeated
    rows are members each. Other columns are ignored. An empty table has no nodes.

    conv_id, depth: the smallest member and the number of turns; together they say which turns.
    parent_conv_id: conv_id of the node without the last turn; null for the root, which has no turns.
    n_convs, n_children, n_leaves: members, longer beginnings by one turn, and nodes without any in the subtree.
    saved_chars: characters in the subtree that members have in common with a smaller member.
    ends_sha256: SHA-256 of the ids of members that end here, in ascending order with commas between.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    paths = written(_paths(conversations, kind), "paths")
    nobody = F.lit(None).cast("int").alias("owned_from"), F.lit(0).cast("long").alias("leaves")
    nodes = _beginnings(paths.select("*", *nobody), kind).groupBy("a", "b").agg(
        F.first("depth").alias("depth"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        F.sum("n").alias("n_convs"), F.min(F.struct("conv_id", "last")).alias("owner"), F.sum("spent").alias("spent"),
    )
    nodes = written(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "nodes")

    # An owner has the nodes of its path from some depth on, and the last of them may be a leaf.
    owners = nodes.groupBy("owner").agg(F.min("depth").alias("owned_from"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    owners = owners.select("owner.conv_id", "owner.last", "owned_from", "leaves")
    owned = _beginnings(paths.dropDuplicates(["conv_id", "last"]).join(owners, ["conv_id", "last"]), kind)
    owned = owned.groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("kept").alias("kept"))
    nodes = nodes.join(owned, ["a", "b"]).join(_end_digests(paths, kind), ["a", "b"], "left")

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("owner.conv_id").alias("parent_conv_id")).where("n_children > 0")
    found = written(nodes, "trie").join(parents, ["parent_a", "parent_b"], "left")
    return found.select(
        F.col("owner.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("spent") - F.col("kept")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
