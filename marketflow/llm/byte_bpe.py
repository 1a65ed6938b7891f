"""Byte-level BPE by prefix tables: exact encoding, appending, editing and decoding.

Every prefix of a byte string has exactly one last token in its BPE encoding. Two tokens can
stand side by side in an encoding only if the bytes of both together encode to just these two,
and an encoding is right if all its neighbours are so. So the last token of a prefix is the one
token ending there that may follow the last token of the prefix before it. The table of these
tokens gives the encoding of every prefix, grows in place when bytes are appended, and stays
valid before an edit and, once it agrees with the old table again, after it.

``Prefixes`` keeps such a table for one string that grows or changes. For whole corpora, the tables of
all distinct words in a batch are filled side by side (``bpe_tables``).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketflow.llm.bpe_tables import PrefixTables
from marketflow.llm.shared import with_columns
from marketflow.llm.word_ids import BATCH_BYTES, PATTERN, encode_texts, spread
from marketflow.llm.words import slices, text_bytes


class BytePairs:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._own: dict[int, bool] = {}
        self._follows: dict[int, bool] = {}

    @classmethod
    def load(cls, lines: str) -> BytePairs:
        """From the text of a rank file: base64 of a token and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())})

    def _merged(self, data: bytes) -> list[int]:
        """Ids after merging the neighbours of lowest rank again and again; for short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == len(self.tokens):
                break
            at = ranks.index(low)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def starts(self, token: int) -> bool:
        """Whether the token's own bytes encode to it."""
        if (known := self._own.get(token)) is None:
            known = self._own[token] = self._merged(self.tokens[token]) == [token]
        return known

    def follows(self, last: int, token: int) -> bool:
        """Whether token may stand after last in an encoding."""
        pair = last * len(self.tokens) + token
        if (known := self._follows.get(pair)) is None:
            if len(self._follows) > 500_000:
                self._follows.clear()
            known = self._follows[pair] = self._merged(self.tokens[last] + self.tokens[token]) == [last, token]
        return known

    def extend(self, data: bytes, last: list[int], end: int) -> None:
        """Add the last tokens of the prefixes of data to the table last, up to length end."""
        get, known, n = self.ranks.get, self._follows.get, len(self.tokens)
        for to in range(len(last) + 1, end + 1):
            for start in range(max(0, to - self.longest), to):
                token = get(data[start:to])
                if token is not None:
                    fits = known(last[start - 1] * n + token) if start else self.starts(token)
                    if fits or fits is None and self.follows(last[start - 1], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[to - 1]}")

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; a piece that is a token itself is that token."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        last: list[int] = []
        self.extend(piece, last, len(piece))
        return self.ids(piece, last)

    def ids(self, data: bytes, last: list[int]) -> list[int]:
        """The encoding of data, read back from the end of its table."""
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


class Prefixes:
    """The last token of every prefix of a growing or edited byte string without splits."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.pairs.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put new in place of data[start:end], and renew only the entries that it changes."""
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last, same = old[:start], 0
        for at in range(start, len(self.data)):
            self.pairs.extend(self.data, self.last, at + 1)
            # Entries only depend on as many before them as the longest token has bytes.
            same = same + 1 if at >= start + len(new) and self.last[at] == old[at - shift] else 0
            if same >= self.pairs.longest:
                self.last += old[at + 1 - shift :]
                break

    def ids(self) -> list[int]:
        return self.pairs.ids(self.data, self.last)


#: Lists of ids that are decoded at once.
DECODED_ROWS = 256
#: Matches of more bytes have their tables filled one by one, as few are so long.
LONG = 256

@lru_cache(2)
def _tables(ranks: str) -> tuple[PrefixTables, BytePairs]:
    """One pair for each vocabulary and Python worker."""
    pairs = BytePairs.load(ranks)
    return PrefixTables(pairs.ranks), pairs


def _encode_matches(matches: pa.Array, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    tables, pairs = _tables(ranks)
    is_long = pc.greater(pc.binary_length(matches), LONG).to_numpy(zero_copy_only=False)
    ids, sizes = tables.encode(matches.filter(pa.array(~is_long)))
    if is_long.any():
        long = [np.array(pairs.encode(m.encode()), np.uint32) for m in matches.filter(pa.array(is_long)).to_pylist()]
        place = np.argsort(np.concatenate([np.flatnonzero(~is_long), np.flatnonzero(is_long)]))
        ids, sizes = spread(np.concatenate([ids, *long]), np.concatenate([sizes, [len(i) for i in long]]), place)
    return ids, sizes


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """docs, in its own columns, with the text as ids: a last column token_ids (array<int>).

    ranks is the text of a rank file. Each match of the split pattern is encoded separately. A null text
    has no ids. An earlier column token_ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("token_ids")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES // 4):  # tables need more room than the texts
            ids, sizes = encode_texts(batch.column("text"), lambda matches: _encode_matches(matches, shared.value), pattern)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids.view(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(scan, with_columns(docs, "token_ids array<int>"))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """encoded, in its own columns, with the bytes of its token_ids: a last column decoded (binary).

    Null ids have null bytes. An earlier column decoded is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    encoded = encoded.drop("decoded")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(shared.value)[0]
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(at, DECODED_ROWS)
                lists = batch.column("token_ids")
                data, sizes = tables.decode(lists.flatten().to_numpy())
                upto = np.concatenate([[0], np.cumsum(sizes)])
                ends = upto[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])]
                found = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                found = pc.if_else(lists.is_valid(), found, None) if lists.null_count else found
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(scan, with_columns(encoded, "decoded binary"))
