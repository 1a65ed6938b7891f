"""Word-piece counts of texts without building the pieces.

Each word is cut greedily into the longest pieces of a vocabulary, first one that begins words,
then ones that continue them. The vocabulary is a trie with failure links: where no longer piece
can match, the link leads to the state that the rest of the text read so far is in once the
pieces before it are popped, and the state knows how many these are. So every character is read
once, and a word takes time in proportion to its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.shared import with_columns
from marketflow.llm.words import slices

#: Words whose counts a task keeps, at about 150 bytes each, before it starts anew.
KEPT_WORDS = 500_000


class PieceCounter(dict):
    """Number of pieces by word; 0 for a word that the vocabulary cannot cover."""

    def __init__(self, first: Iterable[str], later: Iterable[str], mark: str = "", as_bytes: bool = False):
        """first: pieces that begin a word. later: pieces that continue one.

        mark is read in front of each word. as_bytes: where no piece fits, a character counts as
        the bytes of its UTF-8 form, so every word is covered.
        """
        self.mark, self.as_bytes = mark, as_bytes
        # States 0 and 1 are the beginning of a word and of a later piece.
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [0, 0]  # pieces that a state's last piece counts as; 0 inside a piece
        first, later = list(first), list(later)
        letters = set().union(*first, *later) if as_bytes else ()
        for root, pieces in enumerate((first, later)):
            for piece, count in [*((c, len(c.encode())) for c in letters), *((p, 1) for p in pieces if p)]:
                at = root
                for c in piece:
                    if c not in self.next[at]:
                        self.next[at][c] = len(self.next)
                        self.next.append({})
                        ends.append(0)
                    at = self.next[at][c]
                ends[at] = count
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            at = queue.popleft()
            for c, child in self.next[at].items():
                queue.append(child)
                if ends[child]:
                    self.link[child], self.popped[child] = 1, ends[child]
                    continue
                back, popped = self.link[at], self.popped[at]
                while back >= 0 and c not in self.next[back]:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[child], self.popped[child] = self.next[back][c], popped

    def __missing__(self, word: str) -> int:
        at, count = 0, 0
        for c in self.mark + word:
            while (to := self.next[at].get(c)) is None:
                count += self.popped[at]
                at = self.link[at]
                if at < 0:
                    if not self.as_bytes:
                        self[word] = 0
                        return 0
                    count += len(c.encode())
                    to = 1
                    break
            at = to
        while at != 1:
            count += self.popped[at]
            at = self.link[at]
            if at < 0:
                count = 0
                break
        self[word] = count
        return count


def count_pieces(docs: DataFrame, first: list[str], later: list[str], mark: str = "", as_bytes: bool = False) -> DataFrame:
    """docs, in its own columns, with n_words, n_pieces and n_unknown last; earlier ones are replaced.

    Words end at white space, and mark is read in front of each. A word that the pieces cannot
    cover counts as one unknown piece; with as_bytes there is none, as characters without a piece
    count as their UTF-8 bytes. A null text has no words.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((first, later, mark, as_bytes))
    columns = ["n_words", "n_pieces", "n_unknown"]
    docs = docs.drop(*columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*vocabulary.value)
        for batch in slices(batches, "text"):
            if len(counter) > KEPT_WORDS:
                counter.clear()
            found = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(batch.column("text").to_pylist()):
                counts = list(map(counter.__getitem__, text.split())) if text else []
                unknown = counts.count(0)
                found[:, row] = len(counts), sum(counts) + unknown, unknown
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *columns])

    return docs.mapInArrow(scan, with_columns(docs, ", ".join(f"{c} long" for c in columns)))
