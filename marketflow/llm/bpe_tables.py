"""Prefix tables of many byte strings at once, for byte-level BPE.

The table of a string has the last token of each of its prefixes (see ``byte_bpe``). Here the
tables of all strings grow side by side, one byte at a time, with array operations: spans are looked
up by hash, and whether two tokens may stand side by side is found by undoing their merges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketflow.llm.word_ids import spread
from marketflow.llm.words import SpanHashes, text_bytes

_NONE = -1


class _Lookup:
    """A table from 64-bit keys to numbers."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.int64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or _NONE."""
        found = np.full(len(keys), _NONE, np.int64)
        likely = np.flatnonzero(self.maybe[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        same = self.keys[at] == keys[likely]
        found[likely[same]] = self.values[at[same]]
        return found


class PrefixTables:
    """A vocabulary of byte strings, whose ids are their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens, ids = list(ranks), np.array(list(ranks.values()), np.int64)
        self.n = int(ids.max()) + 1
        self.bytes, ends = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([len(t) for t in tokens])
        size = np.diff(ends, prepend=0)
        start = ends - size
        self.size, self.start = np.zeros(self.n, np.int64), np.zeros(self.n, np.int64)
        self.size[ids], self.start[ids] = size, start
        self.longest = int(size.max())
        hashes = SpanHashes(self.bytes)
        self.of_bytes = _Lookup(hashes(start, ends), ids)

        # All ways to put a token together from two.
        cuts = size - 1
        whole = np.repeat(np.arange(len(tokens)), cuts)
        middle = start[whole] + 1 + np.arange(len(whole)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        left = self.of_bytes.get(hashes(start[whole], middle))
        right = self.of_bytes.get(hashes(middle, ends[whole]))
        real = (left >= 0) & (right >= 0)
        left, right, whole = left[real], right[real], ids[whole[real]]
        self.merged = _Lookup((left * self.n + right).astype(np.uint64), whole)

        # The last merge of each token, from short tokens to long ones.
        self.left, self.right = np.full(self.n, _NONE), np.full(self.n, _NONE)
        self.reached = self.size == 1  #: tokens that BPE makes of their own bytes
        for length in range(2, self.longest + 1):
            now = np.flatnonzero(self.size[whole] == length)
            now = now[self.reached[left[now]] & self.reached[right[now]]]
            now = now[self.follows(left[now], right[now], whole[now])]
            self.left[whole[now]], self.right[whole[now]] = left[now], right[now]
            self.reached[whole[now]] = True

    def follows(self, left: np.ndarray, right: np.ndarray, below: np.ndarray | None = None) -> np.ndarray:
        """Whether BPE keeps each left token beside the right one, with merges of ranks below a limit.

        Merges are undone from the latest to the first. Were the tokens at the border mergeable
        at a lower rank than what was made after them, BPE would have merged them instead.
        """
        left, right = left.copy(), right.copy()
        limit = np.full(len(left), self.n, np.int64) if below is None else below.copy()
        fine, at = np.ones(len(left), bool), np.arange(len(left))
        while len(at):
            a, b = left[at], right[at]
            rank = self.merged.get((a * self.n + b).astype(np.uint64))
            crossed = (rank >= 0) & (rank < limit[at])
            fine[at[crossed]] = False
            made_a, made_b = np.where(self.left[a] >= 0, a, _NONE), np.where(self.left[b] >= 0, b, _NONE)
            undo_a = made_a > made_b
            on = ~crossed & ((made_a >= 0) | (made_b >= 0))
            left[at[on & undo_a]] = self.right[a[on & undo_a]]
            right[at[on & ~undo_a]] = self.left[b[on & ~undo_a]]
            # Of merges with one rank, the left one comes first.
            limit[at] = np.where(undo_a, a, b + 1)
            at = at[on]
        return fine

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and how many each has.

        A piece is a match of the split pattern; one that is a token itself is that token.
        """
        data, offsets = text_bytes(pieces)
        start, length, hashes = offsets[:-1], np.diff(offsets), SpanHashes(data)
        whole = self.of_bytes.get(hashes(start, offsets[1:]))
        whole[length == 0] = _NONE
        last = np.full(len(data), _NONE, np.int64)
        rest = np.flatnonzero((whole < 0) & (length > 0))
        rest = rest[np.argsort(-length[rest], kind="stable")]
        many = -length[rest]
        for end in range(1, int(-many[0]) + 1 if len(rest) else 1):
            open_ = start[rest[: np.searchsorted(many, -end, "right")]]  # pieces that are so long
            for size in range(min(end, self.longest), 0, -1):
                at = open_ + end - size
                token = self.of_bytes.get(hashes(at, at + size))
                fits = np.flatnonzero((token >= 0) & self.reached[token])
                if size < end:
                    fits = fits[self.follows(last[at[fits] - 1], token[fits])]
                last[open_[fits] + end - 1] = token[fits]
                open_ = np.delete(open_, fits)
                if not len(open_):
                    break
            if len(open_):
                raise ValueError(f"the vocabulary lacks the byte {data[open_[0] + end - 1]}")
        # Tokens are read back from the end of each piece.
        found, piece, end = [], rest, length[rest]
        while len(piece):
            token = last[start[piece] + end - 1]
            found.append((piece, token))
            end = end - self.size[token]
            piece, end = piece[end > 0], end[end > 0]
        one = np.flatnonzero(whole >= 0)
        pieces_of = np.concatenate([one, *(p for p, _ in reversed(found))])
        ids = np.concatenate([whole[one], *(t for _, t in reversed(found))])
        return ids[np.argsort(pieces_of, kind="stable")].astype(np.uint32), np.bincount(pieces_of, minlength=len(pieces))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and the number of bytes of each."""
        size = self.size[ids]
        first = np.repeat(self.start[ids] - np.cumsum(size) + size, size)
        return self.bytes[np.arange(len(first)) + first], size
