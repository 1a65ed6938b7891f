"""Token ids of many texts by way of their distinct words.

A batch of texts is cut into words without building strings for them, and Arrow finds the distinct
ones. These are cut into matches of the split pattern, and the distinct matches are encoded, all at
once. Array operations then put the ids in place. Nothing is kept from one batch to the next, so
memory depends on the size of a batch alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from marketflow.llm.words import text_bytes

#: Split pattern of the rank files; \s stands for Unicode white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that share their distinct words.
BATCH_BYTES = 8 << 20

#: Characters with the Unicode property White_Space, for patterns.
SPACE = "\t-\r \x85\xa0  -     　"

_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


def _other_spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space beyond ASCII."""
    found = np.zeros(len(data), bool)
    lead = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    at = np.append(data, np.zeros(2, np.uint8))
    a, b, c = at[lead], at[lead + 1], at[lead + 2]
    two = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
    general = (a == 0xE2) & ((b == 0x80) & ((c >= 0x80) & (c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)) | (b == 0x81) & (c == 0x9F))
    three = general | (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE3) & (b == 0x80) & (c == 0x80)
    for k, which in ((0, two | three), (1, two | three), (2, three)):
        found[lead[which] + k] = True
    return found


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces that make up all texts, and the index of each text's first one (and their number at the end).

    The common split pattern for byte-level BPE has borders wherever pieces meet, so each can be encoded
    on its own. Most are a word with the space before it.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    space, other = _SPACE[data], _other_spaces(data)
    word = ~(space | other)
    before_word = np.append(word[1:], False) if n else word
    before_word[offsets[offsets > 0] - 1] = False  # a text ends there
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    begins[1:n] |= word[:-1] & space[1:]
    # The last white space before a word: a space goes with the word, anything else stands alone.
    last = np.flatnonzero(space & before_word)
    begins[last] = True
    begins[last[data[last] != 32] + 1] = True
    start = np.flatnonzero(begins[:n])
    ends = np.append(start, n).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(start, offsets)


def spread(values: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists chosen, one after the other, and their lengths. values holds lists of these counts."""
    first = np.cumsum(counts) - counts
    sizes = counts[chosen]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(first[chosen] - ends + sizes, sizes)], sizes


_OTHER, _LETTER, _NUMBER, _ODD = range(4)


class _Splitter:
    """Cuts words into the matches of a split pattern."""

    def __init__(self, pattern: str):
        self.plain = pattern == PATTERN
        self.pattern = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
        # Kinds of characters up to U+FFFF. Words with odd ones are left to the pattern itself.
        self.kind = np.zeros(1 << 16, np.int8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 1 << 16)]))
        for kind, which in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_ODD, f"[{SPACE}']")):
            self.kind[[ord(c) for c in regex.findall(which, every)]] = kind

    def split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All matches in the words, and how many each word has."""
        data, offsets = text_bytes(words)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        at = np.append(data, np.zeros(2, np.uint8)).astype(np.int32)
        a, b, c = at[starts], at[starts + 1] & 63, at[starts + 2] & 63
        code = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c))
        kind = np.where(a < 0xF0, self.kind[code], _ODD)
        first = np.searchsorted(starts, offsets)  # first character of each word
        head = first[:-1][np.diff(first) > 1]
        head = head[a[head] == 32]
        kind[head] = kind[head + 1]  # a space before a word is part of its first match
        odd = np.concatenate([[0], np.cumsum(kind == _ODD)])
        by_pattern = (np.diff(odd[first]) > 0) | (not self.plain)
        cut = np.ones(len(starts), bool)
        cut[1:] = kind[1:] != kind[:-1]
        cut[first[:-1][np.diff(first) > 0]] = True
        cut[np.repeat(by_pattern, np.diff(first))] = False
        begins = starts[cut]
        odd_words = np.flatnonzero(by_pattern)
        found = [self.pattern.findall(w) for w in words.take(pa.array(odd_words)).to_pylist()]
        sizes = [len(match.encode()) for matches in found for match in matches]
        owner = np.repeat(odd_words, [len(matches) for matches in found])
        # Matches make up a word, so each begins where the one before it ends.
        ends = np.cumsum(sizes, dtype=np.int64)
        word_ends = np.cumsum(np.diff(offsets)[odd_words])
        more = ends - sizes + (offsets[odd_words] - word_ends + np.diff(offsets)[odd_words])[np.searchsorted(odd_words, owner)] if sizes else ends
        begins = np.sort(np.concatenate([begins, more]))
        matches = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
        return matches, np.diff(np.searchsorted(begins, offsets))


_splitter = lru_cache(2)(_Splitter)


def encode_texts(texts: pa.Array, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], pattern: str = PATTERN) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and how many each has.

    encode does the same for distinct matches of the pattern. A null text has no ids.
    """
    words, first = cut_words(texts)
    words = words.dictionary_encode()
    matches, n = _splitter(pattern).split(words.dictionary)
    matches = matches.dictionary_encode()
    ids, sizes = spread(*encode(matches.dictionary), matches.indices.to_numpy())
    ids, sizes = spread(ids, _sums(sizes, n), words.indices.to_numpy())
    return ids, _sums(sizes, np.diff(first))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of so many values each, one after the other."""
    upto = np.concatenate([[0], np.cumsum(values)])
    return np.diff(upto[np.concatenate([[0], np.cumsum(counts)])])
