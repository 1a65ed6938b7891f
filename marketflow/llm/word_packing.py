"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word are its selector: how many values the other 60 bits hold, and how
wide each is. Lists of values are packed in blocks of at most ``BLOCK`` values that begin at a
word of their own, so all blocks are packed and unpacked side by side with array operations. A
value of more than 60 bits is an escape: selector 15, and the value itself as the next word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128

#: Values in a word and bits of each, by selector; 15 is the escape and 14 is not used.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 64])
ESCAPE = 15


def blocks_of(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each list, and the values in each block."""
    blocks = -(-sizes // BLOCK)
    last = np.cumsum(blocks)[blocks > 0] - 1
    held = np.full(int(blocks.sum()), BLOCK)
    held[last] = sizes[blocks > 0] - (blocks[blocks > 0] - 1) * BLOCK
    return blocks, held


def pack(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all lists' blocks one after the other, and how many words each block has.

    values holds lists of these sizes one after the other.
    """
    _, held = blocks_of(sizes)
    stride = BLOCK + 1  # a wide value behind each block keeps words from running into the next
    flat = np.full(len(held) * stride + COUNTS[0], 1 << 59, np.uint64)
    begin = np.arange(len(held)) * stride
    flat[np.arange(len(values)) + np.repeat(begin - np.cumsum(held) + held, held)] = values
    n = len(held) * stride
    # Selector of a word that would begin at each value: the one that takes the most values.
    selector = np.full(n, 13, np.int8)
    selector[flat[:n] >> np.uint64(60) != 0] = ESCAPE
    wide = np.zeros(len(flat) + 1, np.int32)
    for s in range(12, -1, -1):
        np.cumsum(flat >= np.uint64(1 << int(WIDTHS[s])), out=wide[1:])
        fits = wide[COUNTS[s] : COUNTS[s] + n] == wide[:n]
        if not fits.any():
            break
        selector[fits] = s
    step = COUNTS[selector]
    at, end, live, starts = begin.copy(), begin + held, np.arange(len(held)), []
    while len(live):
        starts.append(at[live])
        at[live] += step[at[live]]
        live = live[at[live] < end[live]]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    kind = selector[starts]
    escaped = kind == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    for s in np.unique(kind):
        some = np.flatnonzero(kind == s)
        word = np.full(len(some), int(s) << 60, np.uint64)
        for k in range(COUNTS[s] if s != ESCAPE else 0):
            word |= flat[starts[some] + k] << np.uint64(k * WIDTHS[s])
        words[place[some]] = word
    words[place[escaped] + 1] = flat[starts[escaped]]
    return words, np.bincount(starts // stride, 1 + escaped, len(held)).astype(np.uint16)


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The n values of whole blocks that ``pack`` has made."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words) + 1, bool)
    for i in np.flatnonzero(selector == ESCAPE):  # the raw word after an escape may look like one
        raw[i + 1] = not raw[i]
    raw = raw[:-1]
    count = np.where(raw, 0, COUNTS[selector])
    at = np.cumsum(count) - count
    values = np.zeros(n, np.uint64)
    for s in np.unique(selector[~raw]):
        some = np.flatnonzero((selector == s) & ~raw)
        if s == ESCAPE:
            values[at[some]] = words[some + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            values[at[some] + k] = (words[some] >> np.uint64(k * WIDTHS[s])) & mask
    return values
