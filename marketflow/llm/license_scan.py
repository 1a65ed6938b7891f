"""Licence statements in documents, found by ordered signature rules.

A text is hashed into words once. Only rules whose own words are all in it are tried (most
texts have none), each on the text as plain words. Where matches lie inside one another, the
rule of lower level stays, and among equals the longer match; fixed phrases always stay.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.license_rules import Rule, signature_rules
from marketflow.llm.words import NOT_ALPHANUMERIC, slices, split_words

#: Letters in lower case, and a space for everything that is in no word.
_PLAIN = bytes(32 if NOT_ALPHANUMERIC[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
_STATEMENTS = "array<struct<label: string, kind: string, first: long, words: long, weight: double, fixed: boolean>>"

Match = tuple[int, int, Rule]  #: first word, word after the last one, rule


class Signatures:
    """Rules with the words that decide which of them are tried."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        words = sorted(set().union(*(r.words for r in rules)) | {"licence"})
        hashes = split_words(pa.array(words), NOT_ALPHANUMERIC).hash
        order = np.argsort(hashes)
        self.hashes, self.words = hashes[order], ["license" if words[k] == "licence" else words[k] for k in order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[hashes >> np.uint64(48)] = True
        self.tried = lru_cache(10_000)(lambda present: [r for r in rules if r.words <= present])

    def likely(self, hashes: np.ndarray, row: np.ndarray) -> dict[int, list[Rule]]:
        """Rules to try on each text, from the hashes of all words and the texts they are in."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        word = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        real = self.hashes[word] == hashes[at]
        pairs = np.unique(row[at[real]] * len(self.words) + word[real])
        found = {}
        for text, group in groupby(pairs.tolist(), lambda p: p // len(self.words)):
            if rules := self.tried(frozenset(self.words[p % len(self.words)] for p in group)):
                found[text] = rules
        return found


def find(text: bytes, rules: list[Rule]) -> list[Match]:
    """What the rules find in a text, in its order and without what better matches contain."""
    plain = b" " + b" ".join(text.translate(_PLAIN).split()) + b" "
    found = [(m.start(), m.end(), rule) for rule in rules for m in rule.pattern.finditer(plain)]
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    first = np.searchsorted(spaces, [start for start, _, _ in found]) - 1
    end = np.searchsorted(spaces, [end for _, end, _ in found])
    return resolve([(a, b, rule) for a, b, (_, _, rule) in zip(first.tolist(), end.tolist(), found)])


def resolve(found: list[Match]) -> list[Match]:
    """The matches that stay, in order of place."""
    kept: list[Match] = []
    starts: list[int] = []  # of better matches, with the farthest end up to each
    ends: list[int] = []
    found.sort(key=lambda m: (m[2].level, m[0], -m[1], m[2].label))
    for _, level in groupby(found, lambda m: m[2].level):
        new, far = [], -1
        for match in level:
            before = bisect_right(starts, match[0]) - 1
            inside = before >= 0 and ends[before] >= match[1] or far >= match[1]
            if match[2].fixed or not inside:
                new.append(match)
                far = max(far, match[1])
        kept += new
        starts, ends, far = [], [], -1
        for match in sorted(kept, key=lambda m: m[:2]):
            far = max(far, match[1])
            starts.append(match[0])
            ends.append(far)
    return sorted(kept, key=lambda m: (*m[:2], m[2].level, m[2].label))


@lru_cache(1)
def _signatures() -> Signatures:
    return Signatures(signature_rules())


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_words and its licence statements in order of place.

    A statement has a label, the kind of rule that found it, its first word (counted from 0), its number of
    words, a weight from 0 to 1 for how sure it is, and whether it is a fixed phrase. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z in lower case. A null or empty text has no
    words and no statements. Repeated documents are judged one by one. Other columns than doc_id
    and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = _signatures()
        kind = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("weight", pa.float64()), ("fixed", pa.bool_())]))
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            found: list[list] = [[]] * batch.num_rows
            for k, rules in signatures.likely(words.hash, words.row).items():
                text = words.data[words.offset[k] : words.offset[k + 1]].tobytes()
                found[k] = [(rule.label, rule.kind, first, end - first, rule.weight, rule.fixed) for first, end, rule in find(text, rules)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(found, kind)], ["doc_id", "n_words", "statements"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, statements {_STATEMENTS}")
