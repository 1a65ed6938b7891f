"""Quality rules on lines: a linear-chain conditional random field tells content from boilerplate.

Each line with a word has a few measures: shares of symbols, capitals, digits, table bars and
repeated words, its length, and whether it repeats an earlier line. The field weighs them and
how labels follow each other. The best sequence of labels for a document is found by the
Viterbi algorithm, and the share of its words that are in content lines decides whether the
document is kept.

The weights are fitted on a bounded sample of documents with known quality. The lines of good
documents are content. A bad document may hold content too, so first each line is weighed by itself, and
only those lines of bad documents that look unlike good ones count as boilerplate. The field is
then fitted on labels that change inside documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.words import SPACES, repeats, slices, span_hashes, split_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Documents of each quality that the field is fitted on, the same ones in every run.
SAMPLE_DOCS = 1500
#: Cost of taking content for boilerplate, against the reverse: good documents are to stay.
CONTENT_WORTH = 5.0
#: Least share of words in content lines.
MIN_CONTENT = 0.5

_SYMBOLS, _CAPITALS, _DIGITS, _BARS, _MARKS = (np.isin(np.arange(256), list(c)).astype(np.int32) for c in (b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"|", b"!?"))
_FIRST_BYTES = ((np.arange(256) & 0xC0) != 0x80).astype(np.int32)
_IN_WORDS = (~SPACES).astype(np.int32) * _FIRST_BYTES
N_MEASURES = 10


@dataclass
class Lines:
    """Lines with a word of a batch of texts, and counts for each text."""

    row: np.ndarray
    words: np.ndarray
    measures: np.ndarray  #: a row for each line
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    words = split_words(texts, SPACES)
    data, n = words.data, len(texts)
    upto = lambda table: np.concatenate([[0], np.cumsum(table[data])])
    at, windows = words.windows(REPEAT_WINDOW)
    again, _ = repeats(words.row[at], windows)
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    start = np.union1d(words.offset[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.concatenate([start[1:], [len(data)]])[: len(start)]
    end = end - (data[end - 1] == 10)
    line = np.searchsorted(start, words.start, "right") - 1
    count = np.bincount(line, minlength=len(start)).astype(np.int64)
    used = np.flatnonzero(count)
    start, end, count = start[used], end[used], count[used]
    row = np.searchsorted(words.offset, start, "right") - 1
    _, dup = repeats(row, span_hashes(data, start, end))
    chars, symbols = upto(_IN_WORDS), upto(_SYMBOLS)
    size = np.maximum(chars[end] - chars[start], 1)
    share = lambda sums: (sums[end] - sums[start]) / size
    first = np.searchsorted(line, used)
    echo = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])])[: len(line)]
    echoes = np.concatenate([[0], np.cumsum(echo)])
    held = np.concatenate([[0], np.cumsum(repeated)])
    measures = np.stack(
        [
            np.ones(len(used)), np.minimum(share(symbols) * 4, 1), share(upto(_CAPITALS)), share(upto(_DIGITS)), np.minimum(share(upto(_BARS)) * 8, 1),
            np.minimum(share(upto(_MARKS)) * 4, 1), (held[first + count] - held[first]) / count, (echoes[first + count] - echoes[first]) / count, dup,
            np.minimum(np.log1p(count) / 5, 1),
        ],
        axis=1,
    )
    total = lambda sums: sums[words.offset[1:]] - sums[words.offset[:-1]]
    return Lines(row, count, measures, words.counts, total(chars), total(symbols), np.bincount(row[dup], minlength=n), np.bincount(words.row[repeated], minlength=n))


@dataclass
class LineField:
    """Weights of the field. Label 1 is boilerplate; its score over label 0 is linear in the measures."""

    weights: np.ndarray
    follow: np.ndarray  #: score of label j after label i

    def content_share(self, lines: Lines) -> np.ndarray:
        """Share of each text's words that are in content lines on its best path; 1 if it has no line."""
        scores = (lines.measures @ self.weights).tolist()
        (a00, a01), (a10, a11) = self.follow.tolist()
        ends = np.searchsorted(lines.row, np.arange(len(lines.n_words) + 1)).tolist()
        boilerplate = np.zeros(len(scores), bool)
        for at, end in zip(ends, ends[1:]):
            if at == end:
                continue
            content, other, back = 0.0, scores[at], []
            for score in scores[at + 1 : end]:
                stay, turn = content + a00, other + a10
                leave, go = content + a01, other + a11
                back.append((turn > stay, go >= leave))
                content, other = max(stay, turn), max(leave, go) + score
            label = other > content
            boilerplate[end - 1] = label
            for k in range(end - at - 2, -1, -1):
                label = back[k][label]
                boilerplate[at + k] = label
        bad = np.bincount(lines.row[boilerplate], lines.words[boilerplate], len(lines.n_words))
        return 1 - bad / np.maximum(lines.n_words, 1)


def fit(documents: list[tuple[np.ndarray, bool]]) -> LineField:
    """The field fitted on documents: the measures of their lines, and whether they are bad."""
    documents = [d for d in documents if len(d[0])]
    if len({bad for _, bad in documents}) < 2:  # nothing to tell apart: all is content
        return LineField(np.full(N_MEASURES, 0.0) - np.eye(N_MEASURES)[0], np.zeros((2, 2)))
    alone = _fit([(line[None], np.array([int(bad)])) for m, bad in documents for line in m])
    labels = []
    for m, bad in documents:
        score = m @ alone.weights
        labels.append((bad & (score >= min(0.0, score.max()))).astype(int))  # something is wrong with a bad one
    return _fit([(m, label) for (m, _), label in zip(documents, labels)])


def _fit(documents: list[tuple[np.ndarray, np.ndarray]], steps: int = 200, penalty: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the likelihood. documents: measures of the lines, and a label for each."""
    documents = sorted(documents, key=lambda d: -len(d[0]))
    x = np.concatenate([m for m, _ in documents])
    length = np.array([len(m) for m, _ in documents])
    start = np.concatenate([[0], np.cumsum(length)[:-1]])
    label = np.concatenate([labels for _, labels in documents])
    worth = np.array([CONTENT_WORTH, 1.0]) / np.maximum(np.bincount(label, minlength=2), 1)
    weight = worth[label] / worth.mean()
    later = np.ones(len(x), bool)
    later[start] = False
    after = np.flatnonzero(later)
    seen = np.bincount(label[after - 1] * 2 + label[after], weight[after], 4).reshape(2, 2)
    rows = [start[: np.searchsorted(-length, -t, "left")] + t for t in range(length[0])]
    model = np.zeros(N_MEASURES + 4)
    speed, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps + 1):
        emit = np.ones((len(x), 2))
        emit[:, 1] = np.exp(np.clip(x @ model[:N_MEASURES], -30, 30))
        follow = np.exp(model[N_MEASURES:]).reshape(2, 2)
        ahead, behind = emit.copy(), np.ones((len(x), 2))
        ahead[rows[0]] /= ahead[rows[0]].sum(1, keepdims=True)
        for now in rows[1:]:
            a = (ahead[now - 1] @ follow) * emit[now]
            ahead[now] = a / a.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for now in reversed(rows[1:]):
            b = emit[now] * behind[now]
            both = ahead[now - 1][:, :, None] * follow * b[:, None, :]
            pairs += (weight[now, None, None] * both / both.sum((1, 2), keepdims=True)).sum(0)
            b = b @ follow.T
            behind[now - 1] = b / b.sum(1, keepdims=True)
        p = ahead * behind
        p = p[:, 1] / p.sum(1)
        slope = np.concatenate([x.T @ (weight * (label - p)), (seen - pairs).ravel()]) / weight.sum() - penalty * model
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        model += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return LineField(model[:N_MEASURES], model[N_MEASURES:].reshape(2, 2))


def fit_on(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField:
    """The field fitted on at most ``sample_docs`` documents of quality 1 and as many of quality 0.

    Only the measures of their lines reach the driver.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    some = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs) for q in (0, 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = read_lines(batch.column("text"))
            ends = np.searchsorted(lines.row, np.arange(batch.num_rows + 1))
            found = [lines.measures[a:b].astype(np.float32).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int64()), pa.array(found, pa.binary())], ["quality", "measures"])

    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id").select("text", "quality")
    rows = sample.mapInArrow(scan, "quality long, measures binary").collect()
    rows = sorted((bytes(r.measures), r.quality) for r in rows)  # the same order in every run
    return fit([(np.frombuffer(m, np.float32).reshape(-1, N_MEASURES).astype(float), q == 0) for m, q in rows])


def _judge(lines: Lines, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the plain rules fail, the share of content, and whether the text is kept."""
    failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEAT_PERCENT * lines.n_words)
    share = field.content_share(lines)
    return failed, share, ~failed & (share >= MIN_CONTENT)


def line_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """One row for each document: doc_id, its counts, base_failed, content_share and kept.

    The plain rules fail a text with fewer than MIN_WORDS words, or with more than
    MAX_REPEAT_PERCENT percent of its words in runs of REPEAT_WINDOW words that it holds twice.
    Null and empty texts have no words and so fail. Other columns than doc_id and text are ignored.
    """
    field = docs.sparkSession.sparkContext.broadcast(field)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = read_lines(batch.column("text"))
            failed, share, kept = _judge(lines, field.value)
            columns = [pa.array(getattr(lines, c).astype(np.int64)) for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(failed), pa.array(share), pa.array(kept)], ["doc_id", *counts, "base_failed", "content_share", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, content_share double, kept boolean")


def keep_content(docs: DataFrame, field: LineField) -> DataFrame:
    """docs, in its own columns, without the documents that ``line_quality`` does not keep."""
    field = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_judge(read_lines(batch.column("text")), field.value)[2]))

    return docs.mapInArrow(scan, docs.schema)
