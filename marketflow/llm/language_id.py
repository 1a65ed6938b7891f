"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is lower-cased, and its runs of one to three characters are hashed to buckets. A bucket's
value is its share of all runs times its inverse document frequency. The weights are learned by
follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at zero. A
temperature is then fitted on rows kept back, so that scores are honest probabilities.

Document frequencies come from all labelled documents, weights from a sample of bounded size.
As values are linear in counts, predicting needs no table of a text's n-grams: it adds up one
number for each run and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.shared import with_columns
from marketflow.llm.words import slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Documents of each language that the weights are learned from, as expected number.
SAMPLE_DOCS = 600
#: Share of the sample that fits the temperature instead.
KEPT_BACK = 5
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_STEP = np.uint32(0x9E3779B1)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """First character and end of each text, and the bucket of the run at each character, by length."""
    lower = [(t or "").lower() for t in texts]
    size = np.array([len(t) for t in lower], np.int64)
    chars = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32)
    buckets, mixed = [], np.zeros(len(chars), np.uint32)
    for n in ORDERS:
        end = max(len(chars) - n + 1, 0)
        mixed = (mixed[:end] + chars[n - 1 :][:end] + np.uint32(n)) * _STEP
        mixed = mixed ^ (mixed >> np.uint32(15))
        buckets.append((mixed >> np.uint32(16)).astype(np.int32))
    ends = np.cumsum(size)
    return ends - size, buckets, ends


def _runs(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of runs of all lengths in each text."""
    return sum(np.maximum(end - start - n + 1, 0) for n in ORDERS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  #: for each bucket and language, times the bucket's inverse document frequency
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each language for each text."""
        start, buckets, end = _grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for n, bucket in zip(ORDERS, buckets):
            some = np.flatnonzero(end - start >= n)
            if not len(some):
                continue
            edges = np.stack([start[some], end[some] - n + 1], 1).ravel()
            for k in range(len(self.languages)):
                worth = np.append(self.weights[bucket, k], np.float32(0))  # the last text ends at the last run
                total[some, k] += np.add.reduceat(worth, edges, dtype=np.float64)[::2]
        return self.softmax(total / np.maximum(_runs(start, end), 1)[:, None] + self.bias)

    def softmax(self, margin: np.ndarray) -> np.ndarray:
        odds = np.exp((margin - margin.max(1, keepdims=True)) / self.temperature)
        return odds / odds.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its probability; UNKNOWN and 0 for a text without letters."""
        letters = np.array([bool(t and _LETTER.search(t)) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = self.scores(texts)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(scores.argmax(1), letters)]
        return names, np.where(letters, scores.max(1), 0.0)


def learn_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, passes: int = 3, rate: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader. rows: buckets, their values, the language."""
    lead = np.zeros((BUCKETS + 1, languages))  # the last row is the bias
    squares = np.zeros_like(lead)

    def weights(at):
        z = lead[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for buckets, values, language in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            margin = x @ w
            odds = np.exp(margin - margin.max())
            miss = odds / odds.sum()
            miss[language] -= 1
            slope = x[:, None] * miss
            grown = squares[at] + slope**2
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    learned = weights(np.arange(BUCKETS + 1))
    return learned[:-1], learned[-1]


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model from rows (doc_id, text, lang); rows with a null text or language are left out.

    Without any such row every prediction is UNKNOWN. Driver and tasks hold one number for
    each bucket and the n-gram counts of about ``sample_docs`` texts of each language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs = np.zeros(BUCKETS, np.int64), 0
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            for at in range(0, len(texts), 256):
                start, buckets, end = _grams(texts[at : at + 256])
                seen = np.zeros((len(start), BUCKETS), bool)
                row = np.repeat(np.arange(len(start)), end - start)
                for n, bucket in zip(ORDERS, buckets):
                    inside = row[: len(bucket)] == row[n - 1 :]
                    seen[row[: len(bucket)][inside], bucket[inside]] = True
                found += seen.sum(0)
                docs += len(start)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], docs))], ["bucket", "docs"])

    counted = labelled.select("text").mapInArrow(frequencies, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    by_language = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(by_language)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counted = counted.set_index("bucket")["docs"]
    idf = np.full(BUCKETS, np.log(1 + counted[-1]) + 1)
    counted = counted.drop(-1)
    idf[counted.index] = np.log((1 + sum(by_language.values())) / (1 + counted.values)) + 1

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            start, buckets, end = _grams(batch.column("text").to_pylist())
            found = []
            for a, b in zip(start, end):
                seen, count = np.unique(np.concatenate([k[a : max(a, b - n + 1)] for n, k in zip(ORDERS, buckets)]), return_counts=True)
                found.append(np.stack([seen, count]).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(found, pa.binary())], ["lang", "place", "counts"])

    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)).alias("place")
    upto = F.create_map(*(F.lit(x) for lang, n in by_language.items() for x in (lang, min(1 << 30, (sample_docs << 30) // n))))
    sample = labelled.select("text", "lang", place).where(F.col("place") < upto[F.col("lang")])
    rows = sorted(((r.place, r.lang, bytes(r.counts)) for r in sample.mapInArrow(measured, "lang string, place long, counts binary").collect()))
    data = []
    for _, lang, counts in rows:
        seen, count = np.frombuffer(counts, np.int32).reshape(2, -1)
        if len(seen):
            data.append((seen, count / count.sum() * idf[seen], languages.index(lang)))
    data = [data[i] for i in np.random.default_rng(0).permutation(len(data))]
    learned, checked = [d for i, d in enumerate(data) if i % KEPT_BACK], data[::KEPT_BACK]
    weights, bias = learn_weights(learned, len(languages))
    model = LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias)
    if checked:
        margins = np.array([x @ weights[b] + bias for b, x, _ in checked])
        right = np.arange(len(checked)), np.array([k for _, _, k in checked])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(np.maximum(model.softmax(margins)[right], 1e-12)).mean()

        model.temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs, in its own columns, with lang_pred and score last; earlier columns of these names are replaced.

    A null text or one without letters has UNKNOWN and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(scan, with_columns(docs, "lang_pred string, score double"))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """docs, in its own columns, without those of UNKNOWN language or a lower score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= min_score)))

    return docs.mapInArrow(scan, docs.schema)
