"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic unless each of its sentences is harmless: its score is the noisy-or of its
sentence scores. The sentence model, a logistic one over words and their beginnings, is fitted so
that this document score meets the labels, and so it also tells which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.sources.tables import read_raw

# The classifier is fitted on at most this many labelled documents, chosen by a hash of their id.
FIT_DOCUMENTS = 4000
THRESHOLD = 0.7
# Features enter the model when a likelihood-ratio test of their link to the labels reaches this value.
EVIDENCE = 15.0
STEPS = 800
# Sentences end at these characters; any other ASCII character that is no letter or digit separates words.
ENDINGS = b".!?\n"
PLAIN = bytes(10 if c in ENDINGS else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]|$)")


def sentences(text: str | None) -> list[list[bytes]]:
    """The lower-cased words of each sentence, as UTF-8; pieces without words stay as empty lists."""
    return [s.split() for s in (text or "").lower().encode("utf-8", "replace").translate(PLAIN).split(b"\n")]


def features(word: bytes) -> tuple[bytes, ...]:
    """The word itself and its first four and five bytes, which catch inflected forms."""
    return (word, *(word[:n] + b"*" for n in (4, 5) if len(word) >= n))


class SentenceModel:
    """Feature weights and a bias; small enough to travel with every task."""

    def __init__(self, weights: dict[bytes, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        # Every feature of a word shares the word's first four bytes, so most words need no more than this look.
        self.heads = {f.rstrip(b"*")[:4] for f in weights}

    def word(self, word: bytes) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))

    def sentence_scores(self, text: str | None) -> np.ndarray:
        """The chance that each sentence offends; 0 where a piece has no words."""
        heads = self.heads
        logits = [self.bias + sum(map(self.word, {w for w in s if w[:4] in heads})) if s else -np.inf for s in sentences(text)]
        return 1 / (1 + np.exp(-np.clip(logits, -np.inf, 30)))

    def score(self, text: str | None) -> float:
        """The noisy-or over the sentences; 0 for a text without any."""
        return float(-np.expm1(np.log1p(-np.minimum(self.sentence_scores(text), 1 - 1e-12)).sum()))


def telling_features(texts: list[str], truth: np.ndarray) -> list[bytes]:
    """Features that occur in toxic documents more often than chance explains."""
    hits, every = Counter(), Counter()
    for text, toxic in zip(texts, truth):
        found = {f for w in {w for s in sentences(text) for w in s} for f in features(w)}
        every.update(found)
        if toxic:
            hits.update(found)
    names = sorted(hits)
    a, n = np.array([hits[f] for f in names], float), np.array([every[f] for f in names], float)
    toxic, total = truth.sum(), len(truth)
    table = (a, n - a, toxic - a, total - toxic - n + a)
    expected = (n * toxic / total, n * (total - toxic) / total, (total - n) * toxic / total, (total - n) * (total - toxic) / total)
    ratio = sum(2 * x * np.log(np.maximum(x, 1e-12) / np.maximum(e, 1e-12)) for x, e in zip(table, expected))
    return [f for f, r, more in zip(names, ratio, a > expected[0]) if r >= EVIDENCE and more]


def fit(texts: list[str | None], labels: list[int], steps: int = STEPS, penalty: float = 1e-6) -> SentenceModel:
    """Fits the sentence model by gradient ascent (Adam) on the likelihood of the document labels."""
    kept = [(t, y) for t, y in zip(texts, labels) if any(sentences(t))]
    truth = np.array([y for _, y in kept], float)
    if not len(truth) or truth.min() == truth.max():
        return SentenceModel({}, 30.0 if truth.any() else -30.0)
    names = {f: i for i, f in enumerate(telling_features([t for t, _ in kept], truth))}
    bags = [[{f for w in set(s) for f in features(w) if f in names} for s in sentences(t) if s] for t, _ in kept]
    rows = [sorted(names[f] for f in s) for bag in bags for s in bag]
    bag_of = np.repeat(np.arange(len(truth)), [len(b) for b in bags])
    lengths = np.array([len(r) for r in rows])
    row_of, columns = np.repeat(np.arange(len(rows)), lengths), np.array([i for r in rows for i in r], np.int64)
    weights = np.append(np.zeros(len(names)), -5.0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    balance = np.where(truth == 1, (truth == 0).sum() / (truth == 1).sum(), 1.0)
    for step in range(1, steps + 1):
        logits = np.clip(np.bincount(row_of, weights[columns], len(rows)) + weights[-1], -30, 30)
        chance = 1 / (1 + np.exp(-logits))
        harmless = np.exp(np.bincount(bag_of, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(truth)))
        # d log-likelihood / d logit of a sentence: p * (1 - P) / P for toxic documents, -p for the others.
        pull = balance * np.where(truth == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0)
        slope = chance * pull[bag_of] / balance.sum()
        gradient = np.append(np.bincount(columns, slope[row_of], len(names)), slope.sum()) - penalty * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return SentenceModel({f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3}, float(weights[-1]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> SentenceModel:
    """Fits on up to ``limit`` labelled documents; rows without an id, label or text are left out."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = chosen.join(docs.select("doc_id", "text").where("text is not null"), "doc_id").orderBy("doc_id", "text").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].astype(int).tolist())


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to all documents.

    A NULL, empty or blank text scores 0. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    scored = docs.withColumn("score", F.pandas_udf(scores, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def offending_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """The sentences that score ``threshold`` or more: doc_id, position from 1, sentence, score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def located(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for text in batch:
                pieces = SENTENCE.findall(text or "")
                found.append([{"position": i + 1, "sentence": pieces[i].strip(), "score": float(p)}
                              for i, p in enumerate(shared.value.sentence_scores(text)) if p >= threshold])
            yield pd.Series(found)

    kind = "array<struct<position:int,sentence:string,score:double>>"
    return docs.select("doc_id", F.explode(F.pandas_udf(located, kind)("text")).alias("s")).select("doc_id", "s.*")


def held_out(doc_id: str = "doc_id"):
    """True for the third of the ids that is kept for measuring and never for fitting."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, by a model that has seen none of the held-out labels."""
    docs, labels = read_raw(spark, base, "documents").select("doc_id", "text"), read_raw(spark, base, "labels")
    model = fit_on_labels(docs, labels.where(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
