"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A sentence is toxic with a probability that a logistic model gives from its words. A document is toxic unless all its
sentences are clean (noisy-or), and only documents have labels. Training therefore moves the blame to the sentences that tell
toxic documents from clean ones, and the same model locates them in new texts. The small probability that is left without any
telling word counts once per document, so a score does not grow with length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpointed
from tessera.sources.tables import read_table

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")
VERDICT = "score double, sentences array<struct<start: int, length: int, score: double>>"


def sentence_words(text: str | None) -> list[tuple[int, int, set[str]]]:
    """Start, length and lower-case words of each sentence that has a word."""
    found = ((m.start(), m.end() - m.start(), set(_WORD.findall(m.group().lower()))) for m in _SENTENCE.finditer(text or ""))
    return [s for s in found if s[2]]


@dataclass(frozen=True)
class SentenceModel:
    """Log odds of a sentence: a bias and the weights of its words."""

    bias: float
    weights: dict[str, float]

    def document(self, text: str | None, threshold: float) -> tuple[float, list[dict]]:
        """The document's probability and the sentences at or over the threshold."""
        sentences, calm, found = sentence_words(text), float(np.logaddexp(0, self.bias)), []
        clean = calm if sentences else 0.0
        for start, length, words in sentences:
            z = self.bias + sum([self.weights[w] for w in self.weights.keys() & words])
            if z > self.bias:
                clean += float(np.logaddexp(0, z)) - calm
                if 1 / (1 + np.exp(-z)) >= threshold:
                    found.append({"start": start, "length": length, "score": float(1 / (1 + np.exp(-z)))})
        return float(-np.expm1(-clean)), found


def telling_words(texts: DataFrame, documents: int, toxic: int, evidence: float = 20.0) -> list[str]:
    """Words whose spread over toxic and clean ``texts`` (text, toxic) is not chance: a log-likelihood ratio of at least ``evidence``.

    Without this choice a model with a weight for every word learns toxic documents by heart from their rare words. Only the chosen words are collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, bad = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                both.update(words)
                if label:
                    bad.update(words)
            columns = [pa.array(both.keys(), pa.string()), pa.array(both.values(), pa.int64()), pa.array([bad[w] for w in both], pa.int64())]
            yield pa.record_batch(columns, names=["word", "n", "k"])

    counts = texts.select("text", "toxic").mapInArrow(count, "word string, n long, k long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    n, k, share = F.col("n"), F.col("k"), toxic / documents
    clean = F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0.0)
    # A word of clean texts only, or of very few, cannot reach the evidence for toxicity.
    found = counts.where("k > 1").where(2 * (k * F.log(k / (n * share)) + clean) >= evidence)
    return sorted(r.word for r in found.select("word").collect())


def fit(labels: np.ndarray, owner: np.ndarray, words: list[list[int]], known: list[str], bias: float = -9.0, steps: int = 300, decay: float = 1e-5) -> SentenceModel:
    """Noisy-or likelihood of the document labels, maximised with Adam over all sentences at once.

    ``bias`` is the log odds without telling words. Only sentences that have some take part: ``owner`` holds the document of each and ``words``
    the numbers of its words in ``known``.
    """
    if not words:
        return SentenceModel(bias, {})
    word, sentence = np.concatenate(words).astype(np.int64), np.repeat(np.arange(len(words)), [len(w) for w in words])
    theta, m, v = np.zeros(len(known)), np.zeros(len(known)), np.zeros(len(known))
    toxic, calm = labels[owner] == 1, np.logaddexp(0, bias)
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, weights=theta[word], minlength=len(owner))
        p = np.where(z >= bias, 1 / (1 + np.exp(-z)), 0)
        clean = calm + np.bincount(owner, weights=np.maximum(np.logaddexp(0, z) - calm, 0), minlength=len(labels))[owner]
        # For a toxic document the pull of a sentence is its share of the blame.
        pull = np.where(toxic, -p / np.maximum(np.expm1(clean), 1e-9), p)
        grad = np.bincount(word, weights=pull[sentence], minlength=len(known)) / len(labels) + decay * theta
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        theta -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return SentenceModel(bias, dict(zip(known, theta.tolist())))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> SentenceModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic; null labels, null ids and repeated rows of a label are left out. Equal texts count once, as toxic if any of them is.
    Without documents of both labels every score is near zero. No text leaves the tasks, only the telling words of its sentences.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"), F.min("doc_id").alias("doc_id"))
    texts = checkpointed(texts.select(F.xxhash64("doc_id", "text").alias("number"), "text", "toxic"))
    known_labels = {r.number: r.toxic for r in texts.select("number", "toxic").collect()}
    toxic = sum(known_labels.values())
    known = telling_words(texts, len(known_labels), toxic) if 0 < toxic < len(known_labels) else []
    numbers = {w: i for i, w in enumerate(known)}

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (number, sorted(numbers[w] for w in numbers.keys() & words))
                for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for _, _, words in sentence_words(text)
            ]
            found = [f for f in found if f[1]]
            yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int32()))], names=["number", "words"])

    sentences = sorted(texts.select("number", "text").mapInArrow(telling, "number long, words array<int>").collect()) if known else []
    place = {number: i for i, number in enumerate(sorted(known_labels))}
    owner = np.array([place[s.number] for s in sentences], dtype=np.int64)
    return fit(np.array([known_labels[n] for n in place]), owner, [s.words for s in sentences], known)


def toxicity_of(model: SentenceModel, threshold: float = 0.5) -> Callable[[Column | str], Column]:
    """A function of a text column that returns its score and the sentences at or over ``threshold``.

    A null or empty text has no sentences and scores 0. Equal texts have equal scores, however often they occur.
    """

    @F.pandas_udf(VERDICT)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.document(t, threshold) for t in texts], columns=["score", "sentences"])

    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and offending sentences of every document, by the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out(F.col("doc_id")))
    score = toxicity_of(train(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences"
    )
