"""Toxicity by multiple-instance learning: document labels teach a scorer of sentences.

A document is toxic when at least one of its sentences is, so sentence probabilities combine by
noisy-or: 1 - (1 - background) * product of (1 - p(sentence)). Fitting that to document labels finds
which sentences, and which words in them, carry a label, though no sentence was ever labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.llm.common import read

SENTENCE = re.compile(r"[^.!?\n]*[^.!?\s][^.!?\n]*")
WORD = re.compile(r"[^\W\d_]+")
# A word counts as itself and as its first letters, so that inflected and compound forms share evidence.
STEMS = (4, 5, 6, 7)
SCORED = "score double, predicted int, offending array<string>"


def terms_of(text: str, heads: set[str] | None = None) -> set[str]:
    """Terms of a text; with ``heads`` only of words that begin like a term that is looked for."""
    words = set(WORD.findall(text.lower()))
    if heads is not None:
        words = {w for w in words if w[:STEMS[0]] in heads}
    return words.union(*({w[:k] for w in words if len(w) > k} for k in STEMS))


@dataclass(frozen=True)
class SentenceModel:
    """Weights of the words that tell toxic documents apart. Sentences without any of them score 0."""

    weights: dict[str, float]
    bias: float
    background: float

    def __post_init__(self) -> None:
        object.__setattr__(self, "heads", {t[:STEMS[0]] for t in self.weights})

    def sentence(self, text: str) -> float:
        known = terms_of(text, self.heads) & self.weights.keys()
        return sigmoid(self.bias + sum(self.weights[t] for t in sorted(known))) if known else 0.0

    def document(self, text: str | None) -> tuple[float, list[str]]:
        """Score of a text, and its sentences that are more likely toxic than not."""
        clean, offending = 1.0 - self.background, []
        if text and not self.weights.keys().isdisjoint(terms_of(text, self.heads)):
            for sentence in SENTENCE.findall(text):
                p = self.sentence(sentence)
                clean *= 1.0 - p
                if p >= 0.5:
                    offending.append(sentence.strip())
        return 1.0 - clean, offending


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_noisy_or(bags: list[tuple[int, list[list[int]]]], n_terms: int, steps: int = 500, l2: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Fit word weights, bias and background to bags of (label, sentences as lists of term numbers)."""
    labels = np.array([y for y, _ in bags], dtype=float)
    sentence_bag = np.array([k for k, (_, s) in enumerate(bags) for _ in s], dtype=np.int64)
    sentences = [t for _, s in bags for t in s]
    rows = np.repeat(np.arange(len(sentences)), [len(t) for t in sentences]) if sentences else np.zeros(0, np.int64)
    terms = np.array([t for s in sentences for t in s], dtype=np.int64)
    params = np.concatenate([np.full(n_terms, 2.0), [-2.0, -3.0]])  # weights, bias, background
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        z = params[-2] + np.bincount(rows, params[terms], len(sentences))
        p, background = sigmoid(z), sigmoid(params[-1])
        log_clean = np.log1p(-background) - np.bincount(sentence_bag, np.logaddexp(0, z), len(bags))
        toxic = np.maximum(-np.expm1(log_clean), 1e-12)
        pull = np.where(labels == 1, -np.exp(log_clean) / toxic, 1.0)  # of the loss on a sentence's odds, by p
        by_sentence = pull[sentence_bag] * p
        grad = np.concatenate([np.bincount(terms, by_sentence[rows], n_terms), [by_sentence.sum(), (pull * background).sum()]]) / max(1, len(bags))
        grad[:-2] += l2 * params[:-2]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:-2], float(params[-2]), float(sigmoid(params[-1]))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 2_000) -> SentenceModel:
    """Learn from ``labels`` (doc_id, toxic) over ``documents`` (doc_id, text).

    At most ``max_rows`` labelled documents take part, chosen by a hash of doc_id; NULL labels don't.
    Copies of a text teach once for each label.
    Of their words, the ``max_terms`` most associated with the label are kept, so the driver
    gets a bounded number of short rows. Without labels of both kinds nothing scores as toxic.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy", "toxic"]))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = F.array_distinct(F.concat(words, *[F.transform(words, lambda w, k=k: F.left(w, F.lit(k))) for k in STEMS]))
    counts = (rows.select("toxic", F.explode(words).alias("term")).where("term <> ''").groupBy("term")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")))
    n, n_toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    rate = (n_toxic or 0) / n if n else 0.0
    if not 0 < rate < 1:
        return SentenceModel({}, 0.0, min(rate, 0.49))
    surplus = (F.col("n_toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    terms = [r["term"] for r in counts.where(F.col("n") >= 3).withColumn("surplus", surplus).where("surplus > 3")
             .orderBy(F.desc("surplus"), "term").limit(max_terms).collect()]
    number = {t: k for k, t in enumerate(terms)}

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[[number[w] for w in sorted(terms_of(s) & number.keys())] for s in SENTENCE.findall(t or "")] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "bag": [[s for s in b if s] for b in found]})
    taught = sorted((r["doc_id"], int(r["toxic"]), [list(s) for s in r["bag"]])
                    for r in rows.mapInPandas(bags, "doc_id long, toxic int, bag array<array<int>>").collect())
    weights, bias, background = fit_noisy_or([(y, b) for _, y, b in taught], len(terms))
    return SentenceModel(dict(zip(terms, weights.tolist())), bias, background)


def score_toxicity(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Score documents (doc_id, text): doc_id, score (0 to 1), predicted (1 from 0.5) and offending,
    the sentences found toxic. NULL and empty texts get the background score."""
    def scores(texts: pd.Series) -> pd.DataFrame:
        found = [model.document(t) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in found], "predicted": [int(s >= 0.5) for s, _ in found], "offending": [o for _, o in found]})
    scored = documents.select("doc_id", F.pandas_udf(scores, SCORED)("text").alias("s"))
    return scored.select("doc_id", "s.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document. A fifth of them, by checksum of doc_id, is held out from learning."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, read(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")
