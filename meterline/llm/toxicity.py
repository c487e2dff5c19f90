"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled texts contain toxic ones too. The non-negative positive-unlabelled
risk subtracts their expected share, the class prior, from the loss of calling
everything unlabelled harmless, and steps back where that difference turns
negative, which would mean overfitting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import exp, sqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored, text_table
from meterline.tables import read_table

#: Texts of each kind that a classifier is fitted on, chosen by a hash of their id.
MAX_TOXIC, MAX_UNLABELLED = 10_000, 20_000
#: Word parts in a classifier, and how far apart their shares must be, in standard errors.
MAX_FEATURES, LEAST_DIFFERENCE = 10_000, 6.0
LEAST_TEXTS = 3
#: Features that a task counts before it passes them on.
COUNTED_TOGETHER = 500_000
STEPS, STEP_SIZE, DECAY = 400, 0.05, 1e-4
THRESHOLD = 0.3
#: Learning leaves out ids whose checksum has this remainder, to measure on.
HELD_OUT_OF, HELD_OUT = 4, 2

#: Words whose weights a worker process remembers.
CACHE_WORDS = 200_000

_WORD = re.compile(rb"[a-z\x80-\xff]+")


def hashes(word: bytes) -> tuple[int, ...]:
    """Hashes of the whole word and of its beginnings."""
    marked = b"<" + word + b">"
    return tuple({crc32(marked), *[crc32(marked[:k]) for k in range(4, min(len(marked), 10))]})


word_features = lru_cache(maxsize=20_000)(hashes)


def text_features(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of words, distinct features in order, and how often each occurs."""
    words = _WORD.findall((text or "").encode().lower())
    every = np.fromiter(chain.from_iterable(map(word_features, words)), dtype=np.int64)
    return len(words), *np.unique(every, return_counts=True)


class _WordWeights(dict):
    """Maps a word to the sum of its features' weights."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        get = self.weights.get
        self[word] = value = sum([get(f, 0.0) for f in hashes(word)])
        return value


class ToxicityModel:
    """A linear classifier; a word's weight counts less in a longer text."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.of_word, self.bias = _WordWeights(weights), bias

    def score(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is toxic; null and empty texts get that of a text without known words."""
        of_word, scores = self.of_word.__getitem__, []
        for text in texts:
            words = _WORD.findall((text or "").encode().lower())
            value = self.bias + sum(map(of_word, words)) / sqrt(max(1, len(words)))
            scores.append(1 / (1 + exp(-max(-30.0, min(30.0, value)))))
        return pd.Series(scores, dtype="float64")

    def column(self, text: Column) -> Column:
        return F.pandas_udf(self.score, "double")(text)


def fit_weights(toxic, unlabelled, features: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk.

    ``toxic`` and ``unlabelled`` are sparse matrices: (rows, columns, values, number of rows).
    """
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    w = np.zeros(features + 1)
    w[-1] = -2.0

    def values(m):
        return np.bincount(m[0], m[2] * w[m[1]], m[3]) + w[-1]

    def gradient(m, slope):
        return np.append(np.bincount(m[1], m[2] * slope[m[0]], features), slope.sum()) / m[3]

    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p, u = values(toxic), values(unlabelled)
        harmless_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        change = gradient(unlabelled, sigmoid(u)) - prior * gradient(toxic, sigmoid(p))
        change = -change if harmless_risk < 0 else change - prior * gradient(toxic, sigmoid(-p))
        change[:-1] += DECAY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        w -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _chosen(df: DataFrame, most: int) -> tuple[DataFrame, int]:
    """All rows, or about ``most`` of them by a hash of their id."""
    n = df.count()
    return (df if n <= most else df.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most)), n


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1 or null).

    All of ``docs`` count as unlabelled. Without a toxic text, every score is
    near zero. Rows without an id or text don't take part. Of larger corpora,
    about ``max_toxic`` toxic texts and ``max_unlabelled`` others are fitted.
    """
    docs = text_table(docs).filter("doc_id is not null and text is not null")
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not share:
        return ToxicityModel({}, -5.0)
    toxic, _ = _chosen(known.filter("toxic = 1").select("doc_id"), max_toxic)
    # About ``max_toxic`` ids at most: small enough for every executor.
    unlabelled, _ = _chosen(docs, max_unlabelled)
    sample = stored(
        docs.join(F.broadcast(toxic), "doc_id", "left_semi").select(F.lit(True).alias("toxic"), "text")
        .union(unlabelled.select(F.lit(False), "text")),
        "sample",
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return ToxicityModel({}, -5.0)

    def text_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, texts in batch.groupby("toxic")["text"]:
                found, size = [], 0
                for k, text in enumerate(texts, 1):
                    found.append(text_features(text)[1])
                    size += len(found[-1])
                    if size > COUNTED_TOGETHER or k == len(texts):
                        features, n = np.unique(np.concatenate(found), return_counts=True)
                        yield pd.DataFrame({"feature": features, "toxic": bool(kind), "n": n})
                        found, size = [], 0

    counts = sample.mapInPandas(text_counts, "feature long, toxic boolean, n long").groupBy("feature").agg(
        F.sum(F.expr("if(toxic, n, 0)")).alias("p"), F.sum(F.expr("if(toxic, 0, n)")).alias("u")
    )
    p, u = F.col("p") / sizes[True], F.col("u") / sizes[False]
    difference = (p - u) / F.sqrt(u * (1 - u) / sizes[True] + 1 / sizes[True] ** 2)
    telling = counts.filter(F.col("p") >= LEAST_TEXTS).select("feature", difference.alias("z"))
    telling = telling.filter(F.col("z") > LEAST_DIFFERENCE).orderBy(F.desc("z"), "feature").limit(MAX_FEATURES)
    chosen = np.sort(np.array([r["feature"] for r in telling.collect()], dtype=np.int64))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"], batch["text"]):
                n, found, times = text_features(text)
                known = np.isin(found, chosen, assume_unique=True)
                rows.append((toxic, np.searchsorted(chosen, found[known]), times[known] / sqrt(max(1, n))))
            yield pd.DataFrame(rows, columns=["toxic", "columns", "values"])

    parts = {True: [], False: []}
    for r in sample.mapInPandas(cells, "toxic boolean, columns array<int>, values array<float>").toLocalIterator():
        parts[r["toxic"]].append((np.array(r["columns"], dtype=np.int32), np.array(r["values"], dtype=np.float32)))

    def matrix(rows):
        index = np.repeat(np.arange(len(rows)), [len(c) for c, _ in rows])
        return index, np.concatenate([c for c, _ in rows]), np.concatenate([v for _, v in rows]), len(rows)

    weights, bias = fit_weights(matrix(parts[True]), matrix(parts[False]), len(chosen), float(share))
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist())), bias)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether learning leaves the row out, by its id's checksum; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_OF == HELD_OUT, F.lit(False))


def trained_on_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A model from ``docs`` and the ``labels`` table, without the held-out ids."""
    labels = read_table(spark, tables_dir, "labels")
    return train_toxicity(docs.filter(~held_out()), labels.filter(~held_out()))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = text_table(read_table(spark, tables_dir, "documents"))
    model = trained_on_tables(spark, docs, tables_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
