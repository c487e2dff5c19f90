"""Quality scores learnt from trusted good texts and unlabelled web text.

Nobody has to label bad texts. The mean loss over unlabelled text is that of
its good part plus that of its bad part; the good part is known from the
trusted texts and the class prior, so the bad part's loss follows by
subtraction. Where that difference falls below zero, which no loss can, the
classifier has begun to memorise and steps back.

The classifier sees how a text is written, not what it is about: shares of
kinds of characters and words, and how much of the text repeats. Each of these
figures is cut into ranges at quantiles of the unlabelled texts, and each range
has a weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import text_table
from meterline.llm.toxicity import held_out
from meterline.tables import read_table

#: Good documents score at least this.
THRESHOLD = 0.7
#: Shares of the unlabelled texts at which a figure's ranges end: narrow at both tails.
CUTS = (0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.25, 0.5, 0.75, 0.85, 0.9, 0.93, 0.96, 0.98, 0.99, 0.995)
STEPS, STEP_SIZE, DECAY = 400, 0.05, 1e-3

CAPITAL, SMALL, DIGIT, SPACE, STOP, SYMBOL = range(6)
_KINDS = np.full(256, SYMBOL)
for _first, _last, _kind in (("A", "Z", CAPITAL), ("a", "z", SMALL), ("0", "9", DIGIT)):
    _KINDS[ord(_first) : ord(_last) + 1] = _kind
_KINDS[128:] = SMALL
_KINDS[list(b" \t\n\r\v\f")] = SPACE
_KINDS[list(b",.")] = STOP

FIGURES = 13


def text_figures(text: str | None) -> list[float]:
    """How a text is written, as ``FIGURES`` numbers; null and texts without words are all zero."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * FIGURES
    kinds = np.bincount(_KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=6) / len(data)
    # Words are only told apart, so any hash will do.
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=n)
    pairs = ids[:-1] * np.int64(1_000_003) + ids[1:]
    ends = _KINDS[np.frombuffer(b"".join([w[-1:] for w in words]), dtype=np.uint8)]
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        *kinds.tolist(),
        len(data) / n,
        # Long texts repeat more words than short ones; the logarithm makes up for it.
        len(np.unique(ids)) / n * float(np.log(n + 1)),
        len(np.unique(pairs)) / max(1, n - 1),
        float(np.count_nonzero(ids[:-1] == ids[1:])) / n,
        len(set(lines)) / len(lines),
        float(np.count_nonzero(ends <= SMALL)) / n,
        sum([len(w) == 1 and _KINDS[w[0]] == SYMBOL for w in words]) / n,
    ]


def _figures(texts: pd.Series) -> np.ndarray:
    return np.array([text_figures(t) for t in texts], dtype=np.float64).reshape(-1, FIGURES)


class QualityModel:
    """One weight for each range of each figure; their sum is the log odds of a good text."""

    def __init__(self, edges: list[np.ndarray], weights: np.ndarray):
        self.edges, self.weights = edges, weights
        self._starts = np.cumsum([0, *[len(e) + 1 for e in edges]])

    def ranges(self, figures: np.ndarray) -> np.ndarray:
        """The number of the range that each figure of each row falls in."""
        found = [np.searchsorted(e, figures[:, k], side="right") + self._starts[k] for k, e in enumerate(self.edges)]
        return np.stack(found, axis=1)

    def probability(self, figures: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[self.ranges(figures)].sum(axis=1) + self.weights[-1])

    def column(self, text: Column) -> Column:
        """Probability that each text is good; null texts get that of an empty one."""

        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probability(_figures(texts)))

        return F.pandas_udf(score, "double")(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """The model with the least non-negative risk over two tables of figures.

    ``prior`` is the share of good texts among the unlabelled ones.
    """
    edges = [np.unique(np.quantile(unlabelled[:, k], CUTS)) for k in range(FIGURES)]
    size = sum(len(e) + 1 for e in edges)
    model = QualityModel(edges, np.zeros(size + 1))
    w = model.weights
    w[-1] = np.log(prior / (1 - prior))
    g, u = model.ranges(good), model.ranges(unlabelled)

    def slope(ranges: np.ndarray, each: np.ndarray) -> np.ndarray:
        summed = np.bincount(ranges.ravel(), np.repeat(each, FIGURES), size)
        return np.append(summed, each.sum()) / len(ranges)

    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        of_good, of_unlabelled = w[g].sum(axis=1) + w[-1], w[u].sum(axis=1) + w[-1]
        bad_risk = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_good).mean()
        bad_slope = slope(u, _sigmoid(of_unlabelled)) - prior * slope(g, _sigmoid(of_good))
        change = bad_slope - prior * slope(g, _sigmoid(-of_good)) if bad_risk >= 0 else -bad_slope
        change[:-1] += DECAY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        w -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _some(df: DataFrame, most: int) -> DataFrame:
    n = df.count()
    return df if n <= most else df.filter(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(n)) < most)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_good: int = 20_000,
    max_unlabelled: int = 20_000,
) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0/1 or null).

    Only labels of 1 name training texts; all of ``docs`` count as unlabelled.
    ``prior`` is estimated as the share of 1 among the labelled ids unless given.
    Beyond ``max_good`` and ``max_unlabelled`` texts, about that many are chosen
    by a hash of their id. Rows without an id don't take part. Without a good
    text the model knows only the prior, and without labels it takes one half.
    """
    docs = text_table(docs).filter("doc_id is not null")
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality is not null")
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    seen = known.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    if prior is None:
        prior = ((seen["good"] or 0) + 1) / (seen["n"] + 2)
    prior = min(max(prior, 0.01), 0.99)
    good_ids = _some(known.filter("quality = 1").select("doc_id"), max_good)

    def table(texts: DataFrame) -> np.ndarray:
        figures = F.pandas_udf(lambda t: pd.Series(list(_figures(t))), "array<double>")
        rows = texts.select(figures("text").alias("figures")).collect()
        return np.array([r["figures"] for r in rows], dtype=np.float64).reshape(-1, FIGURES)

    # At most about max_good ids: small enough for every executor.
    good = table(docs.join(F.broadcast(good_ids), "doc_id", "left_semi"))
    unlabelled = table(_some(docs, max_unlabelled))
    if not len(good) or not len(unlabelled):
        nothing = np.zeros(FIGURES + 1)
        nothing[-1] = np.log(prior / (1 - prior))
        return QualityModel([np.array([])] * FIGURES, nothing)
    return fit_quality(good, unlabelled, prior)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out ids."""
    docs = text_table(read_table(spark, tables_dir, "documents"))
    labels = read_table(spark, tables_dir, "labels")
    model = train_quality(docs.filter(~held_out()), labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
