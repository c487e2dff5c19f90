from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import quality
from meterline.tables import read_table
from tests.llm.rows import docs


@pytest.fixture(scope="module")
def made(spark):
    """Made-up texts: a fifth is shouted or repeats itself; half of the rest are trusted."""
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "se", "vo", "pi", "len", "dor")]
    texts, bad = [], [k % 5 == 0 for k in range(1000)]
    for k, junk in enumerate(bad):
        text = ". ".join(" ".join(rng.choices(plain, k=8)).capitalize() for _ in range(rng.randint(3, 20)))
        texts.append((text.upper() + "!!" if k % 2 else " ".join([plain[k % 30]] * 50)) if junk else text)
    labels = [(k, 0 if junk else 1) for k, junk in enumerate(bad) if k % 4 < 2] + [(None, 1), (3, None), (9999, 1)]
    return texts, bad, spark.createDataFrame(labels, "doc_id long, quality int")


def test_bad_texts_are_found_without_naming_any(spark, made):
    texts, bad, labels = made
    frame = docs(spark, texts + [None, "", " \n"])
    model = quality.train_quality(frame, labels.filter("quality = 1"), prior=0.8)
    rows = frame.select("doc_id", model.column(F.col("text")).alias("p")).collect()
    found = {r.doc_id: r.p for r in rows}
    assert all(0 <= p <= 1 for p in found.values())
    wrong = [k for k, junk in enumerate(bad) if (found[k] < quality.THRESHOLD) != junk]
    assert len(wrong) <= 10
    assert found[1000] == found[1001] == found[1002]


def test_the_fit_reaches_the_least_risk_of_a_single_figure():
    """With one telling figure, the fitted odds are those that the shares imply."""
    good, unlabelled = np.zeros((8000, quality.FIGURES)), np.zeros((8000, quality.FIGURES))
    good[:, 0] = np.arange(8000) % 10 < 9
    # Half of the unlabelled texts are good; the others have the figure at zero.
    unlabelled[:4000, 0] = np.arange(4000) % 10 < 9
    model = quality.fit_quality(good, unlabelled, 0.5)
    odds = model.probability(np.eye(2, quality.FIGURES)[[1, 0]])
    assert odds[0] == pytest.approx(0.05 / 0.55, abs=0.05)
    assert odds[1] > 0.9


def test_tables_without_good_or_any_rows(spark, made):
    texts, _, labels = made
    frame = docs(spark, texts[:20])
    for some, known in ((frame, labels.limit(0)), (frame, labels.filter("quality = 0")), (frame.limit(0), labels)):
        model = quality.train_quality(some, known)
        scores = {r.p for r in frame.select(model.column(F.col("text")).alias("p")).collect()}
        assert len(scores) == 1 and 0 < scores.pop() < 1


def test_a_very_long_text_is_scored_whole():
    long = "one two. " * 300_000
    assert quality.text_figures(long)[8] < 0.01
    assert quality.text_figures(long + "###" * 900_000)[quality.SYMBOL] == pytest.approx(0.5, abs=0.01)


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality.scored_documents(spark, folder)
    assert scored.count() == read_table(spark, folder, "documents").count()
    known = scored.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    shares = {r["quality"]: r["good"] for r in known.groupBy("quality").agg(F.avg("predicted").alias("good")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.5
