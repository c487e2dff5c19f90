from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meterline.llm import toxicity
from meterline.tables import read_table
from tests.llm.rows import docs


@pytest.fixture(scope="module")
def made(spark):
    """Made-up texts: a tenth insult, under invented words; half of these are confirmed."""
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "se", "vo", "pi")]
    texts = [rng.choices(plain, k=rng.randint(20, 200)) for _ in range(1200)]
    toxic = [k % 10 == 0 for k in range(1200)]
    for words, bad in zip(texts, toxic):
        if bad:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grumblehead", "stinkface"])
    labels = [(k, 1 if bad else 0) for k, bad in enumerate(toxic) if k % 20 < 10] + [(None, 1), (5, None), (99999, 1)]
    return [" ".join(w) for w in texts], toxic, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unconfirmed_toxic_texts_are_found(spark, made):
    texts, toxic, labels = made
    frame = docs(spark, texts + [None, ""])
    model = toxicity.train_toxicity(frame, labels)
    rows = frame.select("doc_id", model.column(F.col("text")).alias("p")).collect()
    found = {r.doc_id: r.p for r in rows}
    assert all(0 <= p <= 1 for p in found.values())
    wrong = [k for k, bad in enumerate(toxic) if (found[k] >= toxicity.THRESHOLD) != bad]
    assert len(wrong) <= 6
    assert found[1200] == found[1201] < toxicity.THRESHOLD


def test_tables_without_toxic_or_any_rows(spark, made):
    texts, _, labels = made
    frame = docs(spark, texts[:20])
    for some, known in ((frame, labels.limit(0)), (frame, labels.filter("toxic = 0")), (frame.limit(0), labels)):
        model = toxicity.train_toxicity(some, known)
        assert frame.select(F.max(model.column(F.col("text")))).first()[0] < toxicity.THRESHOLD


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity.scored_documents(spark, folder).filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    bad, good = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in bad) >= 0.9 * len(bad) > 50
    assert sum(r.predicted for r in good) <= 0.02 * len(good)
