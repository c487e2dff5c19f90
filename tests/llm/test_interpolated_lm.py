from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterline.llm import interpolated_lm as L
from tests.llm.rows import docs

TEXTS = ["The cat sat", "the CAT ran", None, "", "a dog\tsat\n", "the cat sat", "É é unseen words"]


def scored(frame, learning="true"):
    return {r.doc_id: r for r in L.score_texts(frame.select("doc_id", "text", F.expr(learning).alias("learning"))).collect()}


def test_integers_survive_squeezing():
    for values in ([], [0, 0], [1, 255, 3], [2**64 - 1, 0], [70_000]):
        array = np.array(values, dtype=np.uint64)
        assert L.restore(L.squeeze(array), len(values)).tolist() == values


@pytest.mark.parametrize("chunk", [2_000_000, 3])
def test_counts_and_unigram_scores(spark, monkeypatch, chunk):
    monkeypatch.setattr(L, "CHUNK_TOKENS", chunk)
    rows = scored(docs(spark, TEXTS).repartition(3), "if(doc_id = 6, null, true)")
    counts = Counter(w for t in TEXTS[:6] for w in L.tokens_of(t))
    total, distinct = sum(counts.values()), len(counts)
    assert set(rows) == set(range(7))
    for k, text in enumerate(TEXTS):
        tokens = L.tokens_of(text)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert rows[k].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))


@pytest.mark.parametrize("chunk", [2_000_000, 50])
def test_scores_match_plain_counts(spark, monkeypatch, chunk):
    """Invented texts over a few words, scored from n-grams that are counted one by one."""
    monkeypatch.setattr(L, "CHUNK_TOKENS", chunk)
    texts = [" ".join(random.Random(k).choices("abcdefgh", [9, 5, 3, 2, 2, 1, 1, 1], k=k % 12)) for k in range(300)] + [None, "new a b"]
    frame = docs(spark, texts)
    share = F.pmod(F.xxhash64("text"), F.lit(L.TUNING_SHARE))
    tuning = {r.doc_id for r in frame.filter(share == 0).collect()}
    learnt = [k for k in range(len(texts)) if k % 5]

    def counted(ids):
        """Counts by n-gram; a text begins after two ends."""
        found, contexts = Counter(), Counter()
        for k in ids:
            words = [L.END, L.END, *L.tokens_of(texts[k])]
            for at in range(2, len(words)):
                for first in range(at - 2, at + 1):
                    found[tuple(words[first : at + 1])] += 1
                    contexts[tuple(words[first:at])] += 1
        return found, contexts

    def estimates(text, found, contexts):
        words = [L.END, L.END, *L.tokens_of(text)]
        for at in range(2, len(words)):
            grams = [tuple(words[first : at + 1]) for first in range(at - 2, at + 1)]
            yield [found[g] / max(1, contexts[g[:-1]]) for g in grams], [contexts[g[:-1]] for g in grams[:2]]

    group = lambda two, one: int(L.context_class(np.array([two]), np.array([one]))[0])
    every = counted(learnt)
    uniform = 1 / (len([g for g in every[0] if len(g) == 1]) + 1)
    kept, events = counted([k for k in learnt if k not in tuning]), Counter()
    for k in set(learnt) & tuning:
        for p, seen in estimates(texts[k], *kept):
            events[group(*seen), *map(int, L.steps_of(np.array(p)))] += 1
    weights = L.learn_weights(pd.DataFrame([(*e, n) for e, n in events.items()], columns=["context", *L.ESTIMATES, "n"]), uniform)
    rows = scored(frame, "doc_id % 5 > 0")
    for k, text in enumerate(texts):
        p = [weights[group(*seen)] @ [*known, uniform] for known, seen in estimates(text, *every)]
        assert rows[k].score == pytest.approx(sum(map(log10, p)), rel=1e-6)


def test_a_learnt_order_of_words_beats_word_counts(spark):
    rng = random.Random(8)
    follows = {f"w{a}": [f"w{rng.randrange(60)}" for _ in range(2)] for a in range(60)}

    def walk():
        word, made = "w0", []
        for _ in range(40):
            word = rng.choice(follows[word])
            made.append(word)
        return " ".join(made)

    rows = scored(docs(spark, [walk() for _ in range(600)]), "doc_id % 5 > 0")
    unseen = [r for k, r in rows.items() if k % 5 == 0]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


def test_probabilities_of_one_word_texts_sum_to_less_than_one(spark):
    base = [" ".join(random.Random(k).choices("abcd", k=3)) for k in range(80)]
    rows = scored(docs(spark, base + ["a", "b", "c", "d", "", "unknown"]), "doc_id < 80")
    assert 0 < sum(10 ** rows[k].score for k in range(80, 86)) < 1


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    rows = scored(docs(spark, TEXTS), "false")
    assert all(r.score == r.base_score == 0 and r.train_tokens == r.n_known == 0 for r in rows.values())
    assert scored(docs(spark, [])) == {}
