from __future__ import annotations

from pyspark.sql import functions as F

from meterline.llm import decontaminate as D
from tests.llm.rows import docs

WORDS = [f"word{k}" for k in range(14)]
ITEMS = [(1, " ".join(WORDS)), (2, "Short, item!"), (3, None), (4, "--"), (None, "nameless one"), (10, " ".join(WORDS[:10]))]
TEXTS = [
    "Before. " + "\n".join(w.upper() for w in WORDS[2:13]) + "; after",
    "a short: ITEM here, short item short",
    " ".join(WORDS[:9]),
    None,
    "",
    "x " * 30_000 + " ".join(WORDS[:10]),
    "the nameless one",
    "shorté item",
]


def plain_hits(text):
    words = [w.decode() for w in D.words_of(text)]
    hit, items = set(), set()
    for item_id, item in ITEMS:
        own = [w.decode() for w in D.words_of(item)]
        for k in range(max(1, len(own) - 9) if own else 0):
            window = own[k : k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    items |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(items)


def found(spark, texts, items=ITEMS):
    windows = D.item_windows(spark.createDataFrame(items, "item_id long, text string"))
    rows = docs(spark, texts).select("doc_id", D.benchmark_hits(F.col("text"), windows).alias("hit")).collect()
    return [r.hit for r in sorted(rows)]


def test_hits_match_a_plain_search(spark):
    rows = found(spark, TEXTS)
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [plain_hits(t) for t in TEXTS]
    assert TEXTS[0][slice(*rows[0].spans[0])] == "\n".join(w.upper() for w in WORDS[2:13])
    assert [TEXTS[1][a:b] for a, b in rows[1].spans] == ["short: ITEM", "short item"]


def test_empty_tables(spark):
    assert found(spark, []) == []
    assert [r.n_hit for r in found(spark, TEXTS, [])] == [0] * len(TEXTS)


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(D, "MAX_ITEM_WORDS", 2)
    rows = found(spark, TEXTS)
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [plain_hits(t) for t in TEXTS]
    assert TEXTS[0][slice(*rows[0].spans[0])] == "\n".join(w.upper() for w in WORDS[2:13])
