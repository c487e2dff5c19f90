from __future__ import annotations

import random
from collections import Counter

import pytest

from meterline.llm import repeated_bytes as R
from meterline.tables import read_table
from tests.llm.rows import docs


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    made = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        made.append(bytes(c for c, g in zip(d, gone) if not g))
    return made


def made_texts():
    """Invented texts that share passages of many lengths, with small changes, and odd ones."""
    rng = random.Random(11)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [text(n) for n in (150, 190, 199, 200, 201, 260, 500, 1500)]
    texts = [text(rng.randrange(300)) + rng.choice(passages)[rng.randrange(60) :] + text(rng.randrange(300)) for _ in range(120)]
    for k in range(40):
        copy = list(texts[k])
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    return texts + [None, "", "short", "short", "a" * 900, "ab. " * 300, "x" * 199, "x" * 199, "y" * 200, "z" * 201, text(199) + "q"]


@pytest.mark.parametrize("chunk", [4_000_000, 700])
def test_matches_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(R, "CHUNK_BYTES", chunk)
    texts = made_texts()
    for length in (200, 128):
        rows = R.without_repeats(docs(spark, texts).repartition(4), length).collect()
        found = {r.doc_id: bytes(r.kept) for r in rows}
        assert [found[k] for k in range(len(texts))] == plain_removal(texts, length)
        for r in rows:
            assert r.n_bytes == len((texts[r.doc_id] or "").encode())
            assert r.n_bytes - len(r.kept) == sum(b - a for a, b in r.removed)
            assert all(b < c for (_, b), (c, _) in zip(r.removed, r.removed[1:]))


def test_documents(spark, sf_small):
    texts = [r.text for r in read_table(spark, sf_small, "documents").orderBy("doc_id").select("text").collect()]
    found = {r.doc_id: bytes(r.kept) for r in R.without_repeats(read_table(spark, sf_small, "documents")).collect()}
    assert [found[k] for k in sorted(found)] == plain_removal(texts, 200)


@pytest.mark.parametrize("shift", [0, 1, 198, 199, 200, 350])
def test_repeats_across_the_pieces_of_long_texts(spark, monkeypatch, shift):
    """Invented texts, cut every 1,000 bytes, that share passages on both sides of a cut."""
    monkeypatch.setattr(R, "CHUNK_BYTES", 1000)
    rng = random.Random(shift)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = text(420)
    texts = [text(700 + shift) + shared + text(2100), shared, text(5) + shared[:210], "w" * 3400, text(1199), text(1200), text(1201)]
    rows = R.without_repeats(docs(spark, texts, [0, 1, None, 3, 4, 5, 6])).collect()
    found = {r.doc_id: bytes(r.kept) for r in rows}
    assert [found[k] for k in (0, 1, None, 3, 4, 5, 6)] == plain_removal(texts, 200)
    assert {r.doc_id: r.n_bytes for r in rows}[0] == len(texts[0].encode())


def test_no_documents(spark):
    assert R.without_repeats(docs(spark, [])).count() == 0
