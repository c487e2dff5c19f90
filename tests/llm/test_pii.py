from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import pii
from tests.llm.rows import docs

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and pii.passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


@pytest.fixture(scope="module")
def field():
    return pii.ShapeField(pii.labelled_sentences())


def test_patterns_match_plain_expressions():
    rng = random.Random(9)
    parts = ["a@b.c", "@", ".", "-", "+", " ", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111111111111111", "+1 (212) 555-0142", "0", "9", "x.y@", "é", "(", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_luhn():
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")


def test_field_learns_its_examples_and_unusual_forms(field):
    examples = pii.labelled_sentences()
    assert field.decode([t for t, _ in examples]) == [spans for _, spans in examples]
    text = "Please call (646) 555-0188 after six."
    assert pii.all_spans([text], field) == [([], [("phone", 12, 26)])]
    text = "write to sam (at) example.com now"
    assert pii.all_spans([text], field) == [([], [("email", 9, 29)])]


def test_card_numbers_of_the_field_pass_luhn(field):
    texts = ["Pay with card 4012.8888.8888.1881 now.", "Pay with card 4012.8888.8888.1882 now."]
    assert pii.all_spans(texts, field) == [([], [("card", 14, 33)]), ([], [])]


def test_long_texts_stay_fast(field):
    for text in ("a" * 300_000, "1" * 300_000, "1.2." * 50_000, "+1 " * 50_000, "a@" * 50_000):
        assert pii.pattern_spans(text)[:0] == []
    assert pii.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert pii.all_spans(["word " * 200_000 + "jo@example.com"], field)[0][0] == [("email", 1_000_000, 1_000_014)]


def test_columns(spark, field):
    # Made-up addresses and numbers.
    texts = ["é jo@example.com, 192.0.2.1!", None, "", "nothing", "+1 (212) 555-0142"]
    frame = docs(spark, texts)
    rows = frame.select("doc_id", pii.personal_data(F.col("text"), field).alias("f"), pii.redacted(F.col("text"), field).alias("r")).orderBy("doc_id").collect()
    assert [r.f.base for r in rows] == [["email:2:16", "ip:18:27"], [], [], [], ["phone:0:17"]]
    assert all(set(r.f.base) <= set(r.f.spans) for r in rows)
    assert [r.r for r in rows] == ["é <email>, <ip>!", None, "", "nothing", "<phone>"]
    assert docs(spark, []).select(pii.redacted(F.col("text"), field)).count() == 0


def test_counts_are_those_of_the_patterns(spark, tmp_path):
    # Made-up numbers.
    docs(spark, ["call (646) 555-0188 after six", "+1 (212) 555-0142", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = pii.documents_with_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_phone, r.spans) for r in rows] == [(0, "phone:5:19"), (1, "phone:0:17"), (0, "")]


def best_path(field, text):
    """The best of all state sequences, tried one by one."""
    _, rows = pii.token_features(text)
    score = field.weights[field._columns(rows)].sum(axis=1)
    ways = itertools.product(range(len(pii.STATES)), repeat=len(rows))
    return max(ways, key=lambda p: sum(score[t, s] for t, s in enumerate(p)) + sum(field.change[a, b] for a, b in zip(p, p[1:])))


def test_viterbi_finds_the_best_of_all_paths(field):
    for text in ("call 303", "jo@ex.com", "1.2.3", "sam (at)", "+1 (2", "Room 555, 12", "x"):
        spans, _ = pii.token_features(text)
        assert field.decode([text]) == [field._spans(np.array(best_path(field, text)), spans)], text


def test_field_reads_whole_words_and_long_parts(field):
    # Made-up addresses with long names.
    for name in ("q" * 48, ".".join(["anna"] * 15)):
        text = f"Please write to {name} (at) example.com today, or come by in the evening if you like."
        assert pii.all_spans([text], field)[0][1] == [s for s in field.decode([text])[0] if s[0] == "email"]
        assert ("email", 16, 16 + len(name) + 17) in pii.all_spans([text], field)[0][1]
    line = "Call (646) 555-0188 after six, room 12. "
    text = line * 400
    assert len(text) > 3 * pii.PIECE
    assert pii.all_spans([text], field)[0][1] == [("phone", k * len(line) + 5, k * len(line) + 19) for k in range(400)]
