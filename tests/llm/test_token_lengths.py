from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from meterline.llm import token_lengths
from meterline.llm.byte_pair import encoder, vocabulary_path
from meterline.tables import read_table
from tests.llm.rows import docs

ODD = ["", " ", "a", "a  b", " a b ", "x\n y\t\tz ", "it's  we'll go   on", "<|endoftext|> é́ 日本 語", "\x1c a \x85 b", "🙂 🙂🙂", "a" * 300]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_word_cache_keeps_the_tokenizers_ids(tokenizer, spark, sf_small):
    rng = random.Random(1)
    made = ["".join(rng.choices(" \n\tab'sé1!? ", k=rng.randrange(40))) for _ in range(2000)]
    texts = [r.text for r in read_table(spark, sf_small, "documents").select("text").collect()]
    encode = encoder(vocabulary_path()).encode
    for text in ODD + made + texts:
        assert list(memoryview(encode(text)).cast("I")) == ids(tokenizer, text), text


def test_added_tokens_have_one_id(tokenizer):
    encode = encoder(vocabulary_path()).encode
    for text in ["<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", "<|endoftext| >"]:
        assert list(memoryview(encode(text)).cast("I")) == ids(tokenizer, text), text
    assert list(memoryview(encode("<|endoftext|>")).cast("I")) == [50256]


def test_totals_for_every_limit(spark, tokenizer):
    texts = ODD + ["one two three"] * 5 + [None, "word " * 5000]
    lengths = [len(ids(tokenizer, t or "")) for t in texts]
    rows = token_lengths.limit_totals(token_lengths.length_histogram(docs(spark, texts))).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.context_limit
        assert r.n_docs == lengths.count(limit)
        assert r.docs_longer == sum(n > limit for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
        assert r.tokens_within == sum(n for n in lengths if n <= limit)
        assert r.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert r.tokens_total == sum(lengths)


def test_no_documents_give_no_limits(spark):
    assert token_lengths.limit_totals(token_lengths.length_histogram(docs(spark, []))).count() == 0
