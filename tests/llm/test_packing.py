from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from meterline.llm import packing
from meterline.llm.byte_pair import encoder, vocabulary_path
from tests.llm.rows import docs


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_plan_packs_as_best_fit_decreasing_does():
    rng = random.Random(2)
    for capacity in (1, 7, 64, 100):
        for _ in range(60):
            lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 3)])) for _ in range(rng.randrange(80))]
            used = defaultdict(list)
            seen = Counter()
            for run in packing.plan_sequences(Counter(lengths), capacity):
                assert run.first == seen[run.length]
                seen[run.length] += run.pieces
                for k in range(run.pieces):
                    used[run.sequence + k // run.each].append((run.offset + k % run.each * run.length, run.length))
            assert seen == Counter(lengths)
            for places in used.values():
                places.sort()
                assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
            assert sorted(capacity - sum(n for _, n in p) for p in used.values()) == plain_best_fit(lengths, capacity)


def test_documents_come_back_whole(spark):
    texts = ["", None, "one two", "one two", "long text " * 3000, "x" * 5000, "é 日本 \n\n 1"] + [f"text {k} " * k for k in range(60)]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = packing.pack(packing.token_pieces(docs(spark, texts).repartition(5), capacity=256), 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length <= 256
        by_doc[r.doc_id].append((r.piece, r.start, ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        pieces = sorted(by_doc[k])
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(len(p[2]) == 256 for p in pieces[1:])
        whole = [i for p in pieces for i in p[2]]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p[1] == sum(len(q[2]) for q in pieces[:n]) for n, p in enumerate(pieces))
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 256
    assert len(by_sequence) == len(plain_best_fit([r.length for r in rows], 256))


def test_pieces_from_elsewhere_keep_their_columns(spark):
    rows = [(f"p{k}", 1 + k % 7) for k in range(100)]
    packed = packing.pack(spark.createDataFrame(rows, "name string, length long"), 8).collect()
    assert sorted((r.name, r.length) for r in packed) == sorted(rows)
    assert len({r.sequence_id for r in packed}) == len(plain_best_fit([n for _, n in rows], 8))


def test_no_documents_make_no_sequences(spark):
    assert packing.pack(packing.token_pieces(docs(spark, []))).count() == 0


def test_long_white_space_gets_the_ids_of_the_vocabulary():
    ours, plain = encoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    mixed = "".join(random.Random(4).choices(" \t\n\r\x85\xa0 ", k=50_000))
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", f"x{mixed}y  z{mixed}", " " * 2000 + "<|endoftext|>" + "\t" * 2000]
    texts += ["a" + space * n + "b" for space in " \t\x1c" for n in (999, 1000, 1001, 1002)]
    for text in texts:
        ids = np.frombuffer(ours.encode(text), dtype="<u4")
        assert np.array_equal(ids, plain.encode(text, add_special_tokens=False).ids)
