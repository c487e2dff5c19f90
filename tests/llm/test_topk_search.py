from __future__ import annotations

import random

import numpy as np

from meterline.llm import topk_search as S


def plain_top(rows, queries, k):
    found = set()
    for q, query in queries:
        scored = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q and len(v) == len(query)]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_results_match_a_full_comparison(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randint(-4, 4) for _ in range(6)]) for i in range(500)] + [(501, [1] * 6), (502, [1] * 6), (503, [2, 3])]
    frame = spark.createDataFrame([*rows, (None, [1]), (600, None)], "id long, vector array<long>")
    for k in (1, 5, 1000):
        found = S.top_k(frame, frame.filter("id % 50 = 0"), k).collect()
        assert {tuple(r) for r in found} == plain_top(rows, [r for r in rows if r[0] % 50 == 0], k)
    assert S.top_k(frame.limit(0), frame, 3).count() == 0
    assert S.top_k(frame, frame.limit(0), 3).count() == 0


def test_blocks_below_the_bound_are_skipped():
    blocks = [(np.arange(10) + 10 * b, np.full((10, 3), 100 - b)) for b in range(50)]
    found, read = S.search_blocks((np.array([-1]), np.array([[1, 2, 3]])), blocks, 5)
    assert read == 1 and [i for _, i, _ in found] == [0, 1, 2, 3, 4]


def test_odd_embeddings(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, -0.001], [0.25, 0.5], None, [nan, 1.0], [1.0, inf], [None, 1.0], [0.25, 0.5], [-1.0, 0.0]]
    table = spark.createDataFrame([(50 * i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(50 * i, [int(np.floor(256 * np.float32(x).astype(float))) for x in vectors[i]]) for i in (0, 1, 6, 7)]
    assert {tuple(r) for r in S.nearest_embeddings(spark, str(tmp_path)).collect()} == plain_top(rows, rows, 5)
