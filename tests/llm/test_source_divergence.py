from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from meterline.llm import source_divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, rank int, value string, item int, term string"


def brute(rows, least, top):
    """The audit by its definition, source by source and term by term."""
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        uses[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang in {g[0] for g in uses}:
        kept = sorted(t for t, n in held[lang].items() if n >= least)
        groups = {s: c for (l, s), c in uses.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for source, counts in groups.items():
            total = sum(counts[t] for t in kept)
            share[source] = {t: 1 + D.SCALE * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in groups:
            if source is None:
                continue
            mine = share[source]
            pairs = [(sum(abs(mine[t] - share[o][t]) for t in kept), o) for o in groups if o not in (None, source)]
            terms = [(mine[t] - share[None][t], t) for t in kept if groups[source][t] and mine[t] > share[None][t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(found[:most], 1)}
    return out


@pytest.fixture(scope="module")
def made():
    """Made-up documents of skewed sources, with null and empty values."""
    rng = random.Random(7)
    words = [a + b for a in ("ba", "Ka", "lo", "Éa", "zu") for b in ("ri", "so", "ÉN", "x", "to", "mme")]
    rows = []
    for k in range(900):
        source = rng.choice(["s1"] * 5 + ["s2", "s3", "ş4", None, ""])
        pool = words if source == "s1" else words[len(source or "") * 5 :]
        text = rng.choice([" ", "-", "7"]).join(rng.choices(pool, k=rng.randint(0, 12)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source))
    return rows + [(None, "fr", "s1"), ("", "fr", "s2"), ("alone", "it", "s1"), (None, None, None)] + [rows[5]] * 40


@pytest.mark.parametrize("least,top,together", [(30, 50, 100_000), (3, 4, 20)])
def test_equals_the_definition(spark, made, monkeypatch, least, top, together):
    monkeypatch.setattr(D, "CELLS_TOGETHER", together)
    frame = spark.createDataFrame([(k, *r, 1, "v", 2, "t") for k, r in enumerate(made)], SCHEMA)
    got = [tuple(r) for r in D.source_divergence(frame, least, top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(made, least, top)


def test_empty_table(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("height,width,cells", [(70, 900, 400), (3, 5000, 9), (40, 10, 0), (1, 1, 1), (33, 0, 0)])
def test_quadtree_distances_equal_those_of_the_whole_matrix(height, width, cells):
    rng = np.random.default_rng(height)
    empty = rng.integers(1, 9, height)
    whole = np.repeat(empty[:, None], width, axis=1)
    places = rng.choice(height * width, cells, replace=False) if cells else np.array([], dtype=np.int64)
    rows, columns, values = places // max(1, width), places % max(1, width), rng.integers(1, 10**9, cells)
    whole[rows, columns] = values
    found = {}
    for a, b, apart in D.QuadTree(rows, columns, values, empty, width).distances():
        found |= {(a + i, b + j): int(v) for (i, j), v in np.ndenumerate(apart)}
    for i, j in combinations(range(height), 2):
        assert found[i, j] == np.abs(whole[i] - whole[j]).sum()


def test_shares_beyond_64_bits_stay_exact(spark, monkeypatch):
    """Counts of a trillion, as a large corpus has them."""
    rows = [("x", s, t, n, 50) for s, t, n in (("a", "the", 10**12), ("a", "of", 3), ("b", "the", 7), ("b", "of", 10**12 + 1))]
    counts = spark.createDataFrame(rows, "lang string, source string, term string, n long, documents long")
    monkeypatch.setattr(D, "term_counts", lambda docs: docs)
    got = {(r.source, r.part): r.value for r in D.source_divergence(counts).collect()}
    share = lambda n, total: 1 + D.SCALE * (n + 5) // (total + 10)
    a, b = 10**12 + 3, 10**12 + 8
    expected = abs(share(10**12, a) - share(7, b)) + abs(share(3, a) - share(10**12 + 1, b))
    assert got["a", "pair"] == got["b", "pair"] == expected
