"""How far apart the sources of a language are in the words they use.

Every source is a smoothed distribution over its language's frequent terms.
The audit gives the distance between every two sources of a language, and the
terms that each source uses more than its language does. All figures are exact
integers, in parts of ``SCALE``.

The counts form a matrix of sources and terms, most of it zero. A quadtree that
splits both sides keeps only quadrants with a count in them. Two sources are
compared by walking their quadrants together: where both are empty, every term
differs by the same amount, so only their number matters; counts are looked at
only in the small quadrants at the bottom.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.llm.storage import limit_batches, stored
from meterline.tables import read_table

SCALE = 1_000_000_000
#: Occurrences added to every term of every source.
ADDED = 5
#: Documents of a language that a term must occur in to be compared.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50

#: Terms that a task counts before it passes them on.
COUNTED_TOGETHER = 200_000
#: Counts that one task compares, about.
CELLS_TOGETHER = 100_000
#: Quadrants are split into SPLIT x SPLIT, down to LEAF rows and columns.
SPLIT, LEAF = 4, 32

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source, summed within the task.

    Every group also has a row for the empty term, with zeros.
    """
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pd.DataFrame:
        groups = list(uses)
        terms = [t for group in groups for t in uses[group]]
        sizes = [len(uses[group]) for group in groups]
        found = pd.DataFrame({
            "lang": np.repeat(np.array([lang for lang, _ in groups], dtype=object), sizes),
            "source": np.repeat(np.array([source for _, source in groups], dtype=object), sizes),
            # No term holds a line break, so all are decoded at once.
            "term": b"\n".join(terms).decode("utf-8").split("\n"),
            "n": np.fromiter(chain.from_iterable(uses[group].values() for group in groups), np.int64, len(terms)),
            "documents": np.fromiter(chain.from_iterable(map(holders[group].__getitem__, uses[group]) for group in groups), np.int64, len(terms)),
        })
        uses.clear()
        holders.clear()
        return found

    held = 0
    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
            terms = _TERM.findall(text.encode("utf-8", "replace").translate(_LOWER))
            group = uses[lang, source]
            before = len(group)
            group[b""] += 0
            group.update(terms)
            holders[lang, source].update(set(terms))
            held += len(group) - before
            if held > COUNTED_TOGETHER:
                yield counted()
                held = 0
    if uses:
        yield counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n, documents of ``docs`` (text, lang, source; null is empty)."""
    limit_batches(docs.sparkSession)
    texts = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = texts.mapInPandas(_term_counts, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


class QuadTree:
    """The non-empty quadrants of a matrix given by its non-zero cells.

    ``empty`` holds, for every row, the value of its other cells.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, empty: np.ndarray, width: int):
        self.empty, self.width = empty, width
        self.sizes = [LEAF]
        while self.sizes[-1] < max(len(empty), width):
            self.sizes.append(self.sizes[-1] * SPLIT)
        self.filled = [set(zip((rows // s).tolist(), (columns // s).tolist())) for s in self.sizes]
        order = np.lexsort((columns // LEAF, rows // LEAF))
        rows, columns, values = rows[order], columns[order], values[order]
        edges = np.flatnonzero(np.diff(rows // LEAF) | np.diff(columns // LEAF)) + 1
        starts = [0, *edges.tolist()] if len(rows) else []
        self.leaves = {
            (int(rows[a] // LEAF), int(columns[a] // LEAF)): (rows[a:b] % LEAF, columns[a:b] % LEAF, values[a:b])
            for a, b in zip(starts, [*starts[1:], len(rows)])
        }

    def _leaf(self, row: int, column: int) -> np.ndarray:
        empty = self.empty[row * LEAF : (row + 1) * LEAF]
        block = np.repeat(empty[:, None], min(LEAF, self.width - column * LEAF), axis=1)
        if (row, column) in self.leaves:
            r, c, v = self.leaves[row, column]
            block[r, c] = v
        return block

    def distances(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """For every two blocks of LEAF rows: their first rows and the rows' summed absolute differences."""
        blocks = range(-(-len(self.empty) // LEAF))
        for a in blocks:
            for b in blocks[a:]:
                both_empty, total = self._walk(len(self.sizes) - 1, a, b, 0)
                apart = np.abs(self.empty[a * LEAF : (a + 1) * LEAF, None] - self.empty[None, b * LEAF : (b + 1) * LEAF])
                yield a * LEAF, b * LEAF, both_empty * apart + total

    def _walk(self, level: int, a: int, b: int, column: int) -> tuple[int, np.ndarray | int]:
        """(columns empty in both row blocks, differences in all others) below one quadrant."""
        size = self.sizes[level]
        width = min(size, self.width - column * size)
        if width <= 0:
            return 0, 0
        scale = size // LEAF
        if (a // scale, column) not in self.filled[level] and (b // scale, column) not in self.filled[level]:
            return width, 0
        if level == 0:
            return 0, np.abs(self._leaf(a, column)[:, None, :] - self._leaf(b, column)[None, :, :]).sum(axis=2)
        parts = [self._walk(level - 1, a, b, column * SPLIT + k) for k in range(SPLIT)]
        return sum(p[0] for p in parts), sum(p[1] for p in parts)


def _block_distances(key: tuple[str, int], cells: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over one block of its terms.

    Rows without a term name the sources, with the share of a term they lack.
    """
    sources = cells[cells["term"].isna()].sort_values(["share", "source"], ignore_index=True)
    cells = cells[cells["term"].notna()]
    # Frequent terms first and large sources first, so that empty quadrants are large.
    columns = {t: k for k, t in enumerate(cells["term"].value_counts().index)}
    rows = {s: k for k, s in enumerate(sources["source"])}
    tree = QuadTree(
        cells["source"].map(rows).to_numpy(np.int64), cells["term"].map(columns).to_numpy(np.int64),
        cells["share"].to_numpy(np.int64), sources["share"].to_numpy(np.int64), len(columns),
    )
    names, found = sources["source"].to_numpy(), []
    for a, b, apart in tree.distances():
        i, j = np.indices(apart.shape)
        i, j = i.ravel() + a, j.ravel() + b
        once = i < j
        found.append(pd.DataFrame({"source": names[i[once]], "item": names[j[once]], "value": apart.ravel()[once]}))
    return pd.concat(found).assign(lang=key[0])[["lang", "source", "item", "value"]]


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between sources, and each source's telling terms, by language.

    ``docs`` has text, lang and source; null is read as an empty text, language
    or source. Returns lang, source, part, item, value, rank. In part ``pair``
    an item is another source of the language and the value their summed
    difference over the language's frequent terms; in part ``term`` it is one
    of the ``top_terms`` terms that the source uses most beyond its language.
    Ties rank by item. A language with one source has no pairs, one without
    frequent terms only zeros, and an empty table gives no rows.
    """
    everywhere = Window.partitionBy("lang", "term")
    counts = term_counts(docs).select(
        "lang", "source", "term", "n", F.sum("n").over(everywhere).alias("in_lang"), F.sum("documents").over(everywhere).alias("documents")
    )
    # The empty term keeps sources without any frequent term.
    counts = stored(counts.filter((F.col("documents") >= least_documents) | (F.col("term") == "")).drop("documents"), "kept-counts")
    cells = counts.filter("term != ''")
    terms = cells.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total")
    )
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("term") != "").alias("in_source"))
    sources = sources.withColumn("cells", F.sum("in_source").over(Window.partitionBy("lang"))).join(terms, "lang", "left").na.fill(0)
    sources = stored(sources.withColumn("blocks", F.ceil(F.col("cells") / CELLS_TOGETHER + F.lit(0.5)).cast("int")), "sources")

    def share(n: str, total: str) -> Column:
        # Decimals, because counts times SCALE may need more than 64 bits.
        return F.expr(
            f"1 + (cast({n} + {ADDED} as decimal(20, 0)) * {SCALE}) div cast({total} + {ADDED} * terms as decimal(20, 0))"
        )

    shares = cells.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", share("n", "total").alias("share"), share("in_lang", "lang_total").alias("lang_share")
    )
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    absent = F.when(F.col("terms") > 0, share("0", "total")).otherwise(F.lit(0)).alias("share")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    compared = shares.select("lang", block, "source", "term", "share").unionByName(
        sources.select("lang", every_block, "source", F.lit(None).cast("string").alias("term"), absent)
    )
    apart = compared.groupBy("lang", "block").applyInPandas(_block_distances, "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = apart.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.*", F.lit("pair").alias("part"), "value")
    terms = shares.filter("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(best_first)) for part in (pairs, terms)]
    both = ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
    return both.select("lang", "source", "part", "item", "value", "rank")


def corpus_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the whole table ``documents``."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
