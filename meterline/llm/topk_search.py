"""Exact top-k inner-product search that skips blocks of rows by their bounds.

Rows lie in blocks of neighbouring ids. For each query, the components' maxima
(minima where the query is negative) of a block sum up to a score that no row
of it exceeds. Blocks are read in the order of that bound until it falls below
the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import limit_batches, stored
from meterline.tables import read_table

BLOCK_ROWS = 512
#: Blocks that one task holds at a time, while the queries pass by.
SHELF_BLOCKS = 32
QUANTISED = 256


def vector_blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` (id, vector array<long>) as blocks: width, ids, data.

    A block holds vectors of one width, in the order of their ids.
    """
    spread = vectors.repartitionByRange("id", F.xxhash64("vector")).sortWithinPartitions("id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(same), rows):
                    some = same.iloc[at : at + rows]
                    data = np.stack([np.asarray(v, dtype="<i8") for v in some["vector"]])
                    yield pd.DataFrame({"width": [width], "ids": [some["id"].to_numpy("<i8").tobytes()], "data": [data.tobytes()]})

    return spread.mapInPandas(cut, "width int, ids binary, data binary")


def _arrays(block) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block.ids, dtype="<i8")
    return ids, np.frombuffer(block.data, dtype="<i8").reshape(len(ids), block.width)


def extremes(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The largest and the smallest value of every component in each block."""
    return tuple(np.stack([f(data, axis=0) for _, data in blocks]) for f in (np.max, np.min))


def search_blocks(queries: tuple[np.ndarray, np.ndarray], blocks: list[tuple[np.ndarray, np.ndarray]], k: int, limits=None):
    """(query id, row id, score) of each query's k best rows, and the number of blocks read.

    ``limits`` are the blocks' ``extremes``, if known.
    """
    high, low = limits or extremes(blocks)
    bounds = np.maximum(queries[1], 0) @ high.T + np.minimum(queries[1], 0) @ low.T
    found, read = [], 0
    for query_id, query, bound in zip(*queries, bounds):
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            read += 1
            ids, data = blocks[b]
            scores, other = data @ query, ids != query_id
            ids, scores = np.concatenate((best_ids, ids[other])), np.concatenate((best, scores[other]))
            top = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[top], scores[top]
        found += zip([query_id] * len(best), best_ids.tolist(), best.tolist())
    return found, read


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, id and score of the ``k`` rows with the highest inner products.

    Both tables have ``id`` and ``vector`` (array<long>, products within 64
    bits). Rows with the query's own id are left out; ties go to the smaller
    id; fewer rows give fewer results. Only vectors of equal width are
    compared. Repeated rows can each be found; of queries that share an id,
    the smallest vector asks. Null vectors take no part.
    """
    usable = "id is not null and vector is not null"
    limit_batches(vectors.sparkSession)
    blocks = stored(vector_blocks(vectors.filter(usable).select("id", "vector")), "blocks")
    asked = vector_blocks(queries.filter(usable).groupBy("id").agg(F.min("vector").alias("vector")))
    # Each block goes to one shelf; only the queries are copied, to every shelf.
    shelves = max(1, -(-blocks.count() // SHELF_BLOCKS))
    own = F.pmod(F.xxhash64("ids"), F.lit(shelves))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long")))
    rows = blocks.select("width", own.alias("shelf"), F.lit(False).alias("asks"), "ids", "data").union(
        asked.select("width", every.alias("shelf"), F.lit(True).alias("asks"), "ids", "data")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A shelf's blocks come first, then its queries, a batch at a time.
        at, held, limits = None, [], None
        for batch in batches:
            found = []
            for row in batch.itertuples():
                if at != (row.width, row.shelf):
                    at, held, limits = (row.width, row.shelf), [], None
                if not row.asks:
                    held.append(_arrays(row))
                elif held:
                    limits = limits or extremes(held)
                    found += search_blocks(_arrays(row), held, k, limits)[0]
            yield pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    shelf = ["width", "shelf"]
    # A number of its own: Spark would join small partitions, but each is much work.
    found = rows.repartition(shelves, *shelf).sortWithinPartitions(*shelf, "asks").mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches in ``embeddings`` of each vector whose id is divisible by ``every``."""
    rows = read_table(spark, tables_dir, "embeddings")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(QUANTISED * x.cast("double")))
    vectors = rows.filter(F.col("embedding").isNotNull() & ~bad).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k(vectors, vectors.filter(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
