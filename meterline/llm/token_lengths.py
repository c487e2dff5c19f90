"""Token counts of a corpus for every context limit, from its exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.byte_pair import encoder, vocabulary_path
from meterline.llm.storage import stored, text_table
from meterline.tables import read_table

#: Lengths in one range of the running sums.
RANGE = 4096


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents by encoded length: ``n_tokens``, ``n_docs``.

    Null and empty texts have length 0. Repeated rows count each time. An
    empty table gives no rows.
    """
    path = vocabulary_path(tokenizer)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        for batch in batches:
            lengths = pd.Series([len(encode(t)) // 4 for t in batch["text"]], dtype="int64")
            found = lengths.value_counts()
            yield pd.DataFrame({"n_tokens": found.index, "n_docs": found.to_numpy()})

    return (
        text_table(docs).select("text").mapInPandas(counted, "n_tokens long, n_docs long")
        .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )


def limit_totals(histogram: DataFrame) -> DataFrame:
    """For every occurring length taken as context limit, what the corpus holds.

    ``n_docs``: documents of exactly that length; ``docs_longer``: documents
    that the limit truncates; ``share_within``: share of documents that fit,
    so the p-quantile is the first limit with ``share_within >= p``;
    ``tokens_within``: tokens of the documents that fit; ``tokens_truncated``:
    tokens left when every document is cut at the limit; ``tokens_total``: all.
    Between two occurring lengths L and M the truncated total grows by
    ``docs_longer`` of L for each token.
    """
    # Running sums in ranges of lengths, then over the ranges: no task sees all lengths.
    ranged = histogram.select("n_tokens", "n_docs", F.floor(F.col("n_tokens") / RANGE).alias("part"))
    parts = ranged.groupBy("part").agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")
    )
    every = Window.orderBy("part")
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select(
        "part",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(whole).alias("docs_total"),
        F.sum("tokens").over(whole).alias("tokens_total"),
    )
    inside = Window.partitionBy("part").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("docs_before") + F.sum("n_docs").over(inside)
    tokens = F.col("tokens_before") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(inside)
    longer = F.col("docs_total") - within
    return ranged.join(parts, "part").select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        longer.alias("docs_longer"),
        (within / F.col("docs_total")).alias("share_within"),
        tokens.alias("tokens_within"),
        (tokens + longer * F.col("n_tokens")).alias("tokens_truncated"),
        "tokens_total",
    )


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of ``documents`` for every context limit."""
    return limit_totals(stored(length_histogram(read_table(spark, tables_dir, "documents")), "lengths"))
