"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, score double, length int, print string"


def docs(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents with extra columns whose names clash with those that operators use."""
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, None, 0.5, 7, "x") for i, t in zip(ids, texts)], DOCS)
