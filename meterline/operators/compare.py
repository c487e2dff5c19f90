"""Comparing two versions of a keyed result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a difference report.
DIFFERENCE_COLUMNS = ["table_name", "window_start", "dimension", "issue", "stream_trips", "batch_trips"]


def _same(a: Column, b: Column, dtype: T.DataType, rel: float) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)) + F.lit(1e-12)
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))
    return a.eqNullSafe(b)


def keyed_differences(
    stream: DataFrame, batch: DataFrame, key: list[str] | tuple[str, ...], table_name: str, rel: float = 1e-9
) -> DataFrame:
    """Keys whose rows differ between ``stream`` and ``batch``.

    A key present on one side only is ``missing from stream`` or ``missing
    from batch``; a key on both sides whose values differ (doubles within a
    relative ``rel``, since sums of doubles depend on order) is ``values
    differ``. Both inputs are aggregated tables (one row per key), joined
    with one keyed shuffle. ``dimension`` is the key without
    ``window_start``, as text.
    """
    key = list(key)
    values = [f for f in stream.schema.fields if f.name not in key]
    s = stream.select(*key, *[F.col(f.name).alias(f"s_{f.name}") for f in values], F.lit(True).alias("_in_s"))
    b = batch.select(*key, *[F.col(f.name).alias(f"b_{f.name}") for f in values], F.lit(True).alias("_in_b"))
    joined = s.join(b, key, "full")
    same = F.lit(True)
    for f in values:
        same = same & _same(F.col(f"s_{f.name}"), F.col(f"b_{f.name}"), f.dataType, rel)
    issue = (
        F.when(F.col("_in_s").isNull(), F.lit("missing from stream"))
        .when(F.col("_in_b").isNull(), F.lit("missing from batch"))
        .when(~same, F.lit("values differ"))
    )
    dims = [F.col(c).cast("string") for c in key if c != "window_start"]
    return (
        joined.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            "window_start",
            F.concat_ws("|", *dims).alias("dimension"),
            "issue",
            F.col("s_total_trips").cast("bigint").alias("stream_trips"),
            F.col("b_total_trips").cast("bigint").alias("batch_trips"),
        )
    )
