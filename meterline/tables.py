"""Access to the project's tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.order import spread_key
from meterline.session import run_folder, use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions it holds (dynamic partition overwrite); others stay as they are."""
    (
        df.repartitionByRange(*spread_key(df, *partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back,
    for rows that a job uses several times.

    With ``by``, each value of that column has a folder of its own, so a filter on
    the column reads only its rows. Spark splits a value with many rows over several tasks.
    """
    path = run_folder(df.sparkSession, label)
    if by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
