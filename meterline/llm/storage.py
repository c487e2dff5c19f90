"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.session import run_folder

#: Text that goes to a Python worker at once: thousands of long texts would fill its memory.
BATCH_BYTES = "8m"


def limit_batches(spark: SparkSession) -> None:
    """Bound the batches of rows that this session sends to Python workers by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later reads start from the written files, so they see the same rows
    whatever happens to the executors that computed them.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_table(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``: other columns can't clash."""
    limit_batches(df.sparkSession)
    return df.select(df[id_col].alias("doc_id"), df[text_col].alias("text"))
