"""A copy of the trip topic that outlives the broker's retention.

Every record is kept as it is, readable or not. Topic, partition and offset
name a record, so copies of it are kept once, however far apart they arrive.
The copy is Parquet, one folder for each batch that the stream read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schemas import MESSAGE_SCHEMA
from meterline.session import list_dirs, path_exists
from meterline.sources.messages import read_messages

RECORD_KEY = ["topic", "partition", "offset"]


def _offsets_of(records: DataFrame) -> Column:
    """Whether a record lies in the offsets that ``records`` span in its partition.

    One range for each partition of the topic. They reach the scan of the
    copy, which skips the files of other offsets: nearly all of them, as a
    batch mostly follows what was saved before.
    """
    spans = records.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    inside = [
        F.col("topic").eqNullSafe(F.lit(s.topic))
        & F.col("partition").eqNullSafe(F.lit(s.partition))
        & (F.col("offset").isNull() | F.col("offset").between(s.low, s.high))
        for s in spans.collect()
    ]
    return reduce(Column.__or__, inside, F.lit(False))


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The folders of all finished batches by number."""
    names = [n for n in list_dirs(spark, path) if n.startswith("batch=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return {int(n.removeprefix("batch=")): f"{path}/{n}" for n in names}


def save_batch(records: DataFrame, path: str, batch_id: int) -> None:
    """Save the records that no earlier batch did; a retried batch replaces its own folder."""
    spark = records.sparkSession
    # Should copies differ, the least is taken, whatever their order.
    content = F.min(F.struct("timestamp", "key", "value")).alias("content")
    new = records.groupBy(*RECORD_KEY).agg(content).select(*RECORD_KEY, "content.*")
    earlier = [folder for number, folder in _batches(spark, path).items() if number < batch_id]
    if earlier:
        saved = spark.read.schema(MESSAGE_SCHEMA).parquet(*earlier).filter(_offsets_of(records)).select(*RECORD_KEY)
        new = new.join(saved, [new[c].eqNullSafe(saved[c]) for c in RECORD_KEY], "left_anti")
    new.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def back_up_topic(spark: SparkSession, source: str, root: str, **source_options) -> None:
    """Save every record that has arrived at ``source`` since the last run, then stop.

    The copy is ``root/backup`` and the stream's checkpoint
    ``root/checkpoints/backup``. A write that fails fails the run, and the next
    run reads its records again. ``source_options`` are those of ``read_messages``.
    """
    records = read_messages(spark, source, streaming=True, **source_options).select(*MESSAGE_SCHEMA.fieldNames())
    query = (
        records.writeStream.foreachBatch(lambda batch, batch_id: save_batch(batch, f"{root}/backup", batch_id))
        .option("checkpointLocation", f"{root}/checkpoints/backup")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def restore_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records as saved under ``root``, in the broker's columns."""
    folders = _batches(spark, f"{root}/backup").values()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], MESSAGE_SCHEMA)
