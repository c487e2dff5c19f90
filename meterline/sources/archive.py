"""The enriched trip archive: Parquet by ``event_date``, then by write.

A stream adds one folder per batch to the dates that the batch holds. Rebuilding
or merging a date adds a folder that stands for all before it (see
``meterline.writes``). Only the folders of the dates that a reader wants are listed.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import rules as R
from meterline.functions.order import spread_key
from meterline.operators.enrich import enrich_trips
from meterline.schemas import ENRICHED_COLUMNS
from meterline.session import list_dirs
from meterline.writes import live_writes, next_state, write_name


def run_archive(
    spark: SparkSession,
    source: str,
    zones: DataFrame | None,
    root: str,
    *,
    rules: R.TripRules = R.CURRENT,
    unique: bool = False,
) -> None:
    """Archive everything that has arrived at ``source``, then stop.

    The archive is ``root/archive`` and the query's checkpoint
    ``root/checkpoints/archive``; a rerun appends only new messages. With
    ``unique``, a trip that was sent several times is archived once.
    """
    from meterline.streaming.pipeline import await_all, enriched_stream, start_archive

    enriched = enriched_stream(spark, source, zones, rules)
    query = start_archive(
        enriched,
        f"{root}/archive",
        f"{root}/checkpoints/archive",
        trigger={"availableNow": True},
        append=append_unique_batch if unique else _append_decoded_batch,
    )
    await_all([query])


def _write(enriched: DataFrame, path: str, write: str) -> None:
    rows = enriched.select(*ENRICHED_COLUMNS)
    # Range partitioning on the date and a row hash: a busy date is written
    # by several tasks, each task writes few dates. Only the folders of this
    # write are replaced.
    _save(rows.repartitionByRange(*spread_key(rows, "event_date")), path, write)


def _save(rows: DataFrame, path: str, write: str) -> None:
    (
        rows.withColumn("write", F.lit(write))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "write")
        .parquet(path.rstrip("/"))
    )


def append_batch(enriched: DataFrame, path: str, batch_id: int) -> None:
    """Add one micro-batch of enriched trips; a retried batch replaces its own rows."""
    _write(enriched, path, write_name(batch_id + 1))


def _append_decoded_batch(enriched: DataFrame, path: str, batch_id: int) -> None:
    """``append_batch`` for trips straight from their messages.

    The write looks at its rows twice, first for the ranges of dates. Kept in
    between, they are decoded once.
    """
    enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_batch(enriched, path, batch_id)
    finally:
        enriched.unpersist()


def _apart_from_arrival(rows: DataFrame) -> Column:
    """Everything about a trip but its broker time, as one comparable value.

    Inside a struct, null equals null and NaN equals NaN, in groups and in joins.
    """
    return F.struct(*[F.col(c) for c in ENRICHED_COLUMNS if c != "kafka_timestamp"])


def _unique(rows: DataFrame) -> DataFrame:
    """Each trip once, as ``trip`` and its earliest ``kafka_timestamp``."""
    return rows.groupBy(_apart_from_arrival(rows).alias("trip")).agg(F.min("kafka_timestamp").alias("kafka_timestamp"))


def append_unique_batch(enriched: DataFrame, path: str, batch_id: int) -> None:
    """Add the trips of one micro-batch that the archive doesn't hold yet.

    Copies share their event date, so only the batch's dates are read. A copy
    is written only if it reached the broker before the archived one; readers
    keep the earliest (``read_unique_archive``). A retried batch ignores what
    it wrote before, so it writes the same rows again.
    """
    spark = enriched.sparkSession
    write = write_name(batch_id + 1)
    enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [str(r.event_date) for r in enriched.select("event_date").distinct().collect()]
        held = {
            day: live_writes([w for w in date_writes(spark, path, day) if w < write]) for day in days
        }
        new = _unique(enriched)
        folders = [f"{path}/event_date={day}/write={w}" for day, writes in held.items() for w in writes]
        if folders:
            before = _unique(_read_folders(spark, path, folders)).withColumnRenamed("kafka_timestamp", "_before")
            known = (new["trip"] == before["trip"]) & (before["_before"] <= new["kafka_timestamp"])
            new = new.join(before, known, "left_anti")
        if days:
            _write(new.select("trip.*", "kafka_timestamp"), path, write)
    finally:
        enriched.unpersist()


def read_unique_archive(
    spark: SparkSession, path: str, *, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Trips that ``append_unique_batch`` archived, each once with its earliest broker time."""
    rows = _unique(read_archive(spark, path, start=start, end=end))
    return rows.select("trip.*", "kafka_timestamp").select(*ENRICHED_COLUMNS)


def archived_dates(spark: SparkSession, path: str, start: date | None = None, end: date | None = None) -> list[str]:
    """Dates in the archive, optionally only those in [start, end], as text."""
    days = [n.removeprefix("event_date=") for n in list_dirs(spark, path) if n.startswith("event_date=")]
    return sorted(d for d in days if (not start or d >= start.isoformat()) and (not end or d <= end.isoformat()))


def date_writes(spark: SparkSession, path: str, day: str) -> list[str]:
    """All writes of one date."""
    return [n.removeprefix("write=") for n in list_dirs(spark, f"{path}/event_date={day}") if n.startswith("write=")]


def write_archive(enriched: DataFrame, path: str) -> None:
    """Rebuild the dates that ``enriched`` holds; all other dates stay."""
    spark = enriched.sparkSession
    writes = {w for day in archived_dates(spark, path) for w in date_writes(spark, path, day)}
    _write(enriched, path, next_state(list(writes)))


def read_archive(
    spark: SparkSession, path: str, *, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Archived trips, optionally only event dates in [start, end].

    Only the folders of matching dates are listed for files and read.
    """
    path = path.rstrip("/")
    rows = _read_folders(spark, path, _live_folders(spark, path, archived_dates(spark, path, start, end)))
    for bound, within in ((start, F.col("event_date") >= F.lit(start)), (end, F.col("event_date") <= F.lit(end))):
        rows = rows if bound is None else rows.filter(within)
    return rows


def _live_folders(spark: SparkSession, path: str, days: list[str]) -> list[str]:
    return [f"{path}/event_date={day}/write={w}" for day in days for w in live_writes(date_writes(spark, path, day))]


def date_files(spark: SparkSession, path: str) -> DataFrame:
    """Per event date: its trips, their revenue, and the data files that hold them."""
    rows = read_archive(spark, path).select("event_date", "total_amount", F.input_file_name().alias("file"))
    files = rows.groupBy("event_date", "file").agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    return files.groupBy("event_date").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("total_revenue"), F.count("*").alias("files")
    )


def merge_dates(spark: SparkSession, path: str, max_bytes: int = 128 * 1024 * 1024) -> list[str]:
    """Rewrite each date that has several data files as one, or as a few of about ``max_bytes``.

    A merged date replaces its earlier writes at once, when its folder appears.
    So a merge that is cut short loses and repeats nothing, and a stream can go
    on appending. Returns the merged dates.
    """
    path = path.rstrip("/")
    days = archived_dates(spark, path)
    folders = _live_folders(spark, path, days)
    if not folders:
        return []
    files = spark.read.option("basePath", path).parquet(*folders).select(
        F.col("event_date").cast("string"), "_metadata.file_path", "_metadata.file_size"
    )
    sizes = files.distinct().groupBy("event_date").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    # One row per date; files of dates that only ever fill whole files stay as they are.
    parts = {
        r.event_date: max(1, -(-r.bytes // max_bytes)) for r in sizes.collect() if r.files > -(-r.bytes // max_bytes)
    }
    if not parts:
        return []
    writes = [w for day in parts for w in date_writes(spark, path, day)]
    many = spark.createDataFrame(list(parts.items()), "day string, parts long")
    rows = _read_folders(spark, path, _live_folders(spark, path, sorted(parts)))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in ENRICHED_COLUMNS]), F.col("parts"))
    spread = rows.join(many, F.col("event_date").cast("string") == F.col("day")).repartition("event_date", part)
    _save(spread.select(*ENRICHED_COLUMNS), path, next_state(writes))
    return sorted(parts)


def _read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    empty = enrich_trips(spark.createDataFrame([], _parsed_schema()), None).select(*ENRICHED_COLUMNS)
    if not folders:
        return empty
    df = spark.read.schema(empty.schema).option("basePath", path).parquet(*folders)
    return df.select(*ENRICHED_COLUMNS)


def _parsed_schema():
    from pyspark.sql import types as T

    from meterline.schemas import TRIP_SCHEMA

    return T.StructType(list(TRIP_SCHEMA.fields) + [T.StructField("kafka_timestamp", T.TimestampType(), True)])
