"""Streaming and incremental runs of the enrichment and metric jobs.

The same DataFrame functions serve batch and streaming input; this module
adds the sources, watermarks, triggers, checkpoints and sinks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline import rules as R
from meterline.operators.enrich import enrich_trips
from meterline.operators.metrics import FAMILIES, RESULT_TABLES, measured_columns
from meterline.schemas import TRIP_SCHEMA
from meterline.session import make_empty_file, path_exists
from meterline.sources import archive
from meterline.sources.messages import backfill_slices, parse_trips, read_messages
from meterline.streaming.keyed_table import KeyedTable, keyed_table_for


def enriched_stream(
    spark: SparkSession,
    source: str | list[str],
    zones: DataFrame | None,
    rules: R.TripRules = R.CURRENT,
    *,
    watermark: str | None = "rule",
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """Streaming enriched trips from the topic at ``source`` (or from several, together).

    ``watermark="rule"`` applies the rule set's delay after cleaning (2 hours
    for the current rules); ``None`` keeps every late trip, as the daily
    incremental run does.
    """
    topics = [
        read_messages(
            spark,
            topic,
            streaming=True,
            starting=starting,
            kafka_options=kafka_options,
            max_files_per_trigger=max_files_per_trigger,
        )
        for topic in ([source] if isinstance(source, str) else source)
    ]
    raw = reduce(DataFrame.unionByName, topics)
    delay = rules.watermark if watermark == "rule" else watermark
    return enrich_trips(parse_trips(raw), zones, rules, watermark=delay)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


@contextmanager
def _few_state_partitions(spark: SparkSession, key: list[str]) -> Iterator[None]:
    """A stream started inside keeps its state in one partition per core at most.

    Every batch opens and saves each state partition, even one without rows, and
    each table has a state. Its size follows the windows and keys, not the trips, so
    the shuffle partitions that suit a large input are far too many. Tables without
    zones have only a few groups per window and take a quarter.
    """
    partitions = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(partitions)
    cores = spark.sparkContext.defaultParallelism
    most = cores if "pickup_zone" in key else max(1, cores // 4)
    spark.conf.set(partitions, str(min(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(partitions, usual)


@contextmanager
def small_read_tasks(spark: SparkSession) -> Iterator[None]:
    """Files read inside are spread over several tasks per core.

    By default Spark packs them into about one task per core. A slice lies in a few
    neighbouring files, so most of it would fall to a few of these tasks; and where a
    few tasks are left over, most cores wait for them.
    """
    least = "spark.sql.files.minPartitionNum"
    usual = spark.conf.get(least, None)
    spark.conf.set(least, str(max(int(usual or 1), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(least)
        else:
            spark.conf.set(least, usual)


def start_aggregate(
    aggregate: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` current: update mode, each changed group upserted."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with _few_state_partitions(aggregate.sparkSession, table.key):
        return _trigger(writer, trigger).start()


def start_archive(
    enriched: DataFrame,
    path: str,
    checkpoint: str,
    *,
    every: str = "30 seconds",
    trigger: dict | None = None,
    append: Callable[[DataFrame, str, int], None] = archive.append_batch,
) -> StreamingQuery:
    """Append kept trips to the archive; a retried batch replaces its own rows."""
    writer = (
        enriched.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: append(batch, path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger or {"processingTime": every}).start()


def table_aggregate(enriched: DataFrame, table: str) -> tuple[DataFrame, tuple[str, ...]]:
    """The rows and key of a result table or of an earlier job's table."""
    if table in RESULT_TABLES:
        family, grain = RESULT_TABLES[table]
        return FAMILIES[family].build(enriched, grain), FAMILIES[family].key
    return FAMILIES[table].build(enriched), FAMILIES[table].key


def open_table(spark: SparkSession, root: str, table: str) -> KeyedTable:
    """The stored result table ``table`` of a pipeline or incremental run under ``root``."""
    trips = T.StructType([*TRIP_SCHEMA.fields, T.StructField("kafka_timestamp", T.TimestampType(), True)])
    rules = R.CURRENT if table in RESULT_TABLES else R.LEGACY
    rows, key = table_aggregate(enrich_trips(spark.createDataFrame([], trips), None, rules), table)
    return keyed_table_for(rows, f"{root}/tables/{table}", key)


def start_result_table(
    enriched: DataFrame,
    table: str,
    root: str,
    *,
    trigger: dict | None = None,
    build: Callable[[DataFrame], DataFrame] | None = None,
    key: list[str] | tuple[str, ...] | None = None,
) -> tuple[StreamingQuery, KeyedTable]:
    """Start the upsert query of one result table under ``root``.

    The table lives in ``root/tables/<table>`` and its checkpoint in
    ``root/checkpoints/<table>``. ``build`` and ``key`` override the
    registered aggregate for custom tables.
    """
    if build is None:
        aggregate, key = table_aggregate(enriched, table)
    else:
        aggregate = build(enriched)
    kt = keyed_table_for(aggregate, f"{root}/tables/{table}", key)
    query = start_aggregate(
        aggregate, kt, f"{root}/checkpoints/{table}", trigger=trigger, query_name=None
    )
    return query, kt


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; the first to fail is raised while the others still run."""
    waiting = list(queries)
    while waiting:
        for query in waiting:
            query.awaitTermination(0.2)
        waiting = [q for q in waiting if q.isActive]


def run_available(
    spark: SparkSession,
    source: str,
    zones: DataFrame | None,
    tables: list[str],
    root: str,
    *,
    rules: R.TripRules = R.CURRENT,
    watermark: str | None = "rule",
    **source_options,
) -> dict[str, KeyedTable]:
    """Process what has arrived at ``source`` into ``tables``, then stop.

    One available-now query per table, each with its own checkpoint under
    ``root``; a rerun reads only records not consumed before, and a run with
    no new records changes nothing. With ``watermark=None`` (the daily
    tables) every kept trip counts however late. ``source_options`` are those
    of ``enriched_stream``: Kafka options and the files taken per batch.
    """
    started = []
    out = {}
    for table in tables:
        enriched = enriched_stream(spark, source, zones, rules, watermark=watermark, **source_options)
        q, kt = start_result_table(enriched, table, root, trigger={"availableNow": True})
        started.append(q)
        out[table] = kt
    await_all(started)
    return out


# Tables of the continuous pipeline and of the daily incremental run.
STREAM_TABLES = [
    "zone_performance_30m",
    "zone_performance_1h",
    "global_kpis_30m",
    "global_kpis_1h",
    "peak_analysis_30m",
    "payment_analysis_30m",
    "zone_performance_5m",
    "global_kpis_5m",
    "peak_analysis_15m",
    "payment_analysis_15m",
]
LEGACY_TABLES = ["demand_dynamics", "operational_efficiency", "rider_behavior"]
DAILY_TABLES = ["zone_performance_1d", "global_kpis_1d", "peak_analysis_1d", "payment_analysis_1d"]


WEEK_SECONDS = 7 * 24 * 3600

#: Messages in one file of a replayed slice: the decoding tasks share whole files.
SLICE_FILE_ROWS = 50_000

#: Slices that a task writes at the same time; if it meets more, it sorts the rest.
OPEN_SLICES = 32


def start_kept_trips(
    spark: SparkSession,
    source: str | list[str],
    zones: DataFrame | None,
    root: str,
    rules: R.TripRules = R.CURRENT,
    *,
    trigger: dict | None = None,
    for_tables_only: bool = False,
    **source_options,
) -> tuple[StreamingQuery, Callable[[str | None], DataFrame]]:
    """Decode, clean and label the topic once, into ``root/trips``.

    With ``for_tables_only``, trips are stored without the columns that no table reads.
    Returns the query and a function that opens a stream of the kept trips with
    a given watermark delay. Readers see a batch's files all at once, when
    Spark has committed the batch, and read only the columns they need.
    """
    trips = enriched_stream(spark, source, zones, rules, watermark=None, **source_options)
    if for_tables_only:
        trips = measured_columns(trips)
    path = f"{root}/trips"
    writer = (
        trips.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{root}/checkpoints/trips")
    )

    def reader(delay: str | None = None) -> DataFrame:
        stream = spark.readStream.schema(trips.schema).parquet(path)
        return stream if delay is None else stream.withWatermark("event_time", delay)

    return _trigger(writer, trigger).start(), reader


def read_kept_trips(spark: SparkSession, root: str) -> DataFrame:
    """All trips that the pipeline under ``root`` has decoded and kept."""
    return spark.read.parquet(f"{root}/trips")


def start_pipeline(
    spark: SparkSession,
    source: str | list[str],
    zones: DataFrame | None,
    root: str,
    *,
    tables: list[str] | None = None,
    with_archive: bool = True,
    rules: R.TripRules = R.CURRENT,
    watermark: str | None = "rule",
    trigger: dict | None = None,
    decode_trigger: dict | None = None,
    archive_every: str = "30 seconds",
    **source_options,
) -> list[StreamingQuery]:
    """Fan one decoded stream out to the archive and the result tables.

    ``tables`` default to those of the rule set: ``STREAM_TABLES``, or
    ``LEGACY_TABLES`` under ``LEGACY``. One-day tables have no watermark, so
    every kept trip counts there, however late; all others use ``watermark``
    as in ``enriched_stream``. ``source_options`` are those of
    ``enriched_stream`` too. ``decode_trigger`` (default ``trigger``) is that of the
    decoding query; if it ends by itself, the topic is decoded to its end before
    the tables start. Returns the started queries, the decoding one first;
    ``await_all`` raises as soon as one fails. Read a table with
    ``open_table(spark, root, name)``.
    """
    tables = tables or (LEGACY_TABLES if rules is R.LEGACY else STREAM_TABLES)
    unknown = set(tables) - set(RESULT_TABLES) - set(FAMILIES)
    if unknown:
        raise ValueError(f"no such result tables: {sorted(unknown)}")
    first = decode_trigger or trigger
    decode, kept_trips = start_kept_trips(spark, source, zones, root, rules, trigger=first, **source_options)
    queries = [decode]
    if first and {"availableNow", "once"} & set(first):
        await_all(queries)
    if with_archive:
        queries.append(
            start_archive(
                kept_trips(), f"{root}/archive", f"{root}/checkpoints/archive", every=archive_every, trigger=trigger
            )
        )
    delay = rules.watermark if watermark == "rule" else watermark
    for table in tables:
        q, _ = start_result_table(kept_trips(None if table in DAILY_TABLES else delay), table, root, trigger=trigger)
        queries.append(q)
    return queries


def refresh_tables(
    spark: SparkSession, source: str | list[str], zones: DataFrame | None, tables: list[str], root: str, **options
) -> dict[str, KeyedTable]:
    """Bring ``tables`` under ``root`` up to date with ``source``, then stop.

    A later run on the same ``root`` reads only messages that are new, and
    fails as soon as one table does. ``options`` are those of ``start_pipeline``.
    """
    options = {"with_archive": False, "trigger": {"availableNow": True}} | options
    await_all(start_pipeline(spark, source, zones, root, tables=tables, **options))
    return {table: open_table(spark, root, table) for table in tables}


def _write_slices(messages: DataFrame, topic: str, bounds: list[tuple[int, int]]) -> None:
    """Write each slice to its folder ``slice=<first second>``, in one read of the messages."""
    (first, end), last = bounds[0], bounds[-1][1]
    length = end - first
    number = F.floor((F.unix_seconds("timestamp") - first) / length)
    # Bounds on the stored column reach the scan, which skips other times.
    times = (F.col("timestamp") >= F.timestamp_seconds(F.lit(first))) & (
        F.col("timestamp") < F.timestamp_seconds(F.lit(last))
    )
    sliced = messages.filter(times).withColumn("slice", number * length + first)
    sliced = sliced.filter(F.col("slice").isin([start for start, _ in bounds]))
    spark, writers = messages.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    usual = spark.conf.get(writers)
    # A task keeps the files of its slices open instead of sorting its messages by slice.
    spark.conf.set(writers, str(OPEN_SLICES))
    try:
        (
            sliced.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", SLICE_FILE_ROWS)
            .partitionBy("slice")
            .parquet(topic)
        )
    finally:
        spark.conf.set(writers, usual)


def replay_slices(
    spark: SparkSession,
    messages: DataFrame,
    zones: DataFrame | None,
    tables: list[str],
    root: str,
    bounds: list[tuple[int, int]],
    *,
    rules: R.TripRules = R.CURRENT,
    watermark: str | None = "rule",
    **source_options,
) -> dict[str, KeyedTable]:
    """Replay slices of the topic, in order, through the streams of ``tables``.

    ``bounds`` are each slice's first and end second of broker time, all equally
    long, as ``slice_bounds`` and ``part_bounds`` give them. Each slice has a folder
    of its own under ``root/topic`` and goes through every stream before the next
    begins, so the watermark that meets a slice comes from the slices before it.
    Run again after a stop, the replay goes on with the first slice that is not
    finished. The other options are those of ``start_pipeline``.
    """
    topic, until_now = f"{root}/topic", {"availableNow": True}
    source_options["for_tables_only"] = True
    streams: list[StreamingQuery] = []

    def run(folder: str) -> None:
        # A pattern for this one slice: a stream that goes on may look at earlier files
        # again, which Spark refuses when the source is a plain folder without them.
        source = folder if folder.endswith("*") else f"{folder[:-1]}[{folder[-1]}]"
        # A slice is decoded as one batch, whose trips the tables' streams see all at
        # once. These run on from slice to slice: starting one costs more than a batch.
        if streams:
            await_all([start_kept_trips(spark, source, zones, root, rules, trigger=until_now, **source_options)[0]])
        else:
            options = {"rules": rules, "watermark": watermark, "with_archive": False} | source_options
            often = {"processingTime": "100 milliseconds"}
            started = start_pipeline(
                spark, source, zones, root, tables=tables, trigger=often, decode_trigger=until_now, **options
            )
            streams.extend(started[1:])
        for stream in streams:
            stream.processAllAvailable()

    folders = [f"{topic}/slice={start}" for start, _ in bounds]
    # A slice is marked when it is about to be fed to the streams.
    fed = sum(path_exists(spark, f"{folder}/_SUCCESS") for folder in folders)
    try:
        with small_read_tasks(spark):
            # The last slice fed may not have passed through all streams yet.
            if fed or not bounds:
                run(folders[fed - 1] if fed else f"{topic}/slice=*")
            if bounds[fed:]:
                _write_slices(messages, topic, bounds[fed:])
            for folder in folders[fed:]:
                make_empty_file(spark, f"{folder}/_SUCCESS")
                run(folder)
    finally:
        for stream in streams:
            stream.stop()
    return {table: open_table(spark, root, table) for table in tables}


def slice_bounds(messages: DataFrame, slice_seconds: int = WEEK_SECONDS) -> list[tuple[int, int]]:
    """First and end second of every slice of ``slice_seconds`` that holds messages, in order."""
    slices = backfill_slices(messages, slice_seconds).select("slice").distinct().collect()
    return [(s * slice_seconds, (s + 1) * slice_seconds) for s in sorted(r.slice for r in slices)]


def part_bounds(messages: DataFrame, parts: int = 3, step: int = 3600) -> list[tuple[int, int]]:
    """First and end second of up to ``parts`` equal ranges of arrival time, in whole ``step`` seconds."""
    hours = backfill_slices(messages, step)
    lo, hi = hours.agg(F.min("slice"), F.max("slice")).first()
    if lo is None:
        return []
    width = (hi - lo) // parts + 1
    return [((lo + i * width) * step, (lo + (i + 1) * width) * step) for i in range(parts)]
