"""What a watermark dropped, and how to put it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.trip import time_bucket
from meterline.operators.metrics import zone_performance
from meterline.operators.summaries import arrivals_with_lateness
from meterline.session import run_folder
from meterline.streaming.keyed_table import KeyedTable
from meterline.tables import stored

DAY_SECONDS = 24 * 3600


def repair_late_windows(table: KeyedTable, archived: DataFrame, grain: str = "30 minutes") -> DataFrame:
    """Correct the windows of a stored zone table that miss archived trips.

    The archive also holds trips that came after their window was closed. Each
    (window, zone) with fewer trips than the archive is replaced by the figures
    of all its archived trips; all others stay untouched. Returns the replaced
    rows, with the trips and revenue that the table held before.
    """
    spark = archived.sparkSession
    key = ["window_start", "pickup_zone"]
    before = table.current(spark).select(
        *key, F.col("total_trips").alias("stored_trips"), F.col("total_revenue").alias("stored_revenue")
    )
    rows = (
        zone_performance(archived, grain)
        .join(before, key, "left")
        .withColumn("stored_trips", F.coalesce("stored_trips", F.lit(0).cast("bigint")))
        .filter(F.col("total_trips") > F.col("stored_trips"))
        .select(*table.schema.names, "stored_trips", "stored_revenue")
    )
    # Kept before the table changes: a later look at it would find nothing to repair.
    repaired = stored(rows, "repaired-windows")
    if not repaired.isEmpty():
        table.correct(repaired, key)
    return repaired


def dropped_rows(query: StreamingQuery, after_batch: int = -1) -> tuple[int, int]:
    """Rows that Spark reports as dropped by the watermark in batches after
    ``after_batch``, and the last batch seen."""
    batches = [p for p in query.recentProgress if p.batchId > after_batch]
    dropped = sum(op.numRowsDroppedByWatermark for p in batches for op in p.stateOperators)
    return dropped, max((p.batchId for p in batches), default=after_batch)


def watermark_drop_counts(
    trips: DataFrame, slice_seconds: int = DAY_SECONDS, grain: str = "30 minutes", delay_seconds: int = 7200
) -> DataFrame:
    """Trips that a watermark drops when slices of arrival time come as one batch each.

    Per slice: the kept trips, those dropped by the rule, those late when
    messages are handled one by one, and the dropped rows that Spark itself
    reports for the slice's batch of a stream run. That stream takes the
    trips counted by window, so every slice is one small file, whatever the
    number of trips, and appears to the stream at once.
    """
    spark = trips.sparkSession
    arrivals = arrivals_with_lateness(trips, grain, delay_seconds)
    windows = stored(
        arrivals.groupBy(F.floor(F.col("arrival_us") / F.lit(slice_seconds * 1_000_000)).alias("slice"), "end_us").agg(
            F.sum("trips").alias("trips"), F.sum("late_trips").alias("late_trips"), F.max("event_us").alias("event_us")
        ),
        "windows-by-slice",
    )
    # One row per slice, so these run over a few rows however many trips there are.
    latest = windows.groupBy("slice").agg(F.max("event_us").alias("event_us"))
    earlier = F.max("event_us").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    closed = latest.select("slice", (earlier - F.lit(delay_seconds * 1_000_000)).alias("closed_us"))
    dropped = F.when(F.col("end_us") <= F.col("closed_us"), F.col("trips")).otherwise(F.lit(0))
    counts = (
        windows.join(closed, "slice")
        .groupBy("slice")
        .agg(
            F.sum("trips").alias("kept_trips"),
            F.sum(dropped).alias("dropped_trips"),
            F.sum("late_trips").alias("predicted_trips"),
        )
    )
    reported = spark.createDataFrame(
        _reported_by_slice(windows, grain, delay_seconds), "slice bigint, reported_rows bigint"
    )
    return counts.join(reported, "slice").select(
        "slice", *[F.col(c).cast("bigint") for c in ("kept_trips", "dropped_trips", "predicted_trips")], "reported_rows"
    )


def _reported_by_slice(windows: DataFrame, grain: str, delay_seconds: int) -> list[tuple[int, int]]:
    # A session of its own: windows counted beforehand need only one state partition.
    spark = windows.sparkSession.newSession()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    root = run_folder(windows.sparkSession, "watermark-drops")
    feed = f"{root}/feed"
    rows = windows.select("slice", F.timestamp_micros("event_us").alias("event_time"), "trips")
    slices = sorted(r.slice for r in windows.select("slice").distinct().collect())
    rows.filter(F.lit(False)).write.parquet(f"{feed}/slice=none")
    stream = spark.readStream.schema("event_time timestamp, trips bigint").parquet(f"{feed}/slice=*")
    query = (
        stream.withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(time_bucket("event_time", grain))
        .agg(F.sum("trips"))
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{root}/checkpoint")
        .start()
    )
    out, last = [], -1
    try:
        for number in slices:
            part = rows.filter(F.col("slice") == number).drop("slice")
            part.coalesce(1).write.parquet(f"{feed}/slice={number}")
            query.processAllAvailable()
            dropped, last = dropped_rows(query, last)
            out.append((number, dropped))
    finally:
        query.stop()
    return out
