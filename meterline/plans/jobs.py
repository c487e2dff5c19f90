"""Named jobs over the project's tables.

Each job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Streaming and
incremental jobs run their queries (available-now) into keyed tables in a new
folder under the session's checkpoint root and return the tables' current
rows; the same functions drive continuous runs through
``meterline.streaming.pipeline``.

Jobs that write take an optional ``root``: a lasting folder in which a later run
continues from the earlier ones. Without it, each run starts afresh.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import rules as R
from meterline.operators import demand as D
from meterline.operators import fares
from meterline.operators import metrics as M
from meterline.operators import serving as S
from meterline.operators import summaries as Q
from meterline.operators import trends as TR
from meterline.operators.compare import DIFFERENCE_COLUMNS, keyed_differences
from meterline.operators.enrich import enrich_trips, with_dropoff_zone
from meterline.plans import trips as P
from meterline.schemas import METRIC_FEED_SCHEMA
from meterline.session import run_folder, use_utc
from meterline.sources import archive as A
from meterline.sources import backup
from meterline.sources import messages as MS
from meterline.sources import trips as TS
from meterline.sources import uploads as U
from meterline.streaming import late as L
from meterline.streaming import pipeline as SP
from meterline.tables import stored, table_path

# Columns of several result tables read together.
RESULT_COLUMNS = [n for n in METRIC_FEED_SCHEMA.fieldNames() if n != "batch_id"]
LEGACY_COLUMNS = [
    "table_name",
    "window_start",
    "window_end",
    "pickup_zone",
    "peak_category",
    "payment_type",
    "distance_category",
    "total_trips",
    "total_revenue",
    "avg_distance",
    "avg_fare_per_mile",
    "avg_tip_ratio",
    "avg_speed",
    "avg_duration_sec",
    "avg_occupancy",
]


# ---------------------------------------------------------------- streams


def _stream_table(
    spark: SparkSession, tables_dir: str, table: str, root: str | None, *, watermark: str | None = "rule"
) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, table)
    out = SP.run_available(
        spark,
        table_path(tables_dir, "trip_messages"),
        P.zones(spark, tables_dir),
        [table],
        root,
        watermark=watermark,
    )
    return out[table].current(spark)


def stream_zone_performance_30m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-zone 30-minute metrics kept current from the trip stream."""
    return _stream_table(spark, tables_dir, "zone_performance_30m", root)


def stream_zone_performance_1h(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-zone 1-hour metrics kept current from the trip stream."""
    return _stream_table(spark, tables_dir, "zone_performance_1h", root)


def stream_zone_performance_5m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-zone 5-minute metrics kept current from the trip stream."""
    return _stream_table(spark, tables_dir, "zone_performance_5m", root)


def stream_global_kpis_30m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """City-wide 30-minute figures kept current from the trip stream."""
    return _stream_table(spark, tables_dir, "global_kpis_30m", root)


def stream_global_kpis_1h(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """City-wide 1-hour figures kept current from the trip stream."""
    return _stream_table(spark, tables_dir, "global_kpis_1h", root)


def stream_global_kpis_5m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """City-wide 5-minute figures kept current from the trip stream."""
    return _stream_table(spark, tables_dir, "global_kpis_5m", root)


def stream_peak_analysis_30m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """30-minute trips per rush-hour category from the trip stream."""
    return _stream_table(spark, tables_dir, "peak_analysis_30m", root)


def stream_peak_analysis_15m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """15-minute trips per rush-hour category from the trip stream."""
    return _stream_table(spark, tables_dir, "peak_analysis_15m", root)


def stream_payment_analysis_30m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """30-minute trips and tip ratio per payment label from the trip stream."""
    return _stream_table(spark, tables_dir, "payment_analysis_30m", root)


def stream_payment_analysis_15m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """15-minute trips and tip ratio per payment label from the trip stream."""
    return _stream_table(spark, tables_dir, "payment_analysis_15m", root)


def daily_zone_performance(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Incremental run: one-day per-zone table from newly arrived messages."""
    return _stream_table(spark, tables_dir, "zone_performance_1d", root, watermark=None)


def daily_global_kpis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Incremental run: one-day city-wide figures from newly arrived messages."""
    return _stream_table(spark, tables_dir, "global_kpis_1d", root, watermark=None)


def daily_peak_analysis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Incremental run: one-day trips per rush-hour category."""
    return _stream_table(spark, tables_dir, "peak_analysis_1d", root, watermark=None)


def daily_payment_analysis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Incremental run: one-day trips and tip ratio per payment label."""
    return _stream_table(spark, tables_dir, "payment_analysis_1d", root, watermark=None)


def _legacy_stream(
    spark: SparkSession, tables_dir: str, name: str, build, key, rules: R.TripRules = R.LEGACY
) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, name)
    enriched = SP.enriched_stream(
        spark, table_path(tables_dir, "trip_messages"), P.zones(spark, tables_dir), rules
    )
    query, table = SP.start_result_table(
        enriched, name, root, trigger={"availableNow": True}, build=build, key=key
    )
    SP.await_all([query])
    return table.current(spark)


def legacy_demand_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier job: hourly demand per zone and rush-hour category."""
    return _legacy_stream(
        spark, tables_dir, "demand_dynamics", lambda t: M.demand_dynamics(t), M.FAMILIES["demand_dynamics"].key
    )


def legacy_operational_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier job: 30-minute speed, duration and occupancy per zone."""
    return _legacy_stream(
        spark,
        tables_dir,
        "operational_efficiency",
        lambda t: M.operational_efficiency(t),
        M.FAMILIES["operational_efficiency"].key,
    )


def legacy_rider_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier job: hourly trips and tip ratio per payment code and distance band."""
    return _legacy_stream(
        spark, tables_dir, "rider_behavior", lambda t: M.rider_behavior(t), M.FAMILIES["rider_behavior"].key
    )


def legacy_rider_behavior_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier job with the planned approximate median tip ratio."""
    return _legacy_stream(
        spark,
        tables_dir,
        "rider_behavior_median",
        lambda t: M.rider_behavior(t, median=True),
        M.FAMILIES["rider_behavior"].key,
    )


def archive_enriched_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream messages through enrichment into the date-partitioned archive,
    then read back what was archived."""
    use_utc(spark)
    root = root or run_folder(spark, "archive")
    A.run_archive(spark, table_path(tables_dir, "trip_messages"), P.zones(spark, tables_dir), root)
    return A.read_archive(spark, f"{root}/archive")


def archive_trips_between_dates(
    spark: SparkSession,
    tables_dir: str,
    start: date = date(2025, 8, 1),
    end: date = date(2025, 8, 31),
    root: str | None = None,
) -> DataFrame:
    """Archived trips with start <= event_date <= end; only those dates'
    folders are read. With ``root``, the archive there is read as it is."""
    use_utc(spark)
    if root is None:
        root = run_folder(spark, "archive")
        A.run_archive(spark, table_path(tables_dir, "trip_messages"), P.zones(spark, tables_dir), root)
    return A.read_archive(spark, f"{root}/archive", start=start, end=end)


def enrich_without_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips with the zone fallback requested: every zone 'Unknown'."""
    return enrich_trips(P.parsed_trips(spark, tables_dir), None, R.CURRENT)


def _replay_in_parts(spark: SparkSession, tables_dir: str, tables: list[str], root: str, parts: int, **options):
    messages = P.messages(spark, tables_dir)
    bounds = SP.part_bounds(messages, parts)
    return SP.replay_slices(spark, messages, P.zones(spark, tables_dir), tables, root, bounds, **options)


def resume_stream_after_stop(spark: SparkSession, tables_dir: str, parts: int = 3) -> DataFrame:
    """Feed the topic in arrival-ordered parts, stopping and restarting the
    30-minute zone query from its checkpoint after each part; returns the
    table after the last restart."""
    use_utc(spark)
    root = run_folder(spark, "resume")
    table = "zone_performance_30m"
    return _replay_in_parts(spark, tables_dir, [table], root, parts)[table].current(spark)


def stream_matches_batch(
    spark: SparkSession,
    tables_dir: str,
    delay: str = "4 hours 20 minutes",
    parts: int = 3,
    tables: list[str] | None = None,
) -> DataFrame:
    """Rows where a stream table differs from the same table computed in batch.

    The topic is replayed through the stream tables in arrival-ordered parts
    with a watermark ``delay``. A kept trip lasts under four hours and
    reaches the topic at most 20 minutes after drop-off, so a delay of
    4 h 20 min should drop none of them and the result should be empty; any
    row names a window the stream lost or miscounted (for example, a trip
    that arrived far later than that).
    """
    use_utc(spark)
    tables = tables or SP.STREAM_TABLES
    root = run_folder(spark, "stream-vs-batch")
    out = _replay_in_parts(spark, tables_dir, tables, root, parts, watermark=delay)
    with SP.small_read_tasks(spark):
        kept = stored(M.measured_columns(P.kept_trips(spark, tables_dir)), "kept-trips")
    diffs = [
        keyed_differences(out[t].current(spark), M.result_table(kept, t), M.table_key(t), t) for t in tables
    ]
    result = diffs[0]
    for d in diffs[1:]:
        result = result.unionByName(d)
    return result.select(*DIFFERENCE_COLUMNS)


def compact_result_tables(
    spark: SparkSession, tables_dir: str, parts: int = 3, tables: list[str] | None = None
) -> DataFrame:
    """Replay the topic into the stream tables in parts, then compact each
    table into a snapshot; per table, the change folders, files and rows a
    read touches before and after, so long-running tables stay cheap to read."""
    use_utc(spark)
    tables = tables or SP.STREAM_TABLES
    root = run_folder(spark, "compact")
    out = _replay_in_parts(spark, tables_dir, tables, root, parts)
    rows = []
    for t in tables:
        before = out[t].read_cost(spark)
        out[t].compact(spark)
        after = out[t].read_cost(spark)
        rows.append((t, *before, *after))
    schema = (
        "table_name string, folders_before bigint, files_before bigint, rows_before bigint, "
        "folders_after bigint, files_after bigint, rows_after bigint"
    )
    return spark.createDataFrame(rows, schema)


def _tables_as_rows(spark: SparkSession, tables: dict, columns: list[str]) -> DataFrame:
    """The current rows of several stored tables in one frame; columns that a table lacks are null."""
    rows = None
    for name, table in tables.items():
        part = table.current(spark).withColumn("table_name", F.lit(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    for f in METRIC_FEED_SCHEMA.fields:
        if f.name in columns and f.name not in rows.columns:
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    return rows.select(*columns)


def refresh_result_tables(
    spark: SparkSession, tables_dir: str, root: str | None = None, tables: list[str] | None = None, **options
) -> DataFrame:
    """Bring all fourteen result tables up to date from the topic in one run.

    The topic is decoded once for all tables. With ``root``, a later run reads
    only new messages. Returns the current rows of ``tables`` (default all).
    ``options`` are those of ``pipeline.start_pipeline``, such as
    ``max_files_per_trigger`` or ``kafka_options``.
    """
    use_utc(spark)
    names = list(M.RESULT_TABLES)
    wanted = names if tables is None else tables
    if unknown := set(wanted) - set(names):
        raise ValueError(f"no such result tables: {sorted(unknown)}")
    root = root or run_folder(spark, "result-tables")
    source = table_path(tables_dir, "trip_messages")
    stored_tables = SP.refresh_tables(spark, source, P.zones(spark, tables_dir), names, root, **options)
    return _tables_as_rows(spark, {t: stored_tables[t] for t in wanted}, RESULT_COLUMNS)


def run_legacy_tables(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    """The earlier job as a whole: its demand, efficiency and rider tables kept
    current side by side from one decode of the topic, and read back."""
    use_utc(spark)
    root = root or run_folder(spark, "legacy-tables")
    source = table_path(tables_dir, "trip_messages")
    out = SP.refresh_tables(
        spark, source, P.zones(spark, tables_dir), SP.LEGACY_TABLES, root, rules=R.LEGACY, **options
    )
    return _tables_as_rows(spark, out, LEGACY_COLUMNS)


REPLAYED_TABLES = SP.STREAM_TABLES[:6]


def replay_history(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    slice_seconds: int = SP.WEEK_SECONDS,
    tables: list[str] | None = None,
) -> DataFrame:
    """Replay the topic's history slice by slice through the stream tables.

    A trip is left out where its window had passed the watermark that the
    earlier slices set. With ``root``, a replay that was stopped goes on with
    its first unfinished slice; all replays on a ``root`` have the same tables.
    Returns the tables' rows after the last slice.
    """
    use_utc(spark)
    messages = P.messages(spark, tables_dir)
    root = root or run_folder(spark, "replay")
    bounds = SP.slice_bounds(messages, slice_seconds)
    out = SP.replay_slices(spark, messages, P.zones(spark, tables_dir), tables or REPLAYED_TABLES, root, bounds)
    return _tables_as_rows(spark, out, RESULT_COLUMNS)


def archive_unique_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive each kept trip once, however often and however late it was sent
    again, with the broker time of its first copy; returns the archive."""
    use_utc(spark)
    root = root or run_folder(spark, "unique-archive")
    A.run_archive(spark, table_path(tables_dir, "trip_messages"), P.zones(spark, tables_dir), root, unique=True)
    return A.read_unique_archive(spark, f"{root}/archive")


def merge_trip_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the small files that daily batches leave in the archive.

    Archives the topic a day of arrivals at a time, as a stream that ran daily
    would (with ``root``, an archive that is there is taken as it is). Returns,
    for each event date, its trips and its data files before and after.
    """
    use_utc(spark)
    path = f"{root or run_folder(spark, 'merged-archive')}/archive"
    if not A.archived_dates(spark, path):
        # Stored by day of arrival, so that each batch reads its own day and not all trips again.
        kept = MS.backfill_slices(P.kept_trips(spark, tables_dir), L.DAY_SECONDS, "kafka_timestamp")
        kept = stored(kept, "kept-trips", by="slice")
        for number, (start, _) in enumerate(SP.slice_bounds(P.messages(spark, tables_dir), L.DAY_SECONDS)):
            A.append_batch(kept.filter(F.col("slice") == start // L.DAY_SECONDS), path, number)
    before = stored(A.date_files(spark, path), "files-before")
    A.merge_dates(spark, path)
    after = A.date_files(spark, path).select("event_date", F.col("files").alias("files_after"))
    return before.withColumnRenamed("files", "files_before").join(after, "event_date")


def repair_late_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Correct the zone windows that lost late trips in the stream.

    Replays the topic into the zone table and the archive under ``root``
    (both go on from earlier runs), then replaces each 30-minute zone window
    that misses archived trips. Returns the repaired windows.
    """
    root = root or run_folder(spark, "repair")
    replay_history(spark, tables_dir, root, tables=["zone_performance_30m"])
    A.run_archive(spark, table_path(tables_dir, "trip_messages"), P.zones(spark, tables_dir), root)
    table = SP.open_table(spark, root, "zone_performance_30m")
    return L.repair_late_windows(table, A.read_archive(spark, f"{root}/archive"))


def watermark_drop_counts(spark: SparkSession, tables_dir: str, slice_seconds: int = L.DAY_SECONDS) -> DataFrame:
    """Per day of arrivals: trips that a 2-hour watermark drops, next to the
    late-trip report's prediction and Spark's own count from a stream run."""
    return L.watermark_drop_counts(P.kept_trips(spark, tables_dir), slice_seconds)


def ingest_uploads_to_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take gateway uploads into the same 30-minute zone table as all other trips.

    Uploaded trips are appended to the topic under ``root``, which the stream
    reads together with the other messages. With ``root``, a later run adds
    only uploads and messages that are new.
    """
    use_utc(spark)
    root = root or run_folder(spark, "uploads-to-metrics")
    uploads = f"{root}/uploads"
    U.append_new_uploads(P.upload_batches(spark, tables_dir), uploads)
    table = "zone_performance_30m"
    sources = [table_path(tables_dir, "trip_messages"), f"{uploads}/append=*"]
    return SP.refresh_tables(spark, sources, P.zones(spark, tables_dir), [table], root)[table].current(spark)


def back_up_topic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save every record of the topic outside the broker, and restore the topic from that copy.

    With ``root``, a later run adds only new records.
    """
    use_utc(spark)
    root = root or run_folder(spark, "backup")
    backup.back_up_topic(spark, table_path(tables_dir, "trip_messages"), root)
    return backup.restore_topic(spark, root)


def trip_files_to_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take the monthly trip files through topic, stream and result tables to the dashboard's charts.

    The files' trips become a topic under ``root`` from which all result
    tables are kept. Running again adds no trip; other files need another ``root``.
    """
    use_utc(spark)
    root = root or run_folder(spark, "dashboard")
    publish_trip_messages(spark, tables_dir, root)
    topic = f"{root}/topic/publish_id=*"
    tables = SP.refresh_tables(spark, topic, P.zones(spark, tables_dir), list(M.RESULT_TABLES), root)
    payments = Q.payment_distribution(SP.read_kept_trips(spark, root))
    return S.dashboard_points(lambda name: tables[name].current(spark), payments)


# ---------------------------------------------------------------- batch over trips


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow travel times and the usual price between every two zones."""
    trips = with_dropoff_zone(P.file_trips_enriched(spark, tables_dir), P.zones(spark, tables_dir))
    return D.zone_pair_travel_times(trips)


def zone_cab_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and hour: cabs that leave and arrive, and the surplus since midnight."""
    trips = with_dropoff_zone(P.file_trips_enriched(spark, tables_dir), P.zones(spark, tables_dir))
    return D.zone_cab_balance(trips)


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A week of hourly pickups per zone, forecast from all days before it, beside what happened."""
    return D.zone_demand_forecast(P.file_trips_enriched(spark, tables_dir))


def unusual_trip_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's fare beside what such a trip cost on other days."""
    return fares.unusual_trip_fares(P.file_trips_enriched(spark, tables_dir))


def recompute_daily_from_trip_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One-day per-zone table recomputed from the monthly trip files.

    The rows replace those of their dates in the stored table that
    ``daily_zone_performance`` keeps under ``root``. Returns the recomputed rows
    as stored; later daily runs still add trips that arrive after them.
    """
    use_utc(spark)
    rows = stored(M.zone_performance(P.file_trips_enriched(spark, tables_dir), "1 day"), "recomputed")
    table = SP.open_table(spark, root or run_folder(spark, "recompute"), "zone_performance_1d")
    table.correct(rows, ["window_start"])
    return table.current(spark).join(rows.select("window_start").distinct(), "window_start", "left_semi").select(*rows.columns)


def archive_from_trip_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Enriched trips built from the monthly trip files, written to the
    archive under ``root`` (replacing only the dates rebuilt) and read back."""
    use_utc(spark)
    path = f"{root or run_folder(spark, 'archive')}/archive"
    A.write_archive(P.file_trips_enriched(spark, tables_dir), path)
    return A.read_archive(spark, path)


def trip_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: kept trips and the trip totals of every family agree."""
    # Decoded once; six aggregates read the columns they need.
    kept = stored(P.kept_trips(spark, tables_dir), "kept-trips")
    day = F.to_date("window_start")

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(day.alias("event_date")).agg(F.sum("total_trips").alias(name))

    base = kept.groupBy("event_date").agg(F.count(F.lit(1)).alias("kept_trips"))
    parts = [
        per_day(M.zone_performance(kept, "30 minutes"), "zone_trips"),
        per_day(M.global_kpis(kept, "30 minutes"), "global_trips"),
        per_day(M.peak_analysis(kept, "30 minutes"), "peak_trips"),
        per_day(M.payment_analysis(kept, "30 minutes"), "payment_trips"),
        per_day(M.global_kpis(kept, "1 day"), "daily_trips"),
    ]
    out = base
    for p in parts:
        out = out.join(p, "event_date", "left")
    cols = ["kept_trips", "zone_trips", "global_trips", "peak_trips", "payment_trips", "daily_trips"]
    consistent = F.lit(True)
    for c in cols[1:]:
        consistent = consistent & F.coalesce(F.col(c) == F.col("kept_trips"), F.lit(False))
    return out.select("event_date", *[F.col(c).cast("bigint") for c in cols], consistent.alias("consistent"))


def peak_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone and rush-hour category over the whole input."""
    return Q.peak_by_zone(P.kept_trips(spark, tables_dir))


def payment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and mean tip ratio per payment label."""
    return Q.payment_distribution(P.kept_trips(spark, tables_dir))


def late_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-minute window: kept trips a 2-hour watermark would discard
    when messages arrive one by one."""
    return Q.late_trip_report(P.kept_trips(spark, tables_dir))


def sliding_zone_fare_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-hour windows sliding by 15 minutes: trips and mean fare per zone,
    kept current from the trip stream and upserted by zone and window."""
    return _legacy_stream(
        spark,
        tables_dir,
        "sliding_zone_fare_trend",
        lambda t: TR.sliding_zone_fare(t),
        ("pickup_zone", "window_start"),
        rules=R.CURRENT,
    )


def passenger_trend_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-hour windows sliding by 15 minutes: trips and mean passengers."""
    return TR.passenger_trend(P.kept_trips(spark, tables_dir))


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way at every 5-minute mark."""
    return TR.trips_in_progress(P.kept_trips(spark, tables_dir))


def borough_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips, mean fare and mean passengers per pickup borough."""
    return TR.borough_metrics(P.kept_trips(spark, tables_dir, with_borough=True))


def weekly_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and active days per Monday-to-Sunday week."""
    return TR.weekly_totals(P.kept_trips(spark, tables_dir))


def peak_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration for each weekday-by-hour cell."""
    return TR.peak_hour_heatmap(P.kept_trips(spark, tables_dir))


def fare_drop_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone fare per mile against its trailing six-hour level."""
    rows = M.zone_performance(P.kept_trips(spark, tables_dir), "30 minutes")
    return TR.zone_scores(rows, "avg_fare_per_mile")


def demand_spike_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone trip count against its trailing six-hour level."""
    rows = M.zone_performance(P.kept_trips(spark, tables_dir), "30 minutes")
    return TR.zone_scores(rows, "total_trips")


def payment_outage_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card share of trips against its trailing six-hour level."""
    rows = M.payment_analysis(P.kept_trips(spark, tables_dir), "30 minutes")
    return TR.payment_outage_scores(rows)


def raise_metric_alerts(spark: SparkSession, tables_dir: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Fare drops, demand spikes and drops, and payment outages as alerts with a start and an end."""
    use_utc(spark)
    # Decoded once for the three scores.
    kept = stored(P.kept_trips(spark, tables_dir), "kept-trips")
    zones, payments = M.zone_performance(kept, "30 minutes"), M.payment_analysis(kept, "30 minutes")
    return TR.metric_alerts(
        TR.zone_scores(zones, "avg_fare_per_mile"),
        TR.zone_scores(zones, "total_trips"),
        TR.payment_outage_scores(payments),
        low,
        high,
    )


def zone_day_revenue_rank(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Per event date, zones ranked by revenue with their share of the day."""
    return TR.zone_day_revenue_rank(P.kept_trips(spark, tables_dir), k)


# ---------------------------------------------------------------- ingestion and quality


def prepare_month_trips(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Trip-file rows whose drop-off lies in the file's month, in drop-off order.

    Writes one prepared data set per month under ``root`` (a month already
    there is left as it is), with its row counts before and after the filter,
    then returns the prepared rows in month and drop-off order.
    """
    use_utc(spark)
    root = root or run_folder(spark, "prepared")
    records = P.trip_records(spark, tables_dir)
    TS.prepare_months(records, root)
    schema = T.StructType(list(records.schema.fields) + [T.StructField("month", T.StringType(), True)])
    return TS.read_prepared(spark, root, schema)


def publish_trip_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Prepared trips encoded as keyed JSON messages stamped with arrival
    time, appended to a topic folder in arrival order; returns the topic."""
    use_utc(spark)
    topic = f"{root}/topic" if root else run_folder(spark, "topic")
    MS.publish_records(P.month_trips(spark, tables_dir), topic, publish_id="trip-files")
    return MS.read_published(spark, topic)


def split_upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed trip message per element of every accepted upload; each is
    also appended to a topic folder as its own message."""
    use_utc(spark)
    split = stored(U.split_batches(P.upload_batches(spark, tables_dir)), "upload-messages")
    U.publish_split(split, run_folder(spark, "upload-topic"), publish_id="uploads")
    return split


def upload_acceptance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: accepted or rejected, and the messages it produces."""
    return U.upload_acceptance(P.upload_batches(spark, tables_dir))


def parse_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the 20 trip fields plus broker time."""
    return P.parsed_trips(spark, tables_dir)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be read as a trip, with the reason, written to
    their own table (the readable trips go on to enrichment); returns the
    quarantine table."""
    use_utc(spark)
    path = f"{run_folder(spark, 'quarantine')}/quarantine"
    MS.set_aside_unreadable(P.messages(spark, tables_dir), path, run_id="messages")
    return MS.read_quarantine(spark, path)


def backfill_slices(spark: SparkSession, tables_dir: str, slice_seconds: int = 3600) -> DataFrame:
    """Messages tagged with their arrival-time slice, written one folder per
    slice into a new run folder; returns the written slices."""
    use_utc(spark)
    target = run_folder(spark, "slices")
    MS.write_slices(MS.backfill_slices(P.messages(spark, tables_dir), slice_seconds), target)
    return MS.read_slices(spark, target)


def page_trips(spark: SparkSession, tables_dir: str, offset: int = 0, size: int = 100) -> DataFrame:
    """One page of trip-file rows in a stable total order."""
    return TS.take_trips(P.trip_records(spark, tables_dir), size, offset)


def repeated_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips published more than once, with copies and arrival times."""
    parsed = MS.parse_trips(P.messages(spark, tables_dir), keep=["partition", "offset"])
    return Q.repeated_trips(parsed)


def trip_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage from trip files through messages to kept trips."""
    return Q.stage_counts(
        P.trip_records(spark, tables_dir), P.parsed_trips(spark, tables_dir), P.zones(spark, tables_dir)
    )


def rejected_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per first failing cleaning rule."""
    return Q.rejected_trip_counts(P.parsed_trips(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-and-forward flag: how long after drop-off messages arrive."""
    return Q.arrival_delay_profile(P.parsed_trips(spark, tables_dir))


def profile_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types and summary statistics of every trip-file column."""
    return Q.profile_columns(P.trip_records(spark, tables_dir))


def null_counts_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per trip-file column."""
    return Q.null_counts(P.trip_records(spark, tables_dir))


# ---------------------------------------------------------------- serving reads


def upsert_metric_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current rows of every metric table: per key, the last write wins.

    Each table is stored under its own name in ``root``, together with what
    earlier feeds left there.
    """
    use_utc(spark)
    path = f"{root or run_folder(spark, 'metric-feed')}/metrics"
    S.store_metric_changes(P.metric_updates(spark, tables_dir), path)
    return S.read_metric_tables(spark, path)


def _current(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return S.current_rows(P.metric_updates(spark, tables_dir), table)


def zone_series(
    spark: SparkSession,
    tables_dir: str,
    table: str = "zone_performance_30m",
    measure: str = "total_revenue",
    zones: list[str] | None = None,
) -> DataFrame:
    """A zone measure over time for the chosen zones (all by default)."""
    return S.zone_series(_current(spark, tables_dir, table), measure, zones)


def global_series(
    spark: SparkSession, tables_dir: str, table: str = "global_kpis_5m", measure: str = "total_trips"
) -> DataFrame:
    """City-wide trips or revenue over time."""
    return S.global_series(_current(spark, tables_dir, table), measure)


def latest_kpis(spark: SparkSession, tables_dir: str, table: str = "global_kpis_30m") -> DataFrame:
    """The newest window's city-wide figures."""
    return S.latest_kpis(_current(spark, tables_dir, table))


def peak_series(
    spark: SparkSession, tables_dir: str, table: str = "peak_analysis_30m", categories: list[str] | None = None
) -> DataFrame:
    """Trips over time per rush-hour category."""
    return S.peak_series(_current(spark, tables_dir, table), categories)


def payment_series(
    spark: SparkSession,
    tables_dir: str,
    table: str = "payment_analysis_30m",
    measure: str = "total_trips",
    labels: list[str] | None = None,
) -> DataFrame:
    """Trips or mean tip ratio over time per payment label."""
    return S.payment_series(_current(spark, tables_dir, table), measure, labels)


def metrics_in_time_range(
    spark: SparkSession,
    tables_dir: str,
    table: str = "zone_performance_30m",
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Current rows of ``table`` whose window starts in [start, end).

    A bound left out is open. Without both, the last six hours before ``now``; without ``now``,
    the six hours up to the table's newest window end.
    """
    current = _current(spark, tables_dir, table)
    if start is None and end is None:
        if now is None:
            now = current.agg(F.max("window_end")).first()[0]
            if now is None:
                return current.limit(0)
        end, start = now, now - timedelta(hours=6)
    return S.in_time_range(current, start, end)


def zone_revenue_totals(
    spark: SparkSession, tables_dir: str, table: str = "zone_performance_1h", zones: list[str] | None = None
) -> DataFrame:
    """Revenue over all windows per zone."""
    return S.zone_revenue_totals(_current(spark, tables_dir, table), zones)


def top_zones_by_revenue(
    spark: SparkSession, tables_dir: str, table: str = "zone_performance_1h", k: int = 10
) -> DataFrame:
    """The k zones with the highest accumulated revenue."""
    return S.top_zones(_current(spark, tables_dir, table), k)


def top_zone_series(
    spark: SparkSession,
    tables_dir: str,
    table: str = "zone_performance_1h",
    k: int = 5,
    measure: str = "total_revenue",
) -> DataFrame:
    """A measure over time for the top-k zones by revenue."""
    return S.top_zone_series(_current(spark, tables_dir, table), k, measure)


def latest_zone_window(spark: SparkSession, tables_dir: str, table: str = "zone_performance_30m") -> DataFrame:
    """Each zone's newest window."""
    return S.latest_zone_window(_current(spark, tables_dir, table))
