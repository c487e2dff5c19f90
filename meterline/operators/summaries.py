"""Whole-input summaries, data-quality reports and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import rules as R
from meterline.operators.enrich import with_duration
from meterline.schemas import TRIP_FIELD_NAMES
from meterline.session import checkpoint_dir
from meterline.sources.messages import any_field_set
from meterline.tables import stored


def peak_by_zone(trips: DataFrame) -> DataFrame:
    """Trips per (pickup_zone, peak_category) over the whole input."""
    return trips.groupBy("pickup_zone", "peak_category").agg(F.count(F.lit(1)).alias("total_trips"))


def _with_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    # ``counts`` has one row per label (a handful), so the unpartitioned
    # window below sums a few rows, not the input.
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)


def payment_distribution(trips: DataFrame) -> DataFrame:
    """Per payment label: trips, share of all trips and mean tip ratio."""
    counts = trips.groupBy(F.col("payment_desc").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("tip_ratio").alias("avg_tip_ratio")
    )
    return _with_share(counts, "total_trips", "trip_share").select(
        "payment_type", "total_trips", "trip_share", "avg_tip_ratio"
    )


def rejection_reason(rules: R.TripRules = R.CURRENT) -> Column:
    """The first cleaning rule a parsed trip (with its duration) fails."""
    dist = F.col("trip_distance")
    dur = F.col("trip_duration_sec")
    ok_dist = F.coalesce((dist > 0) & (dist < rules.max_distance), F.lit(False))
    ok_pax = F.coalesce(F.col("passenger_count") > 0, F.lit(False))
    ok_total = F.coalesce(F.col("total_amount") > 0, F.lit(False))
    ok_dur = F.coalesce((dur > rules.min_duration) & (dur < rules.max_duration), F.lit(False))
    return (
        F.when(~any_field_set(None), F.lit("unreadable"))
        .when(~ok_dist, F.lit("distance"))
        .when(~ok_pax, F.lit("passengers"))
        .when(~ok_total, F.lit("total"))
        .when(~ok_dur, F.lit("duration"))
        .otherwise(F.lit("kept"))
    )


def rejected_trip_counts(parsed: DataFrame) -> DataFrame:
    """Messages per first failing cleaning rule ('kept' when none fails)."""
    counts = (
        with_duration(parsed)
        .select(rejection_reason().alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return _with_share(counts, "messages", "share").select("reason", "messages", "share")


def repeated_trips(parsed: DataFrame) -> DataFrame:
    """Trips published more than once: all 20 decoded fields equal.

    Grouping treats null as equal to null and NaN as equal to NaN. Each
    group of two or more rows reports its copies, distinct (partition,
    offset) pairs and first and last broker times. The distinct count is two
    plain aggregations (per trip and offset, then per trip), each with a
    map-side partial step, so a much-repeated trip is pre-aggregated in every
    task.
    """
    flagged = parsed.withColumn("_readable", any_field_set())
    per_offset = flagged.groupBy(*TRIP_FIELD_NAMES, "partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_readable").alias("_readable"),
        F.min("kafka_timestamp").alias("_first"),
        F.max("kafka_timestamp").alias("_last"),
    )
    groups = per_offset.groupBy(*TRIP_FIELD_NAMES).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.max("_readable").alias("_readable"),
    )
    # Readability is carried as an aggregate, not filtered on the 20 keys:
    # a predicate on every grouping key would be pushed below both
    # aggregations, where the optimizer's constraint inference over the
    # field aliases becomes very slow.
    return groups.filter((F.col("copies") >= 2) & F.col("_readable")).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "total_amount",
        F.col("copies").cast("bigint"),
        "distinct_offsets",
        "first_seen",
        "last_seen",
    )


def _unpivot_rows(agg_row: DataFrame, per_column: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per input column."""
    structs = [
        F.struct(F.lit(col).alias("column_name"), *[c.alias(n) for c, n in zip(cols, names)])
        for col, cols in per_column
    ]
    return agg_row.select(F.inline(F.array(*structs)))


NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def profile_columns(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Shape, types and summary statistics of every column, in one pass.

    For numeric columns: mean, sample standard deviation, min, quartiles
    (approximate, rank error at most 1/``accuracy`` of the count) and max
    over non-null values, NaN excluded. One aggregate computes everything;
    the wide row is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"{f.name}__nn"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            numeric.append(f.name)
            v = c.cast("double")
            v = F.when(~F.isnan(v), v)
            aggs += [
                F.avg(v).alias(f"{f.name}__mean"),
                F.stddev_samp(v).alias(f"{f.name}__sd"),
                F.min(v).alias(f"{f.name}__min"),
                F.max(v).alias(f"{f.name}__max"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{f.name}__q"),
            ]
    wide = df.agg(*aggs)
    per_column = []
    null = F.lit(None).cast("double")
    for f in df.schema.fields:
        n = f.name
        if n in numeric:
            q = F.col(f"{n}__q")
            stats = [F.col(f"{n}__mean"), F.col(f"{n}__sd"), F.col(f"{n}__min"), q[0], q[1], q[2], F.col(f"{n}__max")]
        else:
            stats = [null] * 7
        per_column.append(
            (n, [F.lit(f.dataType.simpleString()), F.col("_rows"), F.col(f"{n}__nn").cast("bigint")] + stats)
        )
    names = ["data_type", "rows", "non_null", "mean", "stddev", "min", "q25", "median", "q75", "max"]
    return _unpivot_rows(wide, per_column, names)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN is not missing), and all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__nulls") for c in df.columns
    ]
    wide = df.agg(*aggs)
    per_column = [(c, [F.col(f"{c}__nulls"), F.col("_rows")]) for c in df.columns]
    return _unpivot_rows(wide, per_column, ["null_count", "rows"])


def late_trip_report(
    trips: DataFrame, grain: str = "30 minutes", delay_seconds: int = 7200, slices: int | None = None
) -> DataFrame:
    """Per window, kept trips a watermark discards when messages are handled
    one by one in arrival order (see ``arrivals_with_lateness``)."""
    counts = arrivals_with_lateness(trips, grain, delay_seconds, slices).groupBy("window_start").agg(
        F.sum("trips").alias("total_trips"), F.sum("late_trips").alias("late_trips")
    )
    return counts.select(
        "window_start",
        F.col("total_trips").cast("bigint").alias("total_trips"),
        F.col("late_trips").cast("bigint").alias("late_trips"),
        (F.col("late_trips") / F.col("total_trips")).alias("late_share"),
    )


def arrivals_with_lateness(
    trips: DataFrame, grain: str = "30 minutes", delay_seconds: int = 7200, slices: int | None = None
) -> DataFrame:
    """Trips per broker instant and window, and how many of them are late.

    Columns: arrival_us, window_start, end_us, trips, event_us (the largest
    event time) and late_trips (all or none of the trips). A trip is late when its window end <= M - delay, where M is the largest
    event time among trips whose broker time is strictly earlier.

    Trips are first combined per (broker instant, window), keeping the count
    and the largest event time, so a broker instant shared by a large part
    of the input becomes a handful of rows before anything is partitioned by
    arrival. The running maximum then runs over distinct instants without a
    global sort into one task: the instants are range-partitioned, each
    partition's running maximum is a window over that partition only, and
    the maxima of earlier partitions come from a table with one row per
    partition. Joining the maxima back onto the combined rows (a few per
    instant) gives the late counts.
    """
    spark = trips.sparkSession
    checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.window("event_time", grain)
    # Stored, so that the trips are read and decoded once for the two uses below.
    pairs = stored(
        trips.groupBy(
            F.unix_micros("kafka_timestamp").alias("arrival_us"),
            w.start.alias("window_start"),
            F.unix_micros(w.end).alias("end_us"),
        ).agg(F.count(F.lit(1)).alias("trips"), F.max(F.unix_micros("event_time")).alias("event_us")),
        "arrivals",
    )
    instants = pairs.groupBy("arrival_us").agg(F.max("event_us").alias("event_us"))
    ranged = instants.repartitionByRange(n, "arrival_us").withColumn("part", F.spark_partition_id())
    # Pin the partition assignment so both uses below see the same ranges.
    ranged = ranged.checkpoint(eager=True)
    # One row per instant, so "rows before this one" is "strictly earlier".
    earlier_in_part = F.max("event_us").over(
        Window.partitionBy("part").orderBy("arrival_us").rowsBetween(Window.unboundedPreceding, -1)
    )
    within = ranged.withColumn("m_within", earlier_in_part)
    part_max = ranged.groupBy("part").agg(F.max("event_us").alias("part_max"))
    # One row per partition: the maximum over all earlier partitions.
    before = part_max.withColumn(
        "m_before", F.max("part_max").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("part", "m_before")
    maxima = within.join(F.broadcast(before), "part", "left").select(
        "arrival_us", F.greatest("m_within", "m_before").alias("m")
    )
    joined = pairs.join(maxima, "arrival_us", "left")
    late = F.coalesce(F.col("end_us") <= F.col("m") - F.lit(delay_seconds * 1_000_000), F.lit(False))
    return joined.withColumn("late_trips", F.when(late, F.col("trips")).otherwise(F.lit(0))).drop("m")


def stage_counts(records: DataFrame, parsed: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows at each stage: trip files, month-filtered rows, messages,
    readable messages, kept trips and kept trips without a known zone.

    One aggregate over the trip files and one over the messages; every stage
    is present even when its count is 0.
    """
    from meterline.operators.enrich import keep_condition, with_pickup_zone
    from meterline.sources.trips import in_file_month

    files = records.agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count_if(F.coalesce(in_file_month(records), F.lit(False))).alias("month_rows"),
    )
    flagged = with_duration(parsed).withColumn("_kept", keep_condition(R.CURRENT))
    zoned = with_pickup_zone(flagged, zones, default="Unknown")
    msgs = zoned.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(any_field_set()).alias("readable"),
        F.count_if(F.col("_kept")).alias("kept"),
        F.count_if(F.col("_kept") & (F.col("pickup_zone") == "Unknown")).alias("unknown_zone"),
    )

    def rows(wide: DataFrame, names: list[str]) -> DataFrame:
        structs = [F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n in names]
        return wide.select(F.inline(F.array(*structs)))

    return rows(files, ["file_rows", "month_rows"]).unionByName(
        rows(msgs, ["messages", "readable", "kept", "unknown_zone"])
    )


# Quantiles reported by the arrival-delay profile.
DELAY_QUANTILES = (0.25, 0.5, 0.75, 0.99)


def arrival_delay_profile(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store-and-forward flag: messages, and the spread of broker time
    minus drop-off in seconds (min, quartiles, 99th percentile, max).

    The spread shows how long after drop-off trips reach the topic, which
    bounds the watermark a stream needs. Quantiles are approximate
    (``percentile_approx``, rank error about 1/``accuracy``); each task keeps
    a bounded sketch per flag and the sketches are merged after the shuffle,
    so a flag carried by most messages is never gathered in one task.
    ``timed_messages`` counts messages with both times.
    """
    delay = (F.unix_micros("kafka_timestamp") - F.unix_micros("tpep_dropoff_datetime")) / F.lit(1e6)
    rows = parsed.select("store_and_fwd_flag", delay.alias("delay_sec"))
    agg = rows.groupBy("store_and_fwd_flag").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("delay_sec").alias("timed_messages"),
        F.min("delay_sec").alias("min_delay_sec"),
        F.percentile_approx("delay_sec", list(DELAY_QUANTILES), accuracy).alias("_q"),
        F.max("delay_sec").alias("max_delay_sec"),
    )
    names = ["p25_delay_sec", "p50_delay_sec", "p75_delay_sec", "p99_delay_sec"]
    return agg.select(
        "store_and_fwd_flag",
        "messages",
        "timed_messages",
        "min_delay_sec",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
        "max_delay_sec",
    )
