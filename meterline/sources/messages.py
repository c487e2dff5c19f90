"""The trip topic: reading, decoding, encoding and publishing messages.

Offline the topic is a Parquet table with the broker's columns
``key, value, topic, partition, offset, timestamp``; with a Kafka connector on
the classpath the same functions read and write a real topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.json import STRICT, is_json, json_object_text
from meterline.functions.order import spread_key, tie_breakers
from meterline.schemas import (
    MESSAGE_SCHEMA,
    RECORD_FIELD_NAMES,
    TIMESTAMP_FIELDS,
    TRIP_FIELD_NAMES,
    TRIP_FIELDS,
)
from meterline.session import path_exists, use_utc

# Timestamp text the decoder accepts: date, a space or 'T', time, optional
# fraction of a second. Anything else is not a timestamp.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

# from_json schema: numbers and text typed, timestamps read as text so they
# can be checked against TIMESTAMP_TEXT before conversion.
_WIRE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n in TIMESTAMP_FIELDS else t, True)
        for n, t in TRIP_FIELDS
    ]
)


_DOUBLES = "|".join(n for n, t in TRIP_FIELDS if isinstance(t, T.DoubleType))
# The decoder would read these texts in a number field as numbers.
_QUOTED_NUMBER = rf'"({_DOUBLES})"\s*:\s*"([+-]?(?:NaN|INF|Infinity))"'


def read_messages(
    spark: SparkSession,
    source: str,
    *,
    streaming: bool = False,
    starting: str = "earliest",
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the trip topic as a batch or streaming DataFrame.

    ``source`` is a Parquet path holding the broker's columns, or a topic name
    when ``kafka_options`` (``kafka.bootstrap.servers`` ...) are given. Batch
    reads start at the earliest record; streams start at ``starting``. A lost
    offset range does not stop the job (``failOnDataLoss=false``).
    """
    use_utc(spark)
    if kafka_options is not None:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**kafka_options)
        reader = reader.option("subscribe", source).option("failOnDataLoss", "false")
        reader = reader.option("startingOffsets", starting if streaming else "earliest")
        return reader.load()
    if streaming:
        source = stream_source_path(spark, source)
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(source)
    return spark.read.parquet(source)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source watches a folder or a glob; a single file is turned into
    a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def message_text(value: str | Column = "value") -> Column:
    """The message value as text (binary read as UTF-8)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _has_number_word(text: str | Column) -> Column:
    """Few messages hold such a word, and looking for it costs less than ``_QUOTED_NUMBER``."""
    c = F.col(text) if isinstance(text, str) else text
    return c.contains("NaN") | c.contains("INF") | c.contains("Infinity")


def parse_trips(messages: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Decode each message into the 20 typed trip fields plus broker time.

    A field is null when absent, JSON null, or not of its type (a fraction in
    an integer field, text in a number field, text that is not a timestamp).
    Field names are matched exactly. A null value, broken JSON or a value that
    is not an object gives a row of nulls. Bare ``NaN`` reads as NaN.
    ``kafka_timestamp`` is the broker time. ``keep`` names extra input columns
    to carry along (e.g. ``partition``, ``offset``).
    """
    raw = message_text("value")
    text = F.when(_has_number_word(raw), F.regexp_replace(raw, _QUOTED_NUMBER, '"$1":null')).otherwise(raw)
    # A step of its own, so that the text is made once for all tests on it.
    messages = messages.withColumn("_text", text)
    parsed = F.from_json(json_object_text(F.col("_text")), _WIRE_SCHEMA, STRICT)
    carried = [F.col(c) for c in (keep or [])]
    # inline() of a one-element array makes the decode a generator step: the
    # optimizer cannot copy the JSON decode into every predicate pushed below
    # it, so each message is decoded exactly once.
    row = F.struct(parsed.alias("_trip"), F.col("timestamp").alias("kafka_timestamp"), *carried)
    df = messages.select(F.inline(F.array(row)))
    cols = []
    for name, _ in TRIP_FIELDS:
        src = F.col(f"_trip.{name}")
        if name in TIMESTAMP_FIELDS:
            src = F.when(src.rlike(TIMESTAMP_TEXT), src.try_cast("timestamp"))
        cols.append(src.alias(name))
    return df.select(*cols, "kafka_timestamp", *[c for c in (keep or [])])


def any_field_set(df: DataFrame | None = None) -> Column:
    """True when at least one of the 20 trip fields is non-null."""
    return F.greatest(*[F.col(n).isNotNull() for n in TRIP_FIELD_NAMES])


def records_as_trips(records: DataFrame) -> DataFrame:
    """Trip-file rows renamed to the message field names.

    The broker time of a trip taken straight from a file is its drop-off.
    """
    cols = [F.col(lower).alias(name) for lower, name in zip(RECORD_FIELD_NAMES, TRIP_FIELD_NAMES)]
    return records.select(*cols, F.col("tpep_dropoff_datetime").alias("kafka_timestamp"))


def arrival_time(
    dropoff: str | Column,
    flag: str | Column,
    seed_columns: list[str],
    min_delay: int = 120,
    max_delay: int = 1200,
) -> Column:
    """When the broker receives a trip: its drop-off, or ``min_delay`` to
    ``max_delay`` seconds later (inclusive) when the meter stored and forwarded
    it (flag ``Y`` in any case).

    The delay is a hash of the row's own values, so a retry picks the same
    second and the data set needs no random state.
    """
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    f = F.col(flag) if isinstance(flag, str) else flag
    span = max_delay - min_delay + 1
    delay = F.lit(min_delay) + F.pmod(F.xxhash64(*[F.col(c) for c in seed_columns]), F.lit(span))
    return F.when(F.upper(f) == "Y", F.timestamp_add("SECOND", delay, d)).otherwise(d)


def encode_trips(trips: DataFrame, *, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Keyed JSON messages from trips named with the message field names.

    key = VendorID as decimal text, ``None`` when null; value = one JSON
    object with all 20 fields, nulls written as null, timestamps in
    ``timestamp_format`` (a space by default; ``yyyy-MM-dd'T'HH:mm:ss`` gives
    the gateway's form).
    """
    key = F.coalesce(F.col("VendorID").cast("string"), F.lit("None"))
    value = F.to_json(
        F.struct(*[F.col(n) for n in TRIP_FIELD_NAMES]),
        {"ignoreNullFields": "false", "timestampFormat": timestamp_format},
    )
    trips = trips.withColumns({"key": F.encode(key, "UTF-8"), "value": value})
    # Numbers that JSON lacks are written bare, as the decoder expects them.
    bare = F.regexp_replace("value", _QUOTED_NUMBER, '"$1":$2')
    return trips.withColumn("value", F.encode(F.when(_has_number_word("value"), bare).otherwise(F.col("value")), "UTF-8"))


def _stamped(records: DataFrame) -> DataFrame:
    """Trip-file rows with the time at which the broker receives them."""
    return records.withColumn(
        "_arrival", arrival_time("tpep_dropoff_datetime", "store_and_fwd_flag", list(records.columns))
    )


def _encoded_records(stamped: DataFrame, timestamp_format: str) -> DataFrame:
    renamed = [F.col(lower).alias(name) for lower, name in zip(RECORD_FIELD_NAMES, TRIP_FIELD_NAMES)]
    encoded = encode_trips(stamped.select(*renamed, "_arrival"), timestamp_format=timestamp_format)
    return encoded.select("key", "value", F.col("_arrival").alias("timestamp"))


def trip_messages_from_records(records: DataFrame, *, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Keyed JSON messages for trip-file rows, stamped with their arrival.

    One message per row, repeats included; the delay of a stored-and-
    forwarded trip is a hash of the row's own values.
    """
    return _encoded_records(_stamped(records), timestamp_format)


def _in_order(df: DataFrame, time: str) -> DataFrame:
    order = spread_key(df, time)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _append_once(ordered: DataFrame, target: str, publish_id: str) -> None:
    folder = f"{target.rstrip('/')}/publish_id={publish_id}"
    if not path_exists(ordered.sparkSession, f"{folder}/_SUCCESS"):
        ordered.write.mode("overwrite").parquet(folder)


def publish_messages(
    messages: DataFrame,
    target: str,
    *,
    publish_id: str,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Append ``key, value, timestamp`` messages to the trip topic.

    Offline the topic is a Parquet table; each publish goes to its own
    ``publish_id=...`` folder, and an id that was published before is left as
    it is, so neither readers nor streams see a retried message twice. Rows
    are written in arrival order.
    """
    out = messages.select("key", "value", "timestamp")
    if kafka_options is not None:
        out.write.format("kafka").options(**kafka_options).option("topic", target).save()
        return
    _append_once(_in_order(out, "timestamp"), target, publish_id)


def publish_records(records: DataFrame, target: str, *, publish_id: str) -> None:
    """Append the messages of trip-file rows to the topic folder, as
    ``publish_messages`` does.

    The rows are put in arrival order before they are encoded: sampling for
    the ranges then reads trips only, and trips are smaller to shuffle than
    their JSON.
    """
    ordered = _in_order(_stamped(records), "_arrival")
    _append_once(_encoded_records(ordered, "yyyy-MM-dd HH:mm:ss"), target, publish_id)


# Reasons a message is set aside, in the order they are tested.
NULL_VALUE = "null value"
MALFORMED = "malformed"
NOT_AN_OBJECT = "not an object"
NO_TRIP_FIELDS = "no trip fields"

def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a readable trip) and ``value_text``.

    The reason is the first of: null value, malformed (not valid UTF-8 JSON),
    not an object (valid JSON of another kind), no trip fields (an object in
    which no trip field decodes to a value).
    """
    trips = parse_trips(messages, keep=["value", "partition", "offset", "timestamp"])
    text = message_text("value")
    # An object parses as a map; other JSON kinds and broken text do not.
    is_object = F.from_json(json_object_text(text), "map<string,string>", STRICT).isNotNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(is_object, F.when(~any_field_set(trips), F.lit(NO_TRIP_FIELDS)))
        .when(is_json(text), F.lit(NOT_AN_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )
    return trips.withColumns(
        {"reason": reason, "value_text": F.make_valid_utf8(text)}
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as a trip, with the reason."""
    return (
        classify_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "value_text", "reason")
    )


QUARANTINE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value_text string, reason string"


def set_aside_unreadable(messages: DataFrame, quarantine_path: str, *, run_id: str) -> DataFrame:
    """Write the messages that cannot be read as a trip to their own table and
    return the readable trips (the 20 fields and broker time).

    The quarantined rows of one run go to ``quarantine_path/run_id=...``,
    which a retry of the same run overwrites. The returned DataFrame is lazy:
    the main flow decodes the messages again when it runs, which costs less
    than holding every decoded message between the two uses.
    """
    classified = classify_messages(messages)
    (
        classified.filter(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "value_text", "reason")
        .write.mode("overwrite")
        .parquet(f"{quarantine_path.rstrip('/')}/run_id={run_id}")
    )
    return classified.filter(F.col("reason").isNull()).select(*TRIP_FIELD_NAMES, "kafka_timestamp")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every quarantined message written under ``quarantine_path``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{quarantine_path.rstrip('/')}/run_id=*")


def backfill_slices(messages: DataFrame, slice_seconds: int = 3600, time: str = "timestamp") -> DataFrame:
    """Tag each message with its arrival-time slice.

    slice = floor(epoch seconds of the broker time / slice_seconds); every row
    lands in exactly one slice and nothing is held back. ``time`` names the
    column that holds the broker time (``kafka_timestamp`` in decoded trips).
    """
    micros = F.unix_micros(F.col(time))
    step = slice_seconds * 1_000_000
    # micros - pmod(micros, step) is an exact multiple of step, so the
    # division below is exact.
    sl = ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("bigint")
    return messages.withColumn("slice", sl)


def read_slices(spark: SparkSession, target: str) -> DataFrame:
    """Slices written by ``write_slices``: the broker's columns plus ``slice``."""
    schema = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField("slice", T.LongType(), True)])
    return spark.read.schema(schema).parquet(target)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages appended by ``publish_messages`` (``key, value, timestamp``)."""
    schema = "key binary, value binary, timestamp timestamp"
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/publish_id=*")


def write_slices(sliced: DataFrame, target: str) -> None:
    """Write one folder per slice (``slice=N``), ready to be fed in order; other slices stay."""
    # Range partitioning on (slice, timestamp, tie-breakers) spreads a busy
    # slice, or a busy broker instant, over several tasks instead of one.
    (
        sliced.repartitionByRange(F.col("slice"), F.col("timestamp"), *tie_breakers(sliced))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slice")
        .parquet(target)
    )
