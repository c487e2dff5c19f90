"""Bodies posted to the ingestion gateway, split into trip messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.json import BARE_NAN, is_json
from meterline.session import list_dirs, path_exists
from meterline.sources.messages import publish_messages

TRIPS_ENDPOINT = "/trips"
TRIP_ENDPOINT = "/trip"

# JSON has no NaN, but bodies may hold a bare one. This number stands for it while a body is
# taken apart, so that it doesn't turn into text.
_NAN_NUMBER = "-8087565654321987"


def _elements(uploads: DataFrame) -> DataFrame:
    """Per upload: the payload as an array of elements, both as variants
    (to know each element's kind) and as raw JSON text (to keep numbers as
    written). A ``/trip`` body is wrapped into a one-element array; a body
    that does not parse as the endpoint requires gives null arrays."""
    payload = F.col("payload")

    def without_nan(instead: str) -> Column:
        # Few bodies hold a NaN, and looking for the word costs less than the pattern.
        return F.when(payload.contains("NaN"), F.regexp_replace(payload, BARE_NAN, f"$1{instead}")).otherwise(payload)

    whole = F.when(is_json(payload, without_nan("null")), without_nan(_NAN_NUMBER))
    single = F.concat(F.lit("["), whole, F.lit("]"))
    body = F.when(F.col("endpoint") == TRIP_ENDPOINT, single).when(F.col("endpoint") == TRIPS_ENDPOINT, whole)
    # Steps of their own, so that a body is tested once and taken apart once for each kind of array.
    df = uploads.withColumn("_body", body)
    df = df.withColumns({"_elems": F.from_json("_body", "array<variant>"), "_texts": F.from_json("_body", "array<string>")})
    single_object = (F.size("_elems") == 1) & F.expr("schema_of_variant(_elems[0]) LIKE 'OBJECT%'")
    ok = (
        F.when(F.col("endpoint") == TRIPS_ENDPOINT, F.col("_elems").isNotNull())
        .when(F.col("endpoint") == TRIP_ENDPOINT, F.coalesce(single_object, F.lit(False)))
        .otherwise(F.lit(False))
    )
    return df.withColumn("_accepted", F.coalesce(ok, F.lit(False)))


def upload_acceptance(uploads: DataFrame) -> DataFrame:
    """Per upload: accepted or rejected, and how many messages it produces."""
    df = _elements(uploads)
    return df.select(
        "upload_id",
        "client_host",
        "endpoint",
        F.when(F.col("_accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("_accepted"), F.size("_elems")).otherwise(F.lit(0)).cast("bigint").alias("accepted"),
    )


def split_batches(uploads: DataFrame) -> DataFrame:
    """One keyed trip message per element of every accepted upload.

    Elements are not validated. key = the element's VendorID as written
    (``None`` for JSON null, empty when absent or the element is not an
    object); value = the element as JSON text, unknown fields kept.
    """
    elements = F.arrays_zip(F.col("_elems").alias("v"), F.col("_texts").alias("t"))
    # Rejected bodies have no elements here. A filter on them would be moved below the
    # decoding and repeat it for its own test.
    exploded = _elements(uploads).select(
        "upload_id",
        "received_at",
        F.posexplode(F.when(F.col("_accepted"), elements)).alias("element_index", "e"),
    )
    elem = F.col("e.v")
    raw = F.col("e.t")
    # Only an object can have a VendorID; the kind of all others costs more to find.
    vendor = F.expr("variant_get(e.v, '$.VendorID')")
    kind = F.expr("schema_of_variant(e.v)")
    # Strings and nulls lose their JSON form in the raw text column; the
    # variant renders them back.
    value = F.when(vendor.isNull() & kind.isin("STRING", "VOID"), F.to_json(elem)).otherwise(raw)
    key = (
        F.when(vendor.isNull(), F.lit(""))
        .when(F.expr("is_variant_null(variant_get(e.v, '$.VendorID'))"), F.lit("None"))
        .otherwise(F.get_json_object(raw, "$.VendorID"))
    )
    def text(c: Column) -> Column:
        return F.encode(F.replace(c, F.lit(_NAN_NUMBER), F.lit("NaN")), "UTF-8")

    return exploded.select(
        "upload_id",
        F.col("element_index").cast("int"),
        text(F.coalesce(key, F.lit(""))).alias("key"),
        text(value).alias("value"),
        "received_at",
    )


def publish_uploads(uploads: DataFrame, topic: str, *, publish_id: str) -> None:
    """Append every element of every accepted upload to the trip topic as
    its own message, stamped with the upload's arrival time. Rejected bodies
    produce no message and do not stop the job."""
    publish_split(split_batches(uploads), topic, publish_id=publish_id)


def publish_split(split: DataFrame, topic: str, *, publish_id: str) -> None:
    """Append messages that ``split_batches`` made to the trip topic."""
    publish_messages(split.select("key", "value", F.col("received_at").alias("timestamp")), topic, publish_id=publish_id)


def append_new_uploads(uploads: DataFrame, topic: str) -> None:
    """Append the trips of uploads that ``topic`` doesn't hold yet.

    Each message keeps its ``upload_id`` as one more column, which stream
    readers leave out. So an upload that is handled again, in whatever batch,
    adds nothing. An append that was cut short is written anew.
    """
    spark = uploads.sparkSession
    done = [n for n in sorted(list_dirs(spark, topic)) if path_exists(spark, f"{topic}/{n}/_SUCCESS")]
    if done:
        held = spark.read.schema("upload_id bigint").parquet(*[f"{topic}/{n}" for n in done])
        uploads = uploads.join(held.distinct(), "upload_id", "left_anti")
    messages = split_batches(uploads).select("upload_id", "key", "value", F.col("received_at").alias("timestamp"))
    messages.write.mode("overwrite").parquet(f"{topic}/append={len(done):06d}")
