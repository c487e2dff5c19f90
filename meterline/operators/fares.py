"""What a trip usually costs, learned from the trips of other days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dollars beyond which a fare counts as this much when the tariff is learned.
MAX_FARE = 5_000
#: Trips on other days that a rate code needs for a tariff of its own.
LEAST_TRIPS = 30

FARE_COLUMNS = [
    "event_date",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "pickup_zone",
    "trip_distance",
    "trip_duration_sec",
    "fare_amount",
]

_SUMS = ("n", "x", "y", "z", "xx", "xy", "yy", "xz", "yz")


def _miles() -> Column:
    """Distance in hundredths of a mile."""
    return F.round(F.col("trip_distance") * 100).cast("long")


def _daily_sums(trips: DataFrame) -> DataFrame:
    """Per date and rate code, and per date over all codes, what a least-squares fit needs.

    Distance, duration and fare are whole hundredths, seconds and cents, so the
    sums are exact and a day can be taken out again without a trace.
    """
    fare = F.col("fare_amount")
    finite = F.abs(fare) < float("inf")
    cents = F.round(F.greatest(F.least(fare, F.lit(float(MAX_FARE))), F.lit(-float(MAX_FARE))) * 100).cast("long")
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    terms = {"n": F.lit(1), "x": x, "y": y, "z": z, "xx": x * x, "xy": x * y, "yy": y * y, "xz": x * z, "yz": y * z}
    rows = trips.select(
        "event_date", F.col("RatecodeID").alias("code"), _miles().alias("x"), F.col("trip_duration_sec").alias("y"),
        F.when(finite, cents).alias("z"),
    )
    sums = [F.sum(F.when(z.isNotNull(), term).otherwise(0).cast("decimal(20,0)")).alias(name) for name, term in terms.items()]
    by_code = rows.groupBy("event_date", "code").agg(*sums).withColumn("all_codes", F.lit(False))
    every = by_code.withColumns({"code": F.lit(None).cast("long"), "all_codes": F.lit(True)})
    return (
        by_code.unionByName(every)
        .groupBy("event_date", "code", "all_codes")
        .agg(*[F.sum(name).cast("decimal(38,0)").alias(name) for name in _SUMS])
    )


def tariffs_of_other_days(trips: DataFrame) -> DataFrame:
    """For each date and rate code, the tariff that the trips of all other dates follow.

    A meter charges by distance and by time: fare = base + per_mile *
    miles + per_second * seconds, fitted by least squares. Codes with few
    trips on other dates take the tariff over all codes, or the mean fare where
    that can't be fitted either. Without any other fare, all three are null.
    The result has a row for each date and code, whatever the number of trips.
    """
    days = _daily_sums(trips)
    code = Window.partitionBy("all_codes", "code")
    others = days.select(
        "event_date", "code", "all_codes", *[(F.sum(s).over(code) - F.col(s)).cast("double").alias(s) for s in _SUMS]
    )
    mean = {s: F.try_divide(F.col(s), F.col("n")) for s in _SUMS}
    spread = lambda a, b: mean[a + b] - mean[a] * mean[b]
    xx, xy, yy, xz, yz = (spread(*pair) for pair in ("xx", "xy", "yy", "xz", "yz"))
    fits = (F.col("n") >= LEAST_TRIPS) & (xx * yy - xy * xy > 1e-6 * xx * yy)
    per_x = F.when(fits, F.try_divide(xz * yy - yz * xy, xx * yy - xy * xy))
    per_y = F.when(fits, F.try_divide(yz * xx - xz * xy, xx * yy - xy * xy))
    fitted = others.select(
        "event_date", "code", "all_codes", mean["x"].alias("x"), mean["y"].alias("y"), mean["z"].alias("z"),
        per_x.alias("per_x"), per_y.alias("per_y"),
    )
    tariff = F.struct(
        # Hundredths of a mile and cents cancel out in the price of a mile.
        ((F.col("z") - F.coalesce(F.col("per_x") * F.col("x") + F.col("per_y") * F.col("y"), F.lit(0.0))) / 100).alias("base"),
        F.coalesce("per_x", F.lit(0.0)).alias("per_mile"),
        (F.coalesce("per_y", F.lit(0.0)) / 100).alias("per_second"),
    )
    fitted = fitted.select("event_date", "code", "all_codes", F.col("per_x").isNotNull().alias("fits"), tariff.alias("tariff"))
    own = fitted.filter(~F.col("all_codes"))
    general = fitted.filter("all_codes").select("event_date", F.col("tariff").alias("general"))
    chosen = F.when(F.col("fits"), F.col("tariff")).otherwise(F.col("general"))
    return own.join(general, "event_date").select("event_date", "code", chosen.alias("tariff")).select(
        "event_date", "code", "tariff.*"
    )


def unusual_trip_fares(trips: DataFrame) -> DataFrame:
    """Each enriched trip with the fare that such a trip usually has, and the difference.

    The expected fare comes from the trips of other dates alone, and from the
    trip's rate code, distance and duration, never from what was paid.
    """
    tariffs = tariffs_of_other_days(trips).withColumnRenamed("event_date", "_date")
    same = [trips["event_date"].eqNullSafe(tariffs["_date"]), trips["RatecodeID"].eqNullSafe(tariffs["code"])]
    expected = F.col("base") + F.col("per_mile") * F.col("trip_distance") + F.col("per_second") * F.col("trip_duration_sec")
    return trips.select(*FARE_COLUMNS).join(tariffs, same, "left").select(
        *FARE_COLUMNS, expected.alias("expected_fare"), (F.col("fare_amount") - expected).alias("difference")
    )
