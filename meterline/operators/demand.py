"""Quotes and forecasts from past trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at_percent(trips: DataFrame, key: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, the smallest ``value`` that at least so many percent of its rows don't exceed.

    Exact, unlike a sketch: rows are first counted by value, so what is sorted
    grows with a group's distinct values and not with its trips.
    """
    counts = trips.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*key)
    ranked = counts.withColumns(
        {"_up_to": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)}
    )
    return ranked.groupBy(*key).agg(
        *[
            F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value))).alias(name)
            for name, percent in percents.items()
        ]
    )


def zone_pair_travel_times(trips: DataFrame) -> DataFrame:
    """Typical and slow travel times and the usual price between two zones, per rush-hour category.

    Needs ``dropoff_zone`` (see ``enrich.with_dropoff_zone``).
    """
    key = ["pickup_zone", "dropoff_zone", "peak_category"]
    total = trips.groupBy(*key).agg(F.count(F.lit(1)).alias("total_trips"))
    seconds = value_at_percent(
        trips, key, "trip_duration_sec", {"median_duration_sec": 50, "p90_duration_sec": 90}
    )
    price = value_at_percent(trips, key, "total_amount", {"median_total_amount": 50})
    return total.join(seconds, key).join(price, key)


def zone_cab_balance(trips: DataFrame) -> DataFrame:
    """Per zone and hour: cabs that trips take away and bring in, and the surplus since midnight.

    Needs ``dropoff_zone`` (see ``enrich.with_dropoff_zone``). Each task counts
    its trips before the shuffle; the running sum then sees 24 rows per zone and day.
    """
    def move(zone: str, time: str, departures: int, arrivals: int):
        return F.struct(
            F.col(zone).alias("zone"),
            F.date_trunc("hour", time).alias("hour_start"),
            F.lit(departures).alias("departures"),
            F.lit(arrivals).alias("arrivals"),
        )

    moves = trips.select(
        F.inline(
            F.array(
                move("pickup_zone", "tpep_pickup_datetime", 1, 0), move("dropoff_zone", "tpep_dropoff_datetime", 0, 1)
            )
        )
    )
    hours = moves.groupBy("zone", "hour_start").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    since_midnight = Window.partitionBy("zone", F.to_date("hour_start")).orderBy("hour_start")
    return hours.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))


# Past days that a zone's hour, and trips that a weekday's hour, must outweigh before its own
# figures count more than the general ones.
PRIOR_DAYS = 14
PRIOR_TRIPS = 200


def zone_demand_forecast(trips: DataFrame, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` days of hourly pickups per zone from all days before.

    A zone's mean for an hour of the day is drawn towards its daily mean spread
    like the city's day, the more so the shorter the history. It is then scaled
    by how busy the city is in that hour of that weekday. Hours without trips
    have rows too, and so have zones that occur only in the forecast days.
    """
    hours = trips.groupBy("pickup_zone", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("actual_trips")
    )
    first, last = trips.agg(F.min("event_date"), F.max("event_date")).first()
    start = None if last is None else last - timedelta(days=days - 1)
    past_days = 0 if last is None else (start - first).days
    grid_start = F.lit(start).cast("timestamp")
    if past_days < 1:
        return hours.select("pickup_zone", "hour_start", "actual_trips", F.lit(0.0).alias("predicted_trips")).limit(0)

    past = hours.filter(F.col("hour_start") < grid_start).withColumns(
        {"hour": F.hour("hour_start"), "weekday": F.dayofweek("hour_start")}
    )
    by_zone_hour = past.groupBy("pickup_zone", "hour").agg(F.sum("actual_trips").alias("zone_hour_trips"))
    by_zone = past.groupBy("pickup_zone").agg(F.sum("actual_trips").alias("zone_trips"))
    # At most 24 and 168 rows.
    by_hour = past.groupBy("hour").agg(F.sum("actual_trips").alias("hour_trips"))
    by_week_hour = past.groupBy("weekday", "hour").agg(F.sum("actual_trips").alias("week_hour_trips"))
    calendar = trips.sparkSession.range(past_days).select(
        F.dayofweek(F.date_add(F.lit(first), F.col("id").cast("int"))).alias("weekday")
    )
    weekdays = calendar.groupBy("weekday").agg(F.count(F.lit(1)).alias("weekday_days"))

    step = F.expr("INTERVAL 1 HOUR")
    grid = hours.select("pickup_zone").distinct().select(
        "pickup_zone",
        F.explode(F.sequence(grid_start, grid_start + F.make_dt_interval(F.lit(days), F.lit(-1)), step)).alias("hour_start"),
    )
    joined = (
        grid.join(hours, ["pickup_zone", "hour_start"], "left")
        .withColumns({"hour": F.hour("hour_start"), "weekday": F.dayofweek("hour_start")})
        .join(by_zone_hour, ["pickup_zone", "hour"], "left")
        .join(by_zone, "pickup_zone", "left")
        .join(by_hour, "hour", "left")
        .join(by_week_hour, ["weekday", "hour"], "left")
        .join(weekdays, "weekday", "left")
        .fillna(0)
        .withColumn("city_trips", F.lit(past.agg(F.sum("actual_trips")).first()[0] or 0))
    )
    like_the_city = F.try_divide(F.col("zone_trips") * F.col("hour_trips"), F.lit(past_days) * F.col("city_trips"))
    usual = (F.col("zone_hour_trips") + PRIOR_DAYS * F.coalesce(like_the_city, F.lit(0.0))) / (past_days + PRIOR_DAYS)
    expected = F.col("hour_trips") * F.col("weekday_days") / past_days
    busy = (F.col("week_hour_trips") + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    return joined.select(
        "pickup_zone", "hour_start", F.col("actual_trips").cast("bigint"), (usual * busy).alias("predicted_trips")
    )
