"""Quotes and forecasts against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from meterline.operators import demand as D
from meterline.plans import jobs
from meterline.plans import trips as P


def test_exact_values_at_a_percent(spark):
    nan = float("nan")
    values = {"a": [5.0, 1.0, 1.0, 2.0], "b": [nan, 3.0, nan], "c": [7.0] * 10 + [9.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = D.value_at_percent(rows, ["k"], "v", {"half": 50, "most": 90}).orderBy("k").collect()
    assert [(r.k, str(r.half), str(r.most)) for r in got] == [("a", "1.0", "5.0"), ("b", "nan", "nan"), ("c", "7.0", "7.0")]


def test_zone_pairs_match_sorted_trips(spark, sf_small):
    zones = {r.location_id: r.zone for r in P.zones(spark, sf_small).collect()}
    groups = defaultdict(list)
    for t in P.file_trips_enriched(spark, sf_small).collect():
        groups[t.pickup_zone, zones.get(t.DOLocationID, "Unknown"), t.peak_category].append(t)
    expected = {}
    for key, trips in groups.items():
        seconds, prices = sorted(t.trip_duration_sec for t in trips), sorted(t.total_amount for t in trips)
        half, most = -(-len(trips) * 50 // 100) - 1, -(-len(trips) * 90 // 100) - 1
        expected[key] = (len(trips), seconds[half], seconds[most], prices[half])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.zone_pair_travel_times(spark, sf_small).collect()}
    assert got == expected


def test_forecast_covers_every_hour_and_keeps_up_with_a_plain_mean(spark, sf_medium):
    trips = P.file_trips_enriched(spark, sf_medium).select("pickup_zone", "event_time", "event_date").cache()
    rows = trips.collect()
    last = max(r.event_date for r in rows)
    start, first = last - timedelta(days=6), min(r.event_date for r in rows)
    plain, actual = defaultdict(float), defaultdict(int)
    for r in rows:
        if r.event_date < start:
            plain[r.pickup_zone, r.event_time.hour] += 1 / (start - first).days
        else:
            actual[r.pickup_zone, r.event_time.replace(minute=0, second=0)] += 1
    got = D.zone_demand_forecast(trips).collect()
    assert len(got) == len({r.pickup_zone for r in rows}) * 7 * 24 == len({(r.pickup_zone, r.hour_start) for r in got})
    assert all(r.actual_trips == actual[r.pickup_zone, r.hour_start] for r in got)
    assert all(r.predicted_trips >= 0 for r in got)
    error = sum((r.predicted_trips - r.actual_trips) ** 2 for r in got)
    assert error <= 1.05 * sum((plain[r.pickup_zone, r.hour_start.hour] - r.actual_trips) ** 2 for r in got)


def test_forecast_follows_the_busy_weekday_and_needs_history(spark):
    # Trips made up for the test: one zone, 40 an hour on Saturdays, else 10, for four weeks.
    days = spark.range(28).select(F.date_add(F.lit("2025-03-03").cast("date"), F.col("id").cast("int")).alias("event_date"))
    trips = days.select(
        F.lit("Z").alias("pickup_zone"),
        (F.col("event_date").cast("timestamp") + F.expr("INTERVAL 9 HOURS")).alias("event_time"),
        "event_date",
        F.explode(F.sequence(F.lit(1), F.when(F.dayofweek("event_date") == 7, 40).otherwise(10))),
    )
    nine = {r.hour_start.isoweekday(): r.predicted_trips for r in D.zone_demand_forecast(trips).collect() if r.hour_start.hour == 9}
    assert len(nine) == 7 and nine[6] > 1.2 * nine[5]
    assert D.zone_demand_forecast(trips.filter("event_date < '2025-03-10'")).count() == 0
    assert D.zone_demand_forecast(trips.limit(0)).count() == 0


def test_cab_balance_matches_single_moves(spark, sf_small):
    zones = {r.location_id: r.zone for r in P.zones(spark, sf_small).collect()}
    moves = defaultdict(lambda: [0, 0])
    for t in P.file_trips_enriched(spark, sf_small).collect():
        for zone, time, k in ((t.pickup_zone, t.tpep_pickup_datetime, 0), (zones.get(t.DOLocationID, "Unknown"), t.tpep_dropoff_datetime, 1)):
            moves[zone, time.replace(minute=0, second=0)][k] += 1
    got = jobs.zone_cab_balance(spark, sf_small).collect()
    assert {(r.zone, r.hour_start): [r.departures, r.arrivals] for r in got} == moves
    for r in got[::7]:
        day = [v for (zone, hour), v in moves.items() if zone == r.zone and hour.date() == r.hour_start.date() and hour <= r.hour_start]
        assert r.surplus == sum(arrivals - departures for departures, arrivals in day)


def test_alerts_cover_every_breaching_score(spark, sf_small):
    count = lambda df, condition: df.filter(f"NOT isnan(ratio) AND round(ratio, 6) {condition}").count()
    demand = jobs.demand_spike_scores(spark, sf_small)
    expected = count(jobs.fare_drop_scores(spark, sf_small), "<= 0.5") + count(demand, "<= 0.5") + count(demand, ">= 2")
    expected += count(jobs.payment_outage_scores(spark, sf_small), "<= 0.5")
    assert jobs.raise_metric_alerts(spark, sf_small).agg(F.sum("windows")).first()[0] == expected > 0
