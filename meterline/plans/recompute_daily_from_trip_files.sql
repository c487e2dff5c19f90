-- reads: file trips
-- One-day per-zone metrics recomputed from the month-filtered trip files.
SELECT time_bucket(INTERVAL 1 DAY, event_time) AS window_start,
       time_bucket(INTERVAL 1 DAY, event_time) + INTERVAL 1 DAY AS window_end,
       pickup_zone,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(fare_per_mile) AS avg_fare_per_mile,
       avg(speed_mph) AS avg_speed_mph,
       avg(trip_duration_sec) AS avg_duration_sec
FROM kept
GROUP BY 1, 2, 3
