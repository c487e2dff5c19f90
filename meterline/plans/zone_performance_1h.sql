-- Per pickup zone and 1 hour window: trips, revenue and plain means of fare per mile, speed and duration.
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       pickup_zone,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(fare_per_mile) AS avg_fare_per_mile,
       avg(speed_mph) AS avg_speed_mph,
       avg(trip_duration_sec) AS avg_duration_sec
FROM kept
GROUP BY 1, 2, 3
