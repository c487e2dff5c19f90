-- Hourly trips, mean fare and mean passengers per pickup borough.
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       pickup_borough AS borough,
       count(*) AS total_trips,
       avg(fare_amount) AS avg_fare_amount,
       avg(passenger_count) AS avg_passengers
FROM kept
GROUP BY 1, 2, 3
