-- Trips and mean duration for all 168 weekday-by-hour cells.
SELECT c.pickup_weekday, c.pickup_hour,
       count(k.event_time) AS total_trips,
       avg(k.trip_duration_sec) AS avg_trip_duration_sec
FROM (SELECT CAST(d AS INTEGER) AS pickup_weekday, CAST(h AS INTEGER) AS pickup_hour
      FROM range(1, 8) t(d), range(0, 24) s(h)) c
LEFT JOIN kept k ON k.pickup_weekday = c.pickup_weekday AND k.pickup_hour = c.pickup_hour
GROUP BY 1, 2
