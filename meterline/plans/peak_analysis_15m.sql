-- Trips per rush-hour category and 15 minutes window.
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       peak_category,
       count(*) AS total_trips
FROM kept
GROUP BY 1, 2
