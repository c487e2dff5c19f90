-- Trips per rush-hour category and 1 day window.
SELECT time_bucket(INTERVAL 1 DAY, event_time) AS window_start,
       peak_category,
       count(*) AS total_trips
FROM kept
GROUP BY 1, 2
