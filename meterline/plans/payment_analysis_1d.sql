-- Trips and mean tip ratio per payment label and 1 day window.
SELECT time_bucket(INTERVAL 1 DAY, event_time) AS window_start,
       payment_desc AS payment_type,
       count(*) AS total_trips,
       avg(tip_ratio) AS avg_tip_ratio
FROM kept
GROUP BY 1, 2
