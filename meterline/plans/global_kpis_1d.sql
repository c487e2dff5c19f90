-- City-wide per 1 day window: trips, revenue, mean speed and mean tip ratio.
SELECT '1' AS shard_id,
       time_bucket(INTERVAL 1 DAY, event_time) AS window_start,
       time_bucket(INTERVAL 1 DAY, event_time) + INTERVAL 1 DAY AS window_end,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(speed_mph) AS avg_speed_mph,
       avg(tip_ratio) AS avg_tip_ratio
FROM kept
GROUP BY 2, 3
