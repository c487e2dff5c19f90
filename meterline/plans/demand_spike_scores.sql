-- Per zone 30-minute row: total_trips, its mean over the same zone's rows starting in
-- the six hours before, and their ratio.
SELECT window_start, pickup_zone, value, baseline,
       CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL ELSE value / baseline END AS ratio
FROM (
  SELECT *, avg(value) OVER (
           PARTITION BY pickup_zone ORDER BY window_start
           RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS baseline
  FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, pickup_zone,
           CAST(count(*) AS DOUBLE) AS value
    FROM kept GROUP BY 1, 2
  )
)
