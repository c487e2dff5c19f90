-- Per 30-minute window: trips, card share, its mean over the windows
-- starting in the six hours before, and their ratio.
SELECT window_start, total_trips, card_share, baseline,
       CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL ELSE card_share / baseline END AS ratio
FROM (
  SELECT *, avg(card_share) OVER (
           ORDER BY window_start
           RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS baseline
  FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start,
           count(*) AS total_trips,
           count(*) FILTER (WHERE payment_desc = 'Credit Card') / count(*) AS card_share
    FROM kept GROUP BY 1
  )
)
