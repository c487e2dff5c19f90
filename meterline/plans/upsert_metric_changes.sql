-- Current rows of the metric change feed: per key (nulls equal), the row of
-- the greatest batch id; exact repeats collapse to one.
SELECT table_name, batch_id, window_start, window_end, shard_id, pickup_zone, peak_category,
       payment_type, total_trips, total_revenue, avg_fare_per_mile, avg_speed_mph,
       avg_duration_sec, avg_tip_ratio
FROM (SELECT DISTINCT * FROM metric_updates)
QUALIFY row_number() OVER (
  PARTITION BY table_name, window_start, shard_id, pickup_zone, peak_category, payment_type
  ORDER BY batch_id DESC) = 1
