-- Each zone's newest current row of zone_performance_30m.
SELECT window_start, window_end, pickup_zone, total_trips, total_revenue, avg_fare_per_mile,
       avg_speed_mph, avg_duration_sec
FROM (
  SELECT * FROM (SELECT DISTINCT * FROM metric_updates WHERE table_name = 'zone_performance_30m')
  QUALIFY row_number() OVER (PARTITION BY window_start, pickup_zone ORDER BY batch_id DESC) = 1
)
QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY window_start DESC) = 1
