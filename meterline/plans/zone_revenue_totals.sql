-- Revenue over all current rows of zone_performance_1h, per zone.
SELECT pickup_zone, sum(total_revenue) AS total_revenue, count(*) AS windows
FROM (
  SELECT * FROM (SELECT DISTINCT * FROM metric_updates WHERE table_name = 'zone_performance_1h')
  QUALIFY row_number() OVER (PARTITION BY window_start, pickup_zone ORDER BY batch_id DESC) = 1
)
GROUP BY 1
