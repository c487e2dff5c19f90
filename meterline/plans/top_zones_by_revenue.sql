-- The ten zones with the highest accumulated revenue in zone_performance_1h.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_zone) AS INTEGER) AS rank,
       pickup_zone, total_revenue
FROM (
  SELECT pickup_zone, sum(total_revenue) AS total_revenue
  FROM (
    SELECT * FROM (SELECT DISTINCT * FROM metric_updates WHERE table_name = 'zone_performance_1h')
    QUALIFY row_number() OVER (PARTITION BY window_start, pickup_zone ORDER BY batch_id DESC) = 1
  )
  GROUP BY 1
)
WHERE total_revenue IS NOT NULL
QUALIFY rank <= 10
