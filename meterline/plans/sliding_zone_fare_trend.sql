-- One-hour windows starting every 15 minutes: trips and mean fare per zone.
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, pickup_zone,
       count(*) AS total_trips, avg(fare_amount) AS avg_fare_amount
FROM (
  SELECT k.pickup_zone, k.fare_amount,
         time_bucket(INTERVAL 15 MINUTE, k.event_time) - r.i * INTERVAL 15 MINUTE AS ws
  FROM kept k, range(0, 4) r(i)
)
GROUP BY 1, 2, 3
