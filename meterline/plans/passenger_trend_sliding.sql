-- One-hour windows starting every 15 minutes: trips and mean passengers.
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trips, avg(passenger_count) AS avg_passengers
FROM (
  SELECT k.passenger_count,
         time_bucket(INTERVAL 15 MINUTE, k.event_time) - r.i * INTERVAL 15 MINUTE AS ws
  FROM kept k, range(0, 4) r(i)
)
GROUP BY 1, 2
