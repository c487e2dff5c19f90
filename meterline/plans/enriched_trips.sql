-- Kept and enriched trips for DuckDB, reading the CTE parsed_trips (the
-- decoded messages) and table taxi_zones: cleaning rules, event time,
-- calendar columns, per-trip measures, labels and the pickup zone.
WITH timed AS (
  SELECT *,
         CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
              - floor(epoch_us(tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS trip_duration_sec
  FROM parsed_trips
),
kept AS (
  SELECT *, coalesce(tpep_pickup_datetime, kafka_timestamp) AS event_time
  FROM timed
  WHERE trip_distance > 0 AND trip_distance < 500
    AND passenger_count > 0
    AND total_amount > 0
    AND trip_duration_sec > 60 AND trip_duration_sec < 14400
),
labelled AS (
  SELECT *,
         CAST(event_time AS DATE) AS event_date,
         CAST(hour(event_time) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(event_time) + 1 AS INTEGER) AS pickup_weekday,
         CASE WHEN trip_duration_sec > 0 THEN trip_distance / (trip_duration_sec / 3600.0) ELSE 0.0 END AS speed_mph,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE 0.0 END AS fare_per_mile,
         CASE WHEN total_amount > 0 THEN tip_amount / total_amount ELSE 0.0 END AS tip_ratio,
         dayofweek(event_time) IN (0, 6) AS is_weekend
  FROM kept
)
SELECT l.VendorID, l.tpep_pickup_datetime, l.tpep_dropoff_datetime, l.passenger_count, l.trip_distance,
       l.RatecodeID, l.store_and_fwd_flag, l.PULocationID, l.DOLocationID, l.payment_type, l.fare_amount,
       l.extra, l.mta_tax, l.tip_amount, l.tolls_amount, l.improvement_surcharge, l.total_amount,
       l.congestion_surcharge, l.Airport_fee, l.cbd_congestion_fee, l.kafka_timestamp, l.trip_duration_sec,
       l.event_time, l.event_date, l.pickup_hour, l.pickup_weekday, l.speed_mph, l.fare_per_mile,
       l.tip_ratio, l.is_weekend,
       CASE WHEN NOT l.is_weekend AND l.pickup_hour BETWEEN 16 AND 19 THEN 'PM Rush'
            WHEN NOT l.is_weekend AND l.pickup_hour BETWEEN 7 AND 9 THEN 'AM Rush'
            ELSE 'Off-Peak' END AS peak_category,
       CASE WHEN l.payment_type = 1 THEN 'Credit Card'
            WHEN l.payment_type = 2 THEN 'Cash'
            ELSE 'Other' END AS payment_desc,
       coalesce(z.zone, 'Unknown') AS pickup_zone,
       coalesce(z.borough, 'Unknown') AS pickup_borough
FROM labelled l
LEFT JOIN taxi_zones z ON z.location_id = l.PULocationID
