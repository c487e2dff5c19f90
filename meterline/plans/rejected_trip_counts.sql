-- Messages per first failing cleaning rule, and their share of all messages.
SELECT reason, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
FROM (
  SELECT CASE
           WHEN VendorID IS NULL AND tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL AND passenger_count IS NULL AND trip_distance IS NULL AND RatecodeID IS NULL AND store_and_fwd_flag IS NULL AND PULocationID IS NULL AND DOLocationID IS NULL AND payment_type IS NULL AND fare_amount IS NULL AND extra IS NULL AND mta_tax IS NULL AND tip_amount IS NULL AND tolls_amount IS NULL AND improvement_surcharge IS NULL AND total_amount IS NULL AND congestion_surcharge IS NULL AND Airport_fee IS NULL AND cbd_congestion_fee IS NULL THEN 'unreadable'
           WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 500, false) THEN 'distance'
           WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers'
           WHEN NOT coalesce(total_amount > 0, false) THEN 'total'
           WHEN NOT coalesce(dur > 60 AND dur < 14400, false) THEN 'duration'
           ELSE 'kept' END AS reason
  FROM (
    SELECT *, CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
                   - floor(epoch_us(tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS dur
    FROM parsed_trips
  )
)
GROUP BY 1
