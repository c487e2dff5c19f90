-- Rows at each stage from trip files through messages to kept trips.
SELECT 'file_rows' AS stage, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'month_rows', count(*) FROM trip_records
WHERE regexp_extract(source_file, '(\d{4})-(\d{2})', 0) <> ''
  AND timezone('UTC', tpep_dropoff_datetime) >= strptime(regexp_extract(source_file, '(\d{4})-(\d{2})', 0) || '-01', '%Y-%m-%d')
  AND timezone('UTC', tpep_dropoff_datetime) < strptime(regexp_extract(source_file, '(\d{4})-(\d{2})', 0) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH
UNION ALL
SELECT 'messages', count(*) FROM trip_messages
UNION ALL
SELECT 'readable', count(*) FROM parsed_trips WHERE NOT (VendorID IS NULL AND tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL AND passenger_count IS NULL AND trip_distance IS NULL AND RatecodeID IS NULL AND store_and_fwd_flag IS NULL AND PULocationID IS NULL AND DOLocationID IS NULL AND payment_type IS NULL AND fare_amount IS NULL AND extra IS NULL AND mta_tax IS NULL AND tip_amount IS NULL AND tolls_amount IS NULL AND improvement_surcharge IS NULL AND total_amount IS NULL AND congestion_surcharge IS NULL AND Airport_fee IS NULL AND cbd_congestion_fee IS NULL)
UNION ALL
SELECT 'kept', count(*) FROM kept
UNION ALL
SELECT 'unknown_zone', count(*) FROM kept WHERE pickup_zone = 'Unknown'
