-- Trip-file rows kept by the month filter, renamed to the message field
-- names; the broker time of a trip taken from a file is its drop-off.
SELECT vendorid AS VendorID,
       timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
       passenger_count AS passenger_count,
       trip_distance AS trip_distance,
       ratecodeid AS RatecodeID,
       store_and_fwd_flag AS store_and_fwd_flag,
       pulocationid AS PULocationID,
       dolocationid AS DOLocationID,
       payment_type AS payment_type,
       fare_amount AS fare_amount,
       extra AS extra,
       mta_tax AS mta_tax,
       tip_amount AS tip_amount,
       tolls_amount AS tolls_amount,
       improvement_surcharge AS improvement_surcharge,
       total_amount AS total_amount,
       congestion_surcharge AS congestion_surcharge,
       airport_fee AS Airport_fee,
       cbd_congestion_fee AS cbd_congestion_fee,
       timezone('UTC', tpep_dropoff_datetime) AS kafka_timestamp
FROM trip_records
WHERE regexp_extract(source_file, '(\d{4})-(\d{2})', 0) <> ''
  AND timezone('UTC', tpep_dropoff_datetime) >= strptime(regexp_extract(source_file, '(\d{4})-(\d{2})', 0) || '-01', '%Y-%m-%d')
  AND timezone('UTC', tpep_dropoff_datetime) < strptime(regexp_extract(source_file, '(\d{4})-(\d{2})', 0) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH
