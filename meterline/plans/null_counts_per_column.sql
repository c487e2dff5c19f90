-- Missing values per trip-file column (NaN is a value), and all rows.
SELECT 'vendorid' AS column_name, count(*) - count(vendorid) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) - count(tpep_pickup_datetime) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) - count(tpep_dropoff_datetime) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) - count(passenger_count) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) - count(trip_distance) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'ratecodeid' AS column_name, count(*) - count(ratecodeid) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(*) - count(store_and_fwd_flag) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'pulocationid' AS column_name, count(*) - count(pulocationid) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'dolocationid' AS column_name, count(*) - count(dolocationid) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'payment_type' AS column_name, count(*) - count(payment_type) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) - count(fare_amount) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'extra' AS column_name, count(*) - count(extra) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'mta_tax' AS column_name, count(*) - count(mta_tax) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) - count(tip_amount) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) - count(tolls_amount) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) - count(improvement_surcharge) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'total_amount' AS column_name, count(*) - count(total_amount) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(*) - count(congestion_surcharge) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'airport_fee' AS column_name, count(*) - count(airport_fee) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'cbd_congestion_fee' AS column_name, count(*) - count(cbd_congestion_fee) AS null_count, count(*) AS rows FROM trip_records
UNION ALL
SELECT 'source_file' AS column_name, count(*) - count(source_file) AS null_count, count(*) AS rows FROM trip_records
