-- Trip messages decoded into the 20 typed trip fields plus broker time,
-- written for DuckDB over table trip_messages. A field is null unless the
-- JSON member of exactly that name holds a value of the field's type;
-- timestamps must be 'YYYY-MM-DD HH:MM:SS' or with 'T', optional fraction.
WITH raw AS (
  SELECT timezone('UTC', "timestamp") AS kafka_timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM trip_messages
)
SELECT
    CAST(CASE WHEN json_type(j, '$.VendorID') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.VendorID' AS BIGINT) END AS INTEGER) AS VendorID,
    CASE WHEN json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(j->>'$.tpep_pickup_datetime', '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
           THEN try_cast(replace(j->>'$.tpep_pickup_datetime', 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
    CASE WHEN json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND regexp_full_match(j->>'$.tpep_dropoff_datetime', '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
           THEN try_cast(replace(j->>'$.tpep_dropoff_datetime', 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime,
    CASE WHEN json_type(j, '$.passenger_count') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.passenger_count' AS BIGINT) END AS passenger_count,
    CASE WHEN json_type(j, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.trip_distance' AS DOUBLE) END AS trip_distance,
    CASE WHEN json_type(j, '$.RatecodeID') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.RatecodeID' AS BIGINT) END AS RatecodeID,
    CASE WHEN json_type(j, '$.store_and_fwd_flag') = 'VARCHAR' THEN j->>'$.store_and_fwd_flag' END AS store_and_fwd_flag,
    CAST(CASE WHEN json_type(j, '$.PULocationID') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.PULocationID' AS BIGINT) END AS INTEGER) AS PULocationID,
    CAST(CASE WHEN json_type(j, '$.DOLocationID') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.DOLocationID' AS BIGINT) END AS INTEGER) AS DOLocationID,
    CASE WHEN json_type(j, '$.payment_type') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.payment_type' AS BIGINT) END AS payment_type,
    CASE WHEN json_type(j, '$.fare_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.fare_amount' AS DOUBLE) END AS fare_amount,
    CASE WHEN json_type(j, '$.extra') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.extra' AS DOUBLE) END AS extra,
    CASE WHEN json_type(j, '$.mta_tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.mta_tax' AS DOUBLE) END AS mta_tax,
    CASE WHEN json_type(j, '$.tip_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.tip_amount' AS DOUBLE) END AS tip_amount,
    CASE WHEN json_type(j, '$.tolls_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.tolls_amount' AS DOUBLE) END AS tolls_amount,
    CASE WHEN json_type(j, '$.improvement_surcharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.improvement_surcharge' AS DOUBLE) END AS improvement_surcharge,
    CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.total_amount' AS DOUBLE) END AS total_amount,
    CASE WHEN json_type(j, '$.congestion_surcharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.congestion_surcharge' AS DOUBLE) END AS congestion_surcharge,
    CASE WHEN json_type(j, '$.Airport_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.Airport_fee' AS DOUBLE) END AS Airport_fee,
    CASE WHEN json_type(j, '$.cbd_congestion_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.cbd_congestion_fee' AS DOUBLE) END AS cbd_congestion_fee,
    kafka_timestamp
FROM raw
