-- Every kept message as an enriched trip row (the archive row).
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, kafka_timestamp, trip_duration_sec, event_time, event_date, pickup_hour, pickup_weekday, speed_mph, fare_per_mile, tip_ratio, is_weekend, peak_category, payment_desc, pickup_zone
FROM kept
