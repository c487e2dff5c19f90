-- Trips, share of all kept trips and mean tip ratio per payment label.
SELECT payment_desc AS payment_type,
       count(*) AS total_trips,
       count(*) / sum(count(*)) OVER () AS trip_share,
       avg(tip_ratio) AS avg_tip_ratio
FROM kept
GROUP BY 1
