-- Trips per pickup zone and rush-hour category over all kept trips.
SELECT pickup_zone, peak_category, count(*) AS total_trips
FROM kept
GROUP BY 1, 2
