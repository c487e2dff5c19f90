-- Trips, revenue and active days per Monday-to-Sunday week of event date.
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       count(DISTINCT event_date) AS active_days
FROM kept
GROUP BY 1
