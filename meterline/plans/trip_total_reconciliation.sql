-- Per event date: kept trips and the trip totals of each metric family.
SELECT d.event_date, d.kept_trips,
       CAST(z.n AS BIGINT) AS zone_trips, CAST(g.n AS BIGINT) AS global_trips,
       CAST(p.n AS BIGINT) AS peak_trips, CAST(y.n AS BIGINT) AS payment_trips,
       CAST(w.n AS BIGINT) AS daily_trips,
       coalesce(z.n = d.kept_trips AND g.n = d.kept_trips AND p.n = d.kept_trips
                AND y.n = d.kept_trips AND w.n = d.kept_trips, false) AS consistent
FROM (SELECT event_date, count(*) AS kept_trips FROM kept GROUP BY 1) d
LEFT JOIN (SELECT CAST(ws AS DATE) AS event_date, sum(n) AS n FROM (
             SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS ws, pickup_zone, count(*) AS n
             FROM kept GROUP BY 1, 2) GROUP BY 1) z USING (event_date)
LEFT JOIN (SELECT CAST(ws AS DATE) AS event_date, sum(n) AS n FROM (
             SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS ws, count(*) AS n
             FROM kept GROUP BY 1) GROUP BY 1) g USING (event_date)
LEFT JOIN (SELECT CAST(ws AS DATE) AS event_date, sum(n) AS n FROM (
             SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS ws, peak_category, count(*) AS n
             FROM kept GROUP BY 1, 2) GROUP BY 1) p USING (event_date)
LEFT JOIN (SELECT CAST(ws AS DATE) AS event_date, sum(n) AS n FROM (
             SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS ws, payment_desc, count(*) AS n
             FROM kept GROUP BY 1, 2) GROUP BY 1) y USING (event_date)
LEFT JOIN (SELECT CAST(time_bucket(INTERVAL 1 DAY, event_time) AS DATE) AS event_date, count(*) AS n
           FROM kept GROUP BY 1) w USING (event_date)
