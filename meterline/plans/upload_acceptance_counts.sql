-- Per upload: accepted when the body parses as the endpoint requires, and
-- how many trip messages it yields.
SELECT upload_id, client_host, endpoint,
       CASE WHEN ok THEN 'accepted' ELSE 'rejected' END AS status,
       CAST(CASE WHEN NOT ok THEN 0
                 WHEN endpoint = '/trips' THEN json_array_length(payload::JSON)
                 ELSE 1 END AS BIGINT) AS accepted
FROM (
  SELECT *, coalesce(json_valid(payload) AND (
              (endpoint = '/trips' AND json_type(payload::JSON) = 'ARRAY')
              OR (endpoint = '/trip' AND json_type(payload::JSON) = 'OBJECT')), false) AS ok
  FROM upload_batches
)
