-- Requests whose body repeats an earlier request's body, with the first request holding it.
WITH f AS (SELECT body, arg_min(request_id, (received_at, request_id)) AS first_request_id FROM pin_requests GROUP BY body)
SELECT CAST(r.request_id AS BIGINT) AS request_id, CAST(f.first_request_id AS BIGINT) AS first_request_id
FROM pin_requests r JOIN f USING (body)
WHERE r.request_id <> f.first_request_id
