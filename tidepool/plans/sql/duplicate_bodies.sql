-- Bodies landed in two or more objects.
SELECT body, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       arg_min(object_key, (landed_at, object_key)) AS first_object_key
FROM lake_objects GROUP BY body HAVING count(*) >= 2
