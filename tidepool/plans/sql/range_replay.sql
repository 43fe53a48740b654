-- Each partition replayed from its first offset + 1000 to its first + 2000.
WITH r AS (SELECT "partition", min("offset") AS m FROM pin_messages GROUP BY "partition")
SELECT CAST(p."partition" AS INTEGER) AS "partition", CAST(p."offset" AS BIGINT) AS "offset",
       timezone('UTC', p."timestamp") AS "timestamp", decode(p.value) AS value
FROM pin_messages p JOIN r USING ("partition")
WHERE p."offset" >= r.m + 1000 AND p."offset" < r.m + 2000
