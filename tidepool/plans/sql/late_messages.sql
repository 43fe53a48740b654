-- Messages earlier than some lower offset of their partition, and by how much.
WITH m AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM pin_messages
)
SELECT CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       timezone('UTC', "timestamp") AS "timestamp",
       CAST((epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS DOUBLE) AS lateness_seconds
FROM m
WHERE "timestamp" < prior_max
