-- The first 20 messages by timestamp, partition, offset, numbered from 0.
SELECT CAST(row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1 AS INTEGER) AS n,
       CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       timezone('UTC', "timestamp") AS "timestamp", decode(value) AS value
FROM pin_messages
ORDER BY "timestamp", "partition", "offset"
LIMIT 20
