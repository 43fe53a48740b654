-- Per topic partition: messages, offset range and gaps, time range, value bytes.
SELECT CAST("partition" AS INTEGER) AS "partition",
       CAST(count(*) AS BIGINT) AS messages,
       CAST(min("offset") AS BIGINT) AS min_offset,
       CAST(max("offset") AS BIGINT) AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS gaps,
       timezone('UTC', min("timestamp")) AS min_ts,
       timezone('UTC', max("timestamp")) AS max_ts,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM pin_messages
GROUP BY "partition"
