-- Scrapes where an instance switched between primary and replica.
WITH d AS (SELECT DISTINCT instance, in_recovery, as_of, last_replay FROM replica_status),
p AS (SELECT instance, as_of, in_recovery, lag(in_recovery) OVER (PARTITION BY instance ORDER BY as_of) AS prev FROM d)
SELECT instance, timezone('UTC', as_of) AS as_of, CASE WHEN in_recovery THEN 'replica' ELSE 'primary' END AS became
FROM p WHERE prev IS NOT NULL AND prev <> in_recovery
