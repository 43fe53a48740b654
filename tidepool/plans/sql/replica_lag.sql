-- Replication lag in seconds per instance and scrape: 0 on a primary, never negative.
SELECT instance, timezone('UTC', as_of) AS as_of, 'pg_replication_lag' AS metric, 'gauge' AS kind,
       CAST(CASE WHEN NOT in_recovery THEN 0
                 ELSE coalesce(greatest(0, (epoch_us(as_of) - epoch_us(last_replay)) / 1e6), 0) END AS DOUBLE) AS value
FROM (SELECT DISTINCT instance, in_recovery, as_of, last_replay FROM replica_status)
