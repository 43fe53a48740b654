-- Dead-row fraction and last vacuum of every table, from its newest scrape.
WITH l AS (
  SELECT * FROM (SELECT DISTINCT * FROM table_stats)
  QUALIFY row_number() OVER (PARTITION BY datname, schemaname, relname ORDER BY snapshot_at DESC) = 1
)
SELECT datname, schemaname, relname, n_live_tup, n_dead_tup,
       CAST(CASE WHEN n_live_tup + n_dead_tup <> 0 THEN n_dead_tup / (n_live_tup + n_dead_tup) END AS DOUBLE) AS dead_fraction,
       timezone('UTC', greatest(last_vacuum, last_autovacuum)) AS last_maintained
FROM l
