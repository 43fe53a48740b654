-- Live rows at each table's last scrape of a UTC day, and the change from the previous day.
WITH d AS (SELECT DISTINCT * FROM table_stats),
days AS (
  SELECT datname, schemaname, relname, CAST(timezone('UTC', snapshot_at) AS DATE) AS day, n_live_tup AS last_live
  FROM d
  QUALIFY row_number() OVER (PARTITION BY datname, schemaname, relname, CAST(timezone('UTC', snapshot_at) AS DATE)
                             ORDER BY snapshot_at DESC) = 1
)
SELECT a.datname, a.schemaname, a.relname, a.day, a.last_live, a.last_live - b.last_live AS growth
FROM days a LEFT JOIN days b
  ON a.datname = b.datname AND a.schemaname = b.schemaname AND a.relname = b.relname
 AND b.day = a.day - INTERVAL 1 DAY
