-- The ten tables with the most row writes (reset-aware deltas of inserts, updates, deletes).
WITH d AS (SELECT DISTINCT * FROM table_stats),
p AS (
  SELECT datname, schemaname, relname, snapshot_at, n_tup_ins, n_tup_upd, n_tup_del,
         lag(snapshot_at) OVER w AS prev_at, lag(n_tup_ins) OVER w AS pi,
         lag(n_tup_upd) OVER w AS pu, lag(n_tup_del) OVER w AS pd
  FROM d WINDOW w AS (PARTITION BY datname, schemaname, relname ORDER BY snapshot_at)
),
w AS (
  SELECT datname, schemaname, relname,
         sum(CASE WHEN prev_at IS NULL THEN 0 ELSE
               coalesce(CASE WHEN n_tup_ins < pi THEN n_tup_ins ELSE n_tup_ins - pi END, 0)
             + coalesce(CASE WHEN n_tup_upd < pu THEN n_tup_upd ELSE n_tup_upd - pu END, 0)
             + coalesce(CASE WHEN n_tup_del < pd THEN n_tup_del ELSE n_tup_del - pd END, 0) END) AS writes
  FROM p GROUP BY datname, schemaname, relname
)
SELECT CAST(row_number() OVER (ORDER BY writes DESC, datname, schemaname, relname) AS INTEGER) AS rank,
       datname, schemaname, relname, CAST(writes AS BIGINT) AS writes
FROM w
ORDER BY writes DESC, datname, schemaname, relname
LIMIT 10
