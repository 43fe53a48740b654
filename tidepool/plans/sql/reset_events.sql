-- Scrapes where some cumulative counter fell below its previous value.
WITH d AS (SELECT DISTINCT * FROM table_stats),
p AS (
  SELECT datname, schemaname, relname, snapshot_at, lag(snapshot_at) OVER w AS previous_at,
    seq_scan < lag(seq_scan) OVER w OR seq_tup_read < lag(seq_tup_read) OVER w
    OR idx_scan < lag(idx_scan) OVER w OR idx_tup_fetch < lag(idx_tup_fetch) OVER w
    OR n_tup_ins < lag(n_tup_ins) OVER w OR n_tup_upd < lag(n_tup_upd) OVER w
    OR n_tup_del < lag(n_tup_del) OVER w OR n_tup_hot_upd < lag(n_tup_hot_upd) OVER w
    OR vacuum_count < lag(vacuum_count) OVER w OR autovacuum_count < lag(autovacuum_count) OVER w
    OR analyze_count < lag(analyze_count) OVER w OR autoanalyze_count < lag(autoanalyze_count) OVER w AS fell
  FROM d WINDOW w AS (PARTITION BY datname, schemaname, relname ORDER BY snapshot_at)
)
SELECT datname, schemaname, relname, timezone('UTC', snapshot_at) AS snapshot_at,
       timezone('UTC', previous_at) AS previous_at
FROM p WHERE previous_at IS NOT NULL AND fell
