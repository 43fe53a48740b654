-- The newest scrape of every table.
SELECT timezone('UTC', snapshot_at) AS snapshot_at, datname, schemaname, relname,
  seq_scan, seq_tup_read, idx_scan, idx_tup_fetch, n_tup_ins, n_tup_upd, n_tup_del, n_tup_hot_upd,
  n_live_tup, n_dead_tup, n_mod_since_analyze,
  timezone('UTC', last_vacuum) AS last_vacuum, timezone('UTC', last_autovacuum) AS last_autovacuum,
  timezone('UTC', last_analyze) AS last_analyze, timezone('UTC', last_autoanalyze) AS last_autoanalyze,
  vacuum_count, autovacuum_count, analyze_count, autoanalyze_count
FROM (SELECT DISTINCT * FROM table_stats)
QUALIFY row_number() OVER (PARTITION BY datname, schemaname, relname ORDER BY snapshot_at DESC) = 1
