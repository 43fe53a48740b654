-- Per-second rates of cumulative counters between consecutive distinct scrapes; a drop is a reset.
WITH d AS (SELECT DISTINCT * FROM table_stats),
p AS (
  SELECT *, lag(snapshot_at) OVER w AS prev_at,
    lag(seq_scan) OVER w AS p_seq_scan, lag(seq_tup_read) OVER w AS p_seq_tup_read,
    lag(idx_scan) OVER w AS p_idx_scan, lag(idx_tup_fetch) OVER w AS p_idx_tup_fetch,
    lag(n_tup_ins) OVER w AS p_n_tup_ins, lag(n_tup_upd) OVER w AS p_n_tup_upd,
    lag(n_tup_del) OVER w AS p_n_tup_del, lag(n_tup_hot_upd) OVER w AS p_n_tup_hot_upd,
    lag(vacuum_count) OVER w AS p_vacuum_count, lag(autovacuum_count) OVER w AS p_autovacuum_count,
    lag(analyze_count) OVER w AS p_analyze_count, lag(autoanalyze_count) OVER w AS p_autoanalyze_count
  FROM d WINDOW w AS (PARTITION BY datname, schemaname, relname ORDER BY snapshot_at)
),
pairs AS (
  SELECT datname, schemaname, relname, snapshot_at, (epoch_us(snapshot_at) - epoch_us(prev_at)) / 1e6 AS secs, c.*
  FROM p, LATERAL (VALUES
    ('seq_scan', seq_scan, p_seq_scan), ('seq_tup_read', seq_tup_read, p_seq_tup_read),
    ('idx_scan', idx_scan, p_idx_scan), ('idx_tup_fetch', idx_tup_fetch, p_idx_tup_fetch),
    ('n_tup_ins', n_tup_ins, p_n_tup_ins), ('n_tup_upd', n_tup_upd, p_n_tup_upd),
    ('n_tup_del', n_tup_del, p_n_tup_del), ('n_tup_hot_upd', n_tup_hot_upd, p_n_tup_hot_upd),
    ('vacuum_count', vacuum_count, p_vacuum_count), ('autovacuum_count', autovacuum_count, p_autovacuum_count),
    ('analyze_count', analyze_count, p_analyze_count), ('autoanalyze_count', autoanalyze_count, p_autoanalyze_count)
  ) AS c(counter, cur, prev)
  WHERE prev_at IS NOT NULL
)
SELECT datname, schemaname, relname, timezone('UTC', snapshot_at) AS snapshot_at, counter,
       CAST(CASE WHEN cur < prev THEN cur ELSE cur - prev END / secs AS DOUBLE) AS rate
FROM pairs
