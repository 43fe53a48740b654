-- Labelled metric samples of distinct scrapes; NULL maintenance times count as the epoch.
WITH d AS (SELECT DISTINCT * FROM table_stats),
v AS (
  SELECT snapshot_at, datname, schemaname, relname,
    CAST(seq_scan AS DOUBLE) AS seq_scan, CAST(seq_tup_read AS DOUBLE) AS seq_tup_read,
    CAST(idx_scan AS DOUBLE) AS idx_scan, CAST(idx_tup_fetch AS DOUBLE) AS idx_tup_fetch,
    CAST(n_tup_ins AS DOUBLE) AS n_tup_ins, CAST(n_tup_upd AS DOUBLE) AS n_tup_upd,
    CAST(n_tup_del AS DOUBLE) AS n_tup_del, CAST(n_tup_hot_upd AS DOUBLE) AS n_tup_hot_upd,
    CAST(n_live_tup AS DOUBLE) AS n_live_tup, CAST(n_dead_tup AS DOUBLE) AS n_dead_tup,
    CAST(n_mod_since_analyze AS DOUBLE) AS n_mod_since_analyze,
    coalesce(epoch_us(last_vacuum) / 1e6, 0) AS last_vacuum,
    coalesce(epoch_us(last_autovacuum) / 1e6, 0) AS last_autovacuum,
    coalesce(epoch_us(last_analyze) / 1e6, 0) AS last_analyze,
    coalesce(epoch_us(last_autoanalyze) / 1e6, 0) AS last_autoanalyze,
    CAST(vacuum_count AS DOUBLE) AS vacuum_count, CAST(autovacuum_count AS DOUBLE) AS autovacuum_count,
    CAST(analyze_count AS DOUBLE) AS analyze_count, CAST(autoanalyze_count AS DOUBLE) AS autoanalyze_count
  FROM d
),
u AS (
  SELECT * FROM v UNPIVOT INCLUDE NULLS (value FOR col IN (seq_scan, seq_tup_read, idx_scan, idx_tup_fetch,
    n_tup_ins, n_tup_upd, n_tup_del, n_tup_hot_upd, n_live_tup, n_dead_tup, n_mod_since_analyze,
    last_vacuum, last_autovacuum, last_analyze, last_autoanalyze, vacuum_count, autovacuum_count,
    analyze_count, autoanalyze_count))
)
SELECT timezone('UTC', snapshot_at) AS snapshot_at, datname, schemaname, relname,
       'pg_stat_user_tables_' || col AS metric,
       CASE WHEN col IN ('n_live_tup', 'n_dead_tup', 'n_mod_since_analyze', 'last_vacuum',
                         'last_autovacuum', 'last_analyze', 'last_autoanalyze')
            THEN 'gauge' ELSE 'counter' END AS kind,
       CAST(value AS DOUBLE) AS value
FROM u
