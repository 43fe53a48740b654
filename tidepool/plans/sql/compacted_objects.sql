-- Compaction keeps every object unchanged.
SELECT object_key, run_id, timezone('UTC', landed_at) AS landed_at, body FROM lake_objects
