-- Reported against stored rows per run, plus collection times with no run.
WITH s AS (SELECT collected_at, COUNT(*) AS stored FROM fare_snapshots GROUP BY 1),
m AS (
  SELECT r.run_id, r.started_at, r.status, r.rows_inserted AS reported, COALESCE(s.stored, 0) AS stored
  FROM ingest_runs r LEFT JOIN s ON s.collected_at = r.started_at)
SELECT run_id, started_at, status, reported, stored,
       CASE WHEN stored = COALESCE(reported, 0) THEN 'ok'
            WHEN status = 'error' AND stored > 0 THEN 'partial_error'
            WHEN stored < COALESCE(reported, 0) THEN 'missing' ELSE 'extra' END AS flag
FROM m
UNION ALL
SELECT NULL, s.collected_at, NULL, NULL, s.stored, 'orphan'
FROM s WHERE s.collected_at NOT IN (SELECT started_at FROM ingest_runs WHERE started_at IS NOT NULL)
