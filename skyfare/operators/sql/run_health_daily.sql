-- Daily ingest run health.
SELECT CAST(started_at AS DATE) AS run_date, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'success') AS success,
       COUNT(*) FILTER (WHERE status = 'no_data') AS no_data,
       COUNT(*) FILTER (WHERE status = 'error') AS error,
       CAST(COALESCE(SUM(rows_inserted), 0) AS BIGINT) AS rows_inserted,
       AVG(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM ingest_runs
GROUP BY 1
