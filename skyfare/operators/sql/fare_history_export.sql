-- Per collection date of the fare facts: rows, runs, snapshot id range and price sum.
SELECT CAST(fs.collected_at AS DATE) AS collected_date, COUNT(*) AS rows, COUNT(DISTINCT fs.collected_at) AS runs,
       MIN(fs.snapshot_id) AS min_snapshot_id, MAX(fs.snapshot_id) AS max_snapshot_id,
       CAST(SUM(fs.price_total) AS DECIMAL(22, 2)) AS price_sum
FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
GROUP BY 1
