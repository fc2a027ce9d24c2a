-- Minute series of route 1 on search 1's departure date: min and mean rounded half away from zero.
WITH p AS (
  SELECT r.origin_iata, r.destination_iata, sc.departure_date
  FROM routes r, search_configs sc WHERE r.route_id = 1 AND sc.search_id = 1),
g AS (
  SELECT date_trunc('minute', fs.collected_at) AS snapshot_time,
         MIN(fs.price_total) AS min_price,
         SUM(CAST(fs.price_total * 100 AS HUGEINT)) AS s, COUNT(fs.price_total) AS n
  FROM fare_snapshots fs
  JOIN search_configs sc ON sc.search_id = fs.search_id
  JOIN routes r ON r.route_id = sc.route_id
  JOIN p ON p.origin_iata = r.origin_iata AND p.destination_iata = r.destination_iata
        AND p.departure_date = sc.departure_date
  GROUP BY 1)
SELECT CAST(snapshot_time AS TIMESTAMP) AS snapshot_time, min_price,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) END AS avg_price
FROM g ORDER BY 1
