-- Minute series of every route and departure date.
WITH g AS (
  SELECT r.origin_iata, r.destination_iata, sc.departure_date,
         date_trunc('minute', fs.collected_at) AS snapshot_time,
         MIN(fs.price_total) AS min_price,
         SUM(CAST(fs.price_total * 100 AS HUGEINT)) AS s, COUNT(fs.price_total) AS n, COUNT(*) AS offers
  FROM fare_snapshots fs
  JOIN search_configs sc ON sc.search_id = fs.search_id
  JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3, 4)
SELECT origin_iata, destination_iata, departure_date, CAST(snapshot_time AS TIMESTAMP) AS snapshot_time, min_price,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) END AS avg_price,
       offers
FROM g
