-- Daily min, rounded mean and max of route 1, all departure dates pooled.
WITH g AS (
  SELECT CAST(fs.collected_at AS DATE) AS collected_date,
         MIN(fs.price_total) AS min_price, MAX(fs.price_total) AS max_price,
         SUM(CAST(fs.price_total * 100 AS HUGEINT)) AS s, COUNT(fs.price_total) AS n
  FROM fare_snapshots fs
  JOIN search_configs sc ON sc.search_id = fs.search_id
  JOIN routes r ON r.route_id = sc.route_id
  JOIN (SELECT origin_iata, destination_iata FROM routes WHERE route_id = 1) p
    ON p.origin_iata = r.origin_iata AND p.destination_iata = r.destination_iata
  GROUP BY 1)
SELECT collected_date, min_price,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) END AS avg_price,
       max_price
FROM g ORDER BY 1
