-- Price by days between collection and departure.
WITH g AS (
  SELECT r.origin_iata, r.destination_iata, sc.currency,
         CAST(sc.departure_date - CAST(fs.collected_at AS DATE) AS INTEGER) AS days_before,
         COUNT(*) AS offers, MIN(fs.price_total) AS min_price,
         SUM(CAST(fs.price_total * 100 AS HUGEINT)) AS s, COUNT(fs.price_total) AS n
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  WHERE fs.price_total IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT origin_iata, destination_iata, currency, days_before, offers, min_price,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price
FROM g
