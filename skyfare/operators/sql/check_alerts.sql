-- Cheapest-by-route rows strictly below their exact route key's threshold.
WITH c AS (
  SELECT r.origin_iata || '-' || r.destination_iata AS route_key, sc.departure_date, sc.currency,
         MIN(fs.price_total) AS price
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3)
SELECT c.route_key, c.departure_date, c.currency, c.price, t.threshold
FROM c JOIN fare_thresholds t ON t.route_key = c.route_key
WHERE c.price < t.threshold
