-- First cheapest-by-route row in key order.
WITH c AS (
  SELECT r.origin_iata, r.destination_iata, sc.departure_date, sc.currency,
         MIN(fs.price_total) AS cheapest_price
  FROM fare_snapshots fs
  JOIN search_configs sc ON sc.search_id = fs.search_id
  JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3, 4)
SELECT 'Best Fare ' || origin_iata || ' to ' || destination_iata AS title,
       CASE WHEN cheapest_price IS NOT NULL THEN currency || ' ' || CAST(cheapest_price AS VARCHAR) END AS value,
       origin_iata, destination_iata, departure_date, currency, cheapest_price
FROM c
ORDER BY origin_iata COLLATE "binary", destination_iata COLLATE "binary", departure_date, currency COLLATE "binary"
LIMIT 1
