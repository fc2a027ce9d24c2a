-- Routes of the latest collection with their lowest price, ranked cheapest first.
WITH latest AS (
  SELECT r.origin_iata, r.destination_iata, fs.price_total
  FROM fare_snapshots fs
  JOIN search_configs sc ON sc.search_id = fs.search_id
  JOIN routes r ON r.route_id = sc.route_id
  WHERE fs.collected_at = (SELECT MAX(collected_at) FROM fare_snapshots)),
per_route AS (
  SELECT origin_iata, destination_iata, MIN(price_total) AS first_price
  FROM latest GROUP BY 1, 2)
SELECT origin_iata, destination_iata, origin_iata || ' to ' || destination_iata AS label, first_price,
       CAST(ROW_NUMBER() OVER (ORDER BY first_price ASC NULLS LAST, origin_iata, destination_iata) AS INTEGER) AS position
FROM per_route
ORDER BY position
