-- Carrier share of each route's fares and its lowest price.
WITH g AS (
  SELECT r.origin_iata, r.destination_iata, fs.carrier_code, COUNT(*) AS offers, MIN(fs.price_total) AS min_price
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3)
SELECT origin_iata, destination_iata, carrier_code, offers,
       CAST(offers AS DOUBLE) / SUM(offers) OVER (PARTITION BY origin_iata, destination_iata) AS share, min_price
FROM g
