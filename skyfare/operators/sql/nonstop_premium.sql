-- Cheapest non-stop minus cheapest connecting fare.
WITH g AS (
  SELECT r.origin_iata, r.destination_iata, sc.departure_date, sc.currency,
         MIN(CASE WHEN fs.stops = 0 THEN fs.price_total END) AS min_nonstop,
         MIN(CASE WHEN fs.stops > 0 THEN fs.price_total END) AS min_connecting
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  WHERE fs.price_total IS NOT NULL AND fs.stops IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT *, CAST(min_nonstop - min_connecting AS DECIMAL(12, 2)) AS premium
FROM g WHERE min_nonstop IS NOT NULL AND min_connecting IS NOT NULL
