-- Departure date with the lowest fare per route and currency.
WITH d AS (
  SELECT r.origin_iata, r.destination_iata, sc.currency, sc.departure_date, MIN(fs.price_total) AS p
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  WHERE fs.price_total IS NOT NULL
  GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY origin_iata, destination_iata, currency ORDER BY p, departure_date) AS rn,
         COUNT(*) OVER (PARTITION BY origin_iata, destination_iata, currency) AS dates_seen
  FROM d)
SELECT origin_iata, destination_iata, currency, departure_date, p AS cheapest_price, dates_seen
FROM ranked WHERE rn = 1
