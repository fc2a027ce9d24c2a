-- Ten cheapest route and date rows per currency.
WITH c AS (
  SELECT r.origin_iata, r.destination_iata, sc.departure_date, sc.currency,
         MIN(fs.price_total) AS cheapest_price
  FROM fare_snapshots fs
  JOIN search_configs sc ON sc.search_id = fs.search_id
  JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY currency
            ORDER BY cheapest_price, origin_iata, destination_iata, departure_date) AS position
  FROM c WHERE cheapest_price IS NOT NULL)
SELECT currency, CAST(position AS INTEGER) AS position, origin_iata, destination_iata, departure_date, cheapest_price
FROM ranked WHERE position <= 10
