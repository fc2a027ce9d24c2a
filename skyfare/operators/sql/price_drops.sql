-- Collections whose lowest price fell, with route details and drop percentage.
WITH g AS (
  SELECT search_id, collected_at, MIN(price_total) AS min_price
  FROM fare_snapshots GROUP BY 1, 2),
w AS (
  SELECT *, LAG(min_price) OVER (PARTITION BY search_id ORDER BY collected_at) AS prev_min_price FROM g)
SELECT w.search_id, w.collected_at, r.origin_iata, r.destination_iata, sc.departure_date, sc.currency,
       w.prev_min_price, w.min_price,
       CASE WHEN w.prev_min_price > 0 THEN CAST((w.prev_min_price - w.min_price) AS DOUBLE) / CAST(w.prev_min_price AS DOUBLE) * 100 END AS drop_pct
FROM w JOIN search_configs sc ON sc.search_id = w.search_id JOIN routes r ON r.route_id = sc.route_id
WHERE w.min_price - w.prev_min_price < 0
