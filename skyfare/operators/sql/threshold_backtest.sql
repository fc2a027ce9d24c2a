-- First firing time, price and number of firing collections per alert group.
WITH g AS (
  SELECT r.origin_iata || '-' || r.destination_iata AS route_key, sc.departure_date, sc.currency,
         fs.collected_at, MIN(fs.price_total) AS p
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3, 4),
j AS (
  SELECT g.*, t.threshold,
         MIN(p) OVER (PARTITION BY g.route_key, departure_date, currency ORDER BY collected_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min
  FROM g JOIN fare_thresholds t ON t.route_key = g.route_key)
SELECT route_key, departure_date, currency, threshold, MIN(collected_at) AS first_fired_at,
       arg_min(running_min, collected_at) AS first_price, COUNT(*) AS checks_fired
FROM j WHERE running_min < threshold
GROUP BY 1, 2, 3, 4
