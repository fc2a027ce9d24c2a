-- Match kind of each threshold key and the alerts it raises.
WITH k AS (SELECT origin_iata || '-' || destination_iata AS k, destination_iata || '-' || origin_iata AS rk FROM routes),
c AS (
  SELECT r.origin_iata || '-' || r.destination_iata AS route_key, sc.departure_date, sc.currency,
         MIN(fs.price_total) AS price
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  GROUP BY 1, 2, 3),
a AS (SELECT c.route_key, COUNT(*) AS n FROM c JOIN fare_thresholds t ON t.route_key = c.route_key
      WHERE c.price < t.threshold GROUP BY 1)
SELECT t.route_key, t.threshold,
       EXISTS (SELECT 1 FROM k WHERE k.k = t.route_key) AS matched,
       NOT EXISTS (SELECT 1 FROM k WHERE k.k = t.route_key) AND EXISTS (SELECT 1 FROM k WHERE k.rk = t.route_key) AS reversed,
       NOT EXISTS (SELECT 1 FROM k WHERE k.k = t.route_key) AND EXISTS (SELECT 1 FROM k WHERE k.k = upper(t.route_key)) AS upper_matched,
       COALESCE((SELECT n FROM a WHERE a.route_key = t.route_key), 0) AS alert_rows
FROM fare_thresholds t
