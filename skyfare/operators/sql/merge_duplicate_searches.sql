-- Search configs sharing a natural key, mapped to the smallest id.
WITH k AS (
  SELECT search_id,
         MIN(search_id) OVER (PARTITION BY route_id, departure_date, adults, cabin, currency, non_stop) AS keep_id,
         COUNT(*) OVER (PARTITION BY route_id, departure_date, adults, cabin, currency, non_stop) AS ids
  FROM search_configs)
SELECT k.search_id, k.keep_id, (SELECT COUNT(*) FROM fare_snapshots fs WHERE fs.search_id = k.search_id) AS snapshots
FROM k WHERE ids >= 2
