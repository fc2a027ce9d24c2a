-- Lowest price per search and collection and its change from the previous collection.
WITH g AS (
  SELECT search_id, collected_at, COUNT(*) AS offers, MIN(price_total) AS min_price
  FROM fare_snapshots GROUP BY 1, 2),
w AS (
  SELECT *, LAG(collected_at) OVER (PARTITION BY search_id ORDER BY collected_at) AS prev_collected_at,
         LAG(min_price) OVER (PARTITION BY search_id ORDER BY collected_at) AS prev_min_price
  FROM g)
SELECT search_id, collected_at, offers, min_price, prev_collected_at, prev_min_price,
       CAST(min_price - prev_min_price AS DECIMAL(12, 2)) AS change
FROM w
