-- Sums per search and collection minute over all snapshots.
SELECT search_id, date_trunc('minute', collected_at) AS snapshot_time, count(*) AS offers, count(price_total) AS priced,
       CAST(sum(price_total) AS DECIMAL(22, 2)) AS price_sum, min(price_total) AS min_price, max(price_total) AS max_price,
       max(collected_at) AS last_collected_at
FROM fare_snapshots
GROUP BY ALL
