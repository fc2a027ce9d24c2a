-- Distinct collection minutes per route and departure date.
SELECT r.origin_iata, r.destination_iata, sc.departure_date,
       COUNT(DISTINCT date_trunc('minute', fs.collected_at)) AS buckets,
       COUNT(DISTINCT date_trunc('minute', fs.collected_at)) >= 2 AS ready
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
GROUP BY 1, 2, 3
