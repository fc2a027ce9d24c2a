-- Search configs not collected within 14 days of the newest collection.
WITH s AS (SELECT search_id, MAX(collected_at) AS last_collected_at, COUNT(*) AS snapshots
           FROM fare_snapshots GROUP BY 1)
SELECT sc.search_id, r.origin_iata, r.destination_iata, sc.departure_date, s.last_collected_at,
       COALESCE(s.snapshots, 0) AS snapshots
FROM search_configs sc
LEFT JOIN s ON s.search_id = sc.search_id
JOIN routes r ON r.route_id = sc.route_id
WHERE s.last_collected_at IS NULL
   OR s.last_collected_at < (SELECT MAX(collected_at) FROM fare_snapshots) - INTERVAL 336 HOURS
