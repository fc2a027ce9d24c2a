-- The latest-collection fares under their display headings, cheapest first.
SELECT r.origin_iata AS "Origin", r.destination_iata AS "Destination", sc.departure_date AS "Departure",
       fs.carrier_code AS "Carrier", fs.stops AS "Stops", fs.duration_minutes AS "Duration min",
       fs.price_total AS "Price", sc.currency AS "Currency", fs.departure_time AS "Dep Time", fs.arrival_time AS "Arr Time"
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
WHERE fs.collected_at = (SELECT MAX(collected_at) FROM fare_snapshots)
ORDER BY fs.price_total ASC NULLS LAST, fs.snapshot_id
