-- Distinct departure dates of route 1 in the latest collection, as text.
SELECT DISTINCT strftime(sc.departure_date, '%Y-%m-%d') AS departure
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
JOIN (SELECT origin_iata, destination_iata FROM routes WHERE route_id = 1) p
  ON p.origin_iata = r.origin_iata AND p.destination_iata = r.destination_iata
WHERE fs.collected_at = (SELECT MAX(collected_at) FROM fare_snapshots)
ORDER BY 1
