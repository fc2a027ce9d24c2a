-- Latest-collection fares of route 1, all departure dates, cheapest first.
SELECT fs.snapshot_id, fs.carrier_code, fs.stops, fs.duration_minutes, fs.price_total, sc.currency
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
JOIN (SELECT origin_iata, destination_iata FROM routes WHERE route_id = 1) p
  ON p.origin_iata = r.origin_iata AND p.destination_iata = r.destination_iata
WHERE fs.collected_at = (SELECT MAX(collected_at) FROM fare_snapshots)
ORDER BY fs.price_total ASC NULLS LAST, fs.snapshot_id
