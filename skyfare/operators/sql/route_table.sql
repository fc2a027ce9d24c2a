-- Route 1's latest-collection fares under their display headings, cheapest first.
SELECT fs.carrier_code AS "Carrier", fs.stops AS "Stops", fs.duration_minutes AS "Duration min",
       fs.price_total AS "Price", sc.currency AS "Currency"
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
JOIN (SELECT origin_iata, destination_iata FROM routes WHERE route_id = 1) p
  ON p.origin_iata = r.origin_iata AND p.destination_iata = r.destination_iata
WHERE fs.collected_at = (SELECT MAX(collected_at) FROM fare_snapshots)
ORDER BY fs.price_total ASC NULLS LAST, fs.snapshot_id
