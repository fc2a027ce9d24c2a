-- The cheapest-by-route table under its display headings.
SELECT r.origin_iata AS "Origin", r.destination_iata AS "Destination", sc.departure_date AS "Departure",
       sc.currency AS "Currency", MIN(fs.price_total) AS "Cheapest", MAX(fs.collected_at) AS "Last Checked"
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3, 4
