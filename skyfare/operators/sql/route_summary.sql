-- One line per route and currency.
SELECT r.origin_iata, r.destination_iata, sc.currency, MIN(r.route_id) AS route_id,
       arg_min(r.is_active, r.route_id) AS is_active,
       COUNT(DISTINCT fs.search_id) AS searches, COUNT(*) AS snapshots,
       COUNT(DISTINCT sc.departure_date) AS departure_dates,
       MIN(fs.collected_at) AS first_collected_at, MAX(fs.collected_at) AS last_collected_at,
       MIN(fs.price_total) AS min_price
FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
GROUP BY 1, 2, 3
