-- One row per snapshot with its search config and route.
SELECT fs.snapshot_id, r.origin_iata, r.destination_iata, sc.departure_date, sc.adults, sc.cabin,
       sc.non_stop, sc.currency, fs.carrier_code, fs.validating_airline_code, fs.stops,
       fs.duration_minutes, fs.price_total, fs.currency AS offer_currency, fs.departure_time,
       fs.arrival_time, fs.collected_at
FROM fare_snapshots fs
JOIN search_configs sc ON sc.search_id = fs.search_id
JOIN routes r ON r.route_id = sc.route_id
