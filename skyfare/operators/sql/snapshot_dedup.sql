-- First stored copy of each distinct offer.
SELECT MIN(snapshot_id) AS snapshot_id, search_id, carrier_code, validating_airline_code, departure_time,
       arrival_time, stops, duration_minutes, price_total, currency, collected_at
FROM fare_snapshots
GROUP BY ALL
