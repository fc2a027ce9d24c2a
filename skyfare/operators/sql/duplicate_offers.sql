-- Snapshot groups equal in every column but snapshot_id.
SELECT search_id, carrier_code, validating_airline_code, departure_time, arrival_time, stops, duration_minutes,
       price_total, currency, collected_at, COUNT(*) AS copies, MIN(snapshot_id) AS first_snapshot_id
FROM fare_snapshots
GROUP BY ALL
HAVING COUNT(*) >= 2
