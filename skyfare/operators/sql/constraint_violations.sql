-- Rows breaking each declared warehouse rule.
SELECT 'routes' AS table_name, rule, violations FROM (
  SELECT 'not_null:route_id' AS rule, COUNT(*) FILTER (WHERE route_id IS NULL) AS violations FROM routes
  UNION ALL SELECT 'not_null:origin_iata', COUNT(*) FILTER (WHERE origin_iata IS NULL) FROM routes
  UNION ALL SELECT 'not_null:destination_iata', COUNT(*) FILTER (WHERE destination_iata IS NULL) FROM routes
  UNION ALL SELECT 'not_null:is_active', COUNT(*) FILTER (WHERE is_active IS NULL) FROM routes
  UNION ALL SELECT 'length:origin_iata', COUNT(*) FILTER (WHERE length(origin_iata) > 3) FROM routes
  UNION ALL SELECT 'length:destination_iata', COUNT(*) FILTER (WHERE length(destination_iata) > 3) FROM routes
  UNION ALL SELECT 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'unique:origin_iata,destination_iata', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM routes WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL GROUP BY origin_iata, destination_iata HAVING COUNT(*) > 1))
UNION ALL
SELECT 'search_configs', rule, violations FROM (
  SELECT 'not_null:search_id' AS rule, COUNT(*) FILTER (WHERE search_id IS NULL) AS violations FROM search_configs
  UNION ALL SELECT 'not_null:route_id', COUNT(*) FILTER (WHERE route_id IS NULL) FROM search_configs
  UNION ALL SELECT 'not_null:departure_date', COUNT(*) FILTER (WHERE departure_date IS NULL) FROM search_configs
  UNION ALL SELECT 'not_null:adults', COUNT(*) FILTER (WHERE adults IS NULL) FROM search_configs
  UNION ALL SELECT 'not_null:cabin', COUNT(*) FILTER (WHERE cabin IS NULL) FROM search_configs
  UNION ALL SELECT 'not_null:currency', COUNT(*) FILTER (WHERE currency IS NULL) FROM search_configs
  UNION ALL SELECT 'not_null:non_stop', COUNT(*) FILTER (WHERE non_stop IS NULL) FROM search_configs
  UNION ALL SELECT 'length:cabin', COUNT(*) FILTER (WHERE length(cabin) > 20) FROM search_configs
  UNION ALL SELECT 'length:currency', COUNT(*) FILTER (WHERE length(currency) > 3) FROM search_configs
  UNION ALL SELECT 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM search_configs WHERE search_id IS NOT NULL GROUP BY search_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'foreign_key:route_id', COUNT(*) FROM search_configs sc WHERE sc.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = sc.route_id))
UNION ALL
SELECT 'fare_snapshots', rule, violations FROM (
  SELECT 'not_null:snapshot_id' AS rule, COUNT(*) FILTER (WHERE snapshot_id IS NULL) AS violations FROM fare_snapshots
  UNION ALL SELECT 'not_null:search_id', COUNT(*) FILTER (WHERE search_id IS NULL) FROM fare_snapshots
  UNION ALL SELECT 'not_null:collected_at', COUNT(*) FILTER (WHERE collected_at IS NULL) FROM fare_snapshots
  UNION ALL SELECT 'length:carrier_code', COUNT(*) FILTER (WHERE length(carrier_code) > 8) FROM fare_snapshots
  UNION ALL SELECT 'length:validating_airline_code', COUNT(*) FILTER (WHERE length(validating_airline_code) > 8) FROM fare_snapshots
  UNION ALL SELECT 'length:currency', COUNT(*) FILTER (WHERE length(currency) > 3) FROM fare_snapshots
  UNION ALL SELECT 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM fare_snapshots WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'foreign_key:search_id', COUNT(*) FROM fare_snapshots fs WHERE fs.search_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM search_configs sc WHERE sc.search_id = fs.search_id))
UNION ALL
SELECT 'ingest_runs', rule, violations FROM (
  SELECT 'not_null:run_id' AS rule, COUNT(*) FILTER (WHERE run_id IS NULL) AS violations FROM ingest_runs
  UNION ALL SELECT 'not_null:started_at', COUNT(*) FILTER (WHERE started_at IS NULL) FROM ingest_runs
  UNION ALL SELECT 'not_null:status', COUNT(*) FILTER (WHERE status IS NULL) FROM ingest_runs
  UNION ALL SELECT 'length:status', COUNT(*) FILTER (WHERE length(status) > 20) FROM ingest_runs
  UNION ALL SELECT 'primary_key', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM ingest_runs WHERE run_id IS NOT NULL GROUP BY run_id HAVING COUNT(*) > 1))
