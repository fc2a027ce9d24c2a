-- Routes and snapshots stored.
SELECT (SELECT COUNT(*) FROM routes) AS routes, (SELECT COUNT(*) FROM fare_snapshots) AS snapshots
