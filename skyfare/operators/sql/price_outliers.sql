-- Fares more than five median absolute deviations from their group's median.
WITH f AS (
  SELECT fs.snapshot_id, r.origin_iata, r.destination_iata, sc.departure_date, sc.currency, fs.price_total,
         CAST(fs.price_total AS DOUBLE) AS p
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  WHERE fs.price_total IS NOT NULL),
m AS (SELECT origin_iata, destination_iata, departure_date, currency, MEDIAN(p) AS median_price FROM f GROUP BY 1, 2, 3, 4),
d AS (SELECT f.*, m.median_price, abs(f.p - m.median_price) AS dev FROM f JOIN m USING (origin_iata, destination_iata, departure_date, currency)),
a AS (SELECT origin_iata, destination_iata, departure_date, currency, MEDIAN(dev) AS mad FROM d GROUP BY 1, 2, 3, 4)
SELECT d.snapshot_id, d.origin_iata, d.destination_iata, d.departure_date, d.currency, d.price_total,
       d.median_price, a.mad, d.dev / a.mad AS score
FROM d JOIN a USING (origin_iata, destination_iata, departure_date, currency)
WHERE a.mad > 0 AND d.dev > 5 * a.mad
