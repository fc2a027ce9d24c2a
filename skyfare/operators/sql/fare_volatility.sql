-- Spread, mean, sample deviation and variation coefficient per route, date and currency.
SELECT r.origin_iata, r.destination_iata, sc.departure_date, sc.currency, COUNT(*) AS offers,
       MIN(fs.price_total) AS min_price, MAX(fs.price_total) AS max_price,
       AVG(CAST(fs.price_total AS DOUBLE)) AS mean_price,
       CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(CAST(fs.price_total AS DOUBLE)) END AS stddev_price,
       CASE WHEN AVG(CAST(fs.price_total AS DOUBLE)) <> 0 AND COUNT(*) > 1
            THEN STDDEV_SAMP(CAST(fs.price_total AS DOUBLE)) / AVG(CAST(fs.price_total AS DOUBLE)) END AS cv
FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
WHERE fs.price_total IS NOT NULL
GROUP BY 1, 2, 3, 4
