-- Carrier of the lowest fare per route and currency.
WITH f AS (
  SELECT r.origin_iata, r.destination_iata, sc.currency, fs.carrier_code, fs.price_total
  FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id JOIN routes r ON r.route_id = sc.route_id
  WHERE fs.price_total IS NOT NULL AND fs.carrier_code IS NOT NULL),
m AS (SELECT origin_iata, destination_iata, currency, MIN(price_total) AS price,
             COUNT(DISTINCT carrier_code) AS carriers FROM f GROUP BY 1, 2, 3)
SELECT m.origin_iata, m.destination_iata, m.currency,
       (SELECT MIN(carrier_code COLLATE "binary") FROM f WHERE f.origin_iata = m.origin_iata
          AND f.destination_iata = m.destination_iata AND f.currency = m.currency AND f.price_total = m.price) AS carrier_code,
       m.price, m.carriers
FROM m
