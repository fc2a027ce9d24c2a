-- Every watched route with every watched date, route-major, with defaults for unset settings.
WITH s AS (
  SELECT COALESCE(MAX(adults), 1) AS adults, COALESCE(MAX(cabin), 'ECONOMY') AS cabin,
         COALESCE(MAX(currency), 'GBP') AS currency, COALESCE(bool_or(non_stop), FALSE) AS non_stop,
         COALESCE(MAX(max_offers), 10) AS max_offers
  FROM search_settings),
r AS (SELECT origin, destination, ROW_NUMBER() OVER (ORDER BY route_pos) - 1 AS rr FROM watch_routes),
d AS (SELECT departure_date, ROW_NUMBER() OVER (ORDER BY date_pos) - 1 AS dr FROM watch_dates)
SELECT CAST(r.rr * (SELECT COUNT(*) FROM watch_dates) + d.dr AS INTEGER) AS request_seq, r.origin, r.destination,
       d.departure_date, s.adults, s.cabin, s.currency, s.non_stop, s.max_offers
FROM r, d, s
