-- The eight text parameters of each planned request.
WITH s AS (
  SELECT COALESCE(MAX(adults), 1) AS adults, COALESCE(MAX(cabin), 'ECONOMY') AS cabin,
         COALESCE(MAX(currency), 'GBP') AS currency, COALESCE(bool_or(non_stop), FALSE) AS non_stop,
         COALESCE(MAX(max_offers), 10) AS max_offers
  FROM search_settings),
r AS (SELECT origin, destination, ROW_NUMBER() OVER (ORDER BY route_pos) - 1 AS rr FROM watch_routes),
d AS (SELECT departure_date, ROW_NUMBER() OVER (ORDER BY date_pos) - 1 AS dr FROM watch_dates)
SELECT CAST(r.rr * (SELECT COUNT(*) FROM watch_dates) + d.dr AS INTEGER) AS request_seq,
       r.origin AS originLocationCode, r.destination AS destinationLocationCode,
       strftime(d.departure_date, '%Y-%m-%d') AS departureDate, CAST(s.adults AS VARCHAR) AS adults,
       s.cabin AS travelClass, s.currency AS currencyCode, CASE WHEN s.non_stop THEN 'true' ELSE 'false' END AS nonStop,
       CAST(s.max_offers AS VARCHAR) AS max
FROM r, d, s
