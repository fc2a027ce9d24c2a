-- Connection airports of kept offers per requested route.
WITH
r AS (SELECT DISTINCT ON (response_id) * FROM fetch_responses ORDER BY response_id),
ok AS (
  SELECT response_id, run_started_at, CAST(body AS JSON) AS doc
  FROM r
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
    AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')),
el AS (
  SELECT response_id, run_started_at, pos AS offer_pos, json_extract(doc, '$.data[' || pos || ']') AS o
  FROM (SELECT *, unnest(range(CAST(COALESCE(json_array_length(doc, '$.data'), 0) AS BIGINT))) AS pos FROM ok)),

f AS (
  SELECT *, json_extract(o, '$.itineraries[0]') AS itin,
         json_extract(o, '$.itineraries[0].segments[0]') AS seg0,
         json_extract(o, '$.itineraries[0].segments[' ||
           (CAST(COALESCE(json_array_length(o, '$.itineraries[0].segments'), 0) AS BIGINT) - 1) || ']') AS segl,
         CASE WHEN json_type(o, '$.itineraries[0].segments') = 'ARRAY'
              THEN json_array_length(o, '$.itineraries[0].segments') ELSE 0 END AS nseg,
         CASE WHEN json_type(o, '$.price.grandTotal') = 'VARCHAR' THEN json_extract_string(o, '$.price.grandTotal')
              WHEN json_type(o, '$.price.grandTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(o, '$.price.grandTotal') AS VARCHAR) END AS gt
  FROM el),
g AS (
  SELECT *,
    CASE WHEN regexp_matches(gt, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TRY_CAST(trim(gt) AS DECIMAL(12, 2)) END AS price_total,
    json_type(itin, '$.duration') AS dtype, json_extract_string(itin, '$.duration') AS dtext
  FROM f),
v AS (
  SELECT *,
    CASE
      WHEN json_type(o) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
      WHEN itin IS NULL THEN 'no_itinerary'
      WHEN nseg <= 0 THEN 'no_segments'
      WHEN json_type(seg0, '$.departure.iataCode') IS NULL OR json_type(seg0, '$.departure.at') IS NULL THEN 'bad_departure'
      WHEN json_type(segl, '$.arrival.iataCode') IS NULL OR json_type(segl, '$.arrival.at') IS NULL THEN 'bad_arrival'
      WHEN json_type(seg0, '$.carrierCode') IS NULL THEN 'no_carrier'
      WHEN NOT (dtype IS NULL OR dtype = 'NULL' OR (dtype = 'VARCHAR'
                AND (NOT contains(dtext, 'H') OR regexp_matches(dtext, '[0-9]H'))
                AND (NOT contains(dtext, 'M') OR regexp_matches(dtext, '[0-9]M')))) THEN 'bad_duration'
      WHEN json_type(o, '$.price') IS NULL OR json_type(o, '$.price') = 'NULL' THEN 'no_price'
      WHEN json_type(o, '$.price.currency') IS NULL THEN
        CASE WHEN json_type(o, '$.price') = 'OBJECT' THEN 'no_currency' ELSE 'no_price' END
      WHEN price_total IS NULL THEN 'bad_price'
    END AS reason
  FROM g)
,
kept AS (
  SELECT v.response_id, v.offer_pos, rq.origin, rq.destination, v.o, v.nseg
  FROM v JOIN r rq ON rq.response_id = v.response_id
  WHERE v.reason IS NULL),
conn AS (
  SELECT DISTINCT response_id, offer_pos, origin, destination,
         json_extract_string(o, '$.itineraries[0].segments[' || i || '].arrival.iataCode') AS airport
  FROM (SELECT *, unnest(range(CAST(nseg AS BIGINT) - 1)) AS i FROM kept)
  WHERE json_type(o, '$.itineraries[0].segments[' || i || '].arrival.iataCode') = 'VARCHAR'),
tot AS (SELECT origin, destination, COUNT(*) AS n FROM kept GROUP BY 1, 2)
SELECT c.origin, c.destination, c.airport, COUNT(*) AS offers, COUNT(*) * 1.0 / MIN(tot.n) AS share
FROM conn c JOIN tot USING (origin, destination)
GROUP BY 1, 2, 3
