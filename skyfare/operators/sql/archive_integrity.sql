-- Per archive file name: copies, naming checks, readability, elements and kept offers.
WITH
files AS (SELECT DISTINCT file_name, content FROM raw_offer_files),
copies AS (SELECT file_name, COUNT(*) AS copies FROM raw_offer_files GROUP BY 1),
ok AS (
  SELECT file_name, CAST(content AS JSON) AS doc FROM files
  WHERE json_valid(content) AND NOT regexp_matches(content, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')
    AND json_type(CAST(content AS JSON)) = 'ARRAY'),
el AS (
  SELECT file_name, pos AS offer_pos, json_extract(doc, '$[' || pos || ']') AS o
  FROM (SELECT *, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS pos FROM ok)),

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

SELECT f.file_name, c.copies, suffix(f.file_name, '.json') AS is_json_name,
       COALESCE(regexp_matches(f.file_name, '^[A-Z]{3}_[A-Z]{3}_\d{4}-\d{2}-\d{2}_\d{8}_\d{6}\.json$')
         AND try_strptime(regexp_extract(f.file_name, '_(\d{4}-\d{2}-\d{2})_', 1), '%Y-%m-%d') IS NOT NULL
         AND try_strptime(regexp_extract(f.file_name, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') IS NOT NULL, FALSE) AS name_ok,
       ok.file_name IS NOT NULL AS readable,
       CAST(CASE WHEN ok.file_name IS NOT NULL THEN json_array_length(ok.doc) END AS INTEGER) AS elements,
       CAST(CASE WHEN ok.file_name IS NOT NULL THEN (SELECT COUNT(*) FROM v WHERE v.file_name = f.file_name AND v.reason IS NULL) END AS INTEGER) AS kept
FROM files f JOIN copies c USING (file_name) LEFT JOIN ok USING (file_name)
