-- Snapshots whose own currency is missing or differs from the search's.
SELECT fs.snapshot_id, fs.search_id, sc.currency AS search_currency, fs.currency AS offer_currency, fs.price_total
FROM fare_snapshots fs JOIN search_configs sc ON sc.search_id = fs.search_id
WHERE fs.currency IS NULL OR fs.currency <> sc.currency
