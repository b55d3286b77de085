-- Lot rows whose ring does not parse.
SELECT bbl, ring FROM tax_lots
WHERE ring IS NULL
   OR NOT regexp_full_match(ring, '(\([+-]?([0-9]+\.?[0-9]*|\.[0-9]+),[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\))+')
