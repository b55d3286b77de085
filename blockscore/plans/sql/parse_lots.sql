-- Lots whose ring is a non-empty sequence of '(lon,lat)' groups, parsed to vertices.
SELECT bbl,
       CASE WHEN regexp_full_match(substr(bbl, 1, 6), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(substr(bbl, 1, 6)) AS INTEGER) END AS block,
       area, coalesce(zip, 0) AS zip,
       list_transform(regexp_extract_all(ring, '\(([^()]*)\)', 1),
         lambda s: {'lon': CAST(split_part(s, ',', 1) AS DOUBLE),
                    'lat': CAST(split_part(s, ',', 2) AS DOUBLE)}) AS ring
FROM tax_lots
WHERE regexp_full_match(ring, '(\([+-]?([0-9]+\.?[0-9]*|\.[0-9]+),[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\))+')
