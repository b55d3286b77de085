-- One row per (area, zip) listed in the crosswalk text.
SELECT DISTINCT area_id, area_name, TRY_CAST(z AS INTEGER) AS zip
FROM (SELECT area_id, area_name, unnest(regexp_extract_all(zips, '([0-9]+)', 1)) AS z FROM area_zips)
WHERE TRY_CAST(z AS INTEGER) IS NOT NULL
