-- Entrances with a non-blank id and a trimmed geometry 'POINT (x y)' whose x, y are numbers.
WITH g AS (
  SELECT objectid, trim(the_geom) AS geom FROM subway_entrances
  WHERE objectid IS NOT NULL AND length(trim(objectid)) > 0
    AND regexp_full_match(trim(the_geom), 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)')
), xy AS (
  SELECT objectid,
         regexp_extract(geom, 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)', 1) AS x,
         regexp_extract(geom, 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)', 2) AS y
  FROM g
)
SELECT objectid AS entrance_id, CAST(x AS DOUBLE) AS lon, CAST(y AS DOUBLE) AS lat
FROM xy
WHERE regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
