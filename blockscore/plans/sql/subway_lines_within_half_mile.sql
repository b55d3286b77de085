-- Distinct subway lines within half a flat mile of each block centroid (reads the blocks view).
WITH g AS (
  SELECT trim(the_geom) AS geom, line FROM subway_entrances
  WHERE objectid IS NOT NULL AND length(trim(objectid)) > 0
    AND regexp_full_match(trim(the_geom), 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)')
), xy AS (
  SELECT regexp_extract(geom, 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)', 1) AS x,
         regexp_extract(geom, 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)', 2) AS y, line
  FROM g
), e AS (
  SELECT CAST(x AS DOUBLE) AS lon, CAST(y AS DOUBLE) AS lat, unnest(string_split(trim(line), '-')) AS l
  FROM xy
  WHERE regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), c AS (
  SELECT b.block, count(DISTINCT e.l) AS lines FROM e, blocks b
  WHERE length(e.l) > 0
    AND sqrt(pow((e.lat - b.lat) * 68.6864e0, 2)
             + pow((e.lon - b.lon) * cos(radians(b.lat)) * 69.1710e0, 2)) <= 0.5e0
  GROUP BY b.block
)
SELECT b.block, coalesce(c.lines, 0) AS lines FROM blocks b LEFT JOIN c ON b.block = c.block
