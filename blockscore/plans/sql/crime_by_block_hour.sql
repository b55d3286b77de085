-- Incidents and weights per block and hour of occurrence, within the half-mile box
-- around each block centroid (reads the blocks view).
WITH c AS (
  SELECT regexp_extract(rpt_dt, '[^/]*$') AS y, law_cat_cd, latitude, longitude, cmplnt_fr_tm
  FROM complaints
  WHERE coalesce(length(cmplnt_num), 0) > 0 AND coalesce(length(rpt_dt), 0) > 0
    AND coalesce(length(ky_cd), 0) > 0 AND coalesce(length(law_cat_cd), 0) > 0
    AND coalesce(length(boro_nm), 0) > 0 AND coalesce(length(addr_pct_cd), 0) > 0
    AND coalesce(length(latitude), 0) > 0 AND coalesce(length(longitude), 0) > 0
), p AS (
  SELECT
    CASE WHEN regexp_full_match(y, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(y) AS INTEGER) END AS year,
    CASE law_cat_cd WHEN 'MISDEMEANOR' THEN 1 WHEN 'VIOLATION' THEN 2 WHEN 'FELONY' THEN 3 END AS weight,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(cmplnt_fr_tm, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
              AND CAST(split_part(cmplnt_fr_tm, ':', 1) AS INTEGER) < 24
         THEN CAST(split_part(cmplnt_fr_tm, ':', 1) AS INTEGER) END AS hour
  FROM c
), i AS (
  SELECT * FROM p
  WHERE year IS NOT NULL AND weight IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND hour IS NOT NULL
)
SELECT b.block, i.hour, count(*) AS incidents, CAST(sum(i.weight) AS BIGINT) AS total
FROM i, blocks b
WHERE abs(i.lat - b.lat) <= 0.5e0 / 68.6864e0
  AND abs(i.lon - b.lon) <= 0.5e0 / (69.1710e0 * cos(radians(b.lat)))
GROUP BY b.block, i.hour
