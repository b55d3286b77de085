-- Weighted incidents per trimmed precinct and report year.
WITH c AS (
  SELECT regexp_extract(rpt_dt, '[^/]*$') AS y, law_cat_cd, latitude, longitude, addr_pct_cd
  FROM complaints
  WHERE coalesce(length(cmplnt_num), 0) > 0 AND coalesce(length(rpt_dt), 0) > 0
    AND coalesce(length(ky_cd), 0) > 0 AND coalesce(length(law_cat_cd), 0) > 0
    AND coalesce(length(boro_nm), 0) > 0 AND coalesce(length(addr_pct_cd), 0) > 0
    AND coalesce(length(latitude), 0) > 0 AND coalesce(length(longitude), 0) > 0
), p AS (
  SELECT trim(addr_pct_cd) AS precinct,
    CASE WHEN regexp_full_match(y, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(y) AS INTEGER) END AS year,
    CASE law_cat_cd WHEN 'MISDEMEANOR' THEN 1 WHEN 'VIOLATION' THEN 2 WHEN 'FELONY' THEN 3 END AS weight,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM c
)
SELECT precinct, year, count(*) AS incidents, sum(weight) AS total FROM p
WHERE year IS NOT NULL AND weight IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY precinct, year
