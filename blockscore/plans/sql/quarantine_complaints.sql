-- Complaint rows that do not become weighted incidents, with the first failing check.
WITH r AS (
  SELECT *,
    coalesce(length(cmplnt_num), 0) > 0 AND coalesce(length(rpt_dt), 0) > 0
      AND coalesce(length(ky_cd), 0) > 0 AND coalesce(length(law_cat_cd), 0) > 0
      AND coalesce(length(boro_nm), 0) > 0 AND coalesce(length(addr_pct_cd), 0) > 0
      AND coalesce(length(latitude), 0) > 0 AND coalesce(length(longitude), 0) > 0 AS complete,
    regexp_extract(rpt_dt, '[^/]*$') AS y
  FROM complaints
), k AS (
  SELECT *,
    CASE WHEN regexp_full_match(y, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(y) AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM r
), q AS (
  SELECT cmplnt_num, rpt_dt, law_cat_cd, latitude, longitude, received_at,
    CASE WHEN NOT complete THEN 'missing_field'
         WHEN year IS NULL THEN 'bad_year'
         WHEN law_cat_cd NOT IN ('MISDEMEANOR', 'VIOLATION', 'FELONY') THEN 'bad_category'
         WHEN lat IS NULL OR lon IS NULL THEN 'bad_position' END AS reason
  FROM k
)
SELECT * FROM q WHERE reason IS NOT NULL
