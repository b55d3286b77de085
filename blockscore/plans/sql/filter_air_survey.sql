-- PM2.5 (indicator 662) survey values at the UHF42 level, numbers parsed.
WITH s AS (
  SELECT
    CASE WHEN regexp_full_match(trim(indicator_id), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(indicator_id) AS INTEGER) END AS indicator,
    trim(geo_type_name) AS level,
    CASE WHEN regexp_full_match(geo_entity_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(geo_entity_id) AS INTEGER) END AS area_id,
    geo_entity_name AS area_name,
    CASE WHEN regexp_full_match(data_valuemessage, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(data_valuemessage) AS DOUBLE) END AS pm25
  FROM air_survey
)
SELECT area_id, area_name, pm25 FROM s
WHERE indicator = 662 AND level = 'UHF42' AND area_id IS NOT NULL AND pm25 IS NOT NULL
