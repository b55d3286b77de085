-- Complaint rows whose eight needed fields are non-NULL and non-empty (no trimming).
SELECT cmplnt_num, rpt_dt, ky_cd, law_cat_cd, boro_nm, addr_pct_cd, latitude, longitude
FROM complaints
WHERE coalesce(length(cmplnt_num), 0) > 0 AND coalesce(length(rpt_dt), 0) > 0
  AND coalesce(length(ky_cd), 0) > 0 AND coalesce(length(law_cat_cd), 0) > 0
  AND coalesce(length(boro_nm), 0) > 0 AND coalesce(length(addr_pct_cd), 0) > 0
  AND coalesce(length(latitude), 0) > 0 AND coalesce(length(longitude), 0) > 0
