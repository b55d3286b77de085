-- Valuation rows whose ten kept fields are non-NULL and non-empty (no trimming).
SELECT bble, district, year, cur_fv_l, cur_fv_t, new_fv_l, new_fv_t, zip_code, lnd_area, gr_sqft
FROM valuations
WHERE coalesce(length(bble), 0) > 0 AND coalesce(length(district), 0) > 0
  AND coalesce(length(year), 0) > 0 AND coalesce(length(cur_fv_l), 0) > 0
  AND coalesce(length(cur_fv_t), 0) > 0 AND coalesce(length(new_fv_l), 0) > 0
  AND coalesce(length(new_fv_t), 0) > 0 AND coalesce(length(zip_code), 0) > 0
  AND coalesce(length(lnd_area), 0) > 0 AND coalesce(length(gr_sqft), 0) > 0
