-- BBLs listed two or more times, with the number of distinct versions.
SELECT bbl, count(*) AS copies, count(DISTINCT (boro, area, zip, ring)) AS versions
FROM tax_lots GROUP BY bbl HAVING count(*) >= 2
