-- Opioid deaths per on-grid county-month with one or more.
final AS (
SELECT v.fips, v.year, v.month, count(*) AS opioid_death FROM valid_o v
WHERE EXISTS (SELECT 1 FROM spine s WHERE s.fips = v.fips AND s.year = v.year AND s.month = v.month)
GROUP BY v.fips, v.year, v.month
)
SELECT * FROM final
