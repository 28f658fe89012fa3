-- Screened opioid deaths per county-month off the grid.
final AS (
SELECT fips, year, month, count(*) AS deaths FROM valid_o v
WHERE NOT EXISTS (SELECT 1 FROM spine s WHERE s.fips = v.fips AND s.year = v.year AND s.month = v.month)
GROUP BY fips, year, month
)
SELECT * FROM final
