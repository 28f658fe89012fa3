-- Opioid deaths on every grid row.
ocounts AS (SELECT fips, year, month, count(*) AS opioid_death FROM valid_o GROUP BY fips, year, month),
dense AS (
    SELECT sp.*, COALESCE(c.opioid_death, 0) AS opioid_death
    FROM spine_pop sp LEFT JOIN ocounts c ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
),
final AS (
SELECT fips, year, month, fips_bymonth, opioid_death FROM dense
)
SELECT * FROM final
