-- Screened opioid deaths per county-month with one or more.
final AS (
SELECT fips, year, month, CAST(fips AS BIGINT) * 1000000 + year * 100 + month AS fips_bymonth, count(*) AS opioid_death FROM valid_o GROUP BY fips, year, month
)
SELECT * FROM final
