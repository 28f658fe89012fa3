-- Change in annual opioid deaths from the year before.
ocounts AS (SELECT fips, year, month, count(*) AS opioid_death FROM valid_o GROUP BY fips, year, month),
dense AS (
    SELECT sp.*, COALESCE(c.opioid_death, 0) AS opioid_death
    FROM spine_pop sp LEFT JOIN ocounts c ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
),
annual AS (
    SELECT fips, year, CAST(sum(opioid_death) AS BIGINT) AS opioid_death, any_value(poptot) AS poptot
    FROM dense GROUP BY fips, year
),
final AS (
SELECT a.fips, a.year, a.opioid_death, p.opioid_death AS prior_death, a.opioid_death - p.opioid_death AS change
FROM annual a LEFT JOIN annual p ON p.fips = a.fips AND p.year = a.year - 1
)
SELECT * FROM final
