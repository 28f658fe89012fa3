-- Opioid deaths and rate per county and year.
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
SELECT fips, year, opioid_death, poptot, CASE WHEN poptot <> 0 THEN opioid_death / poptot END AS death_rate FROM annual
)
SELECT * FROM final
