-- Opioid deaths, population and rate per 100,000 per state of the county
-- list and year, with state codes by exact name.
ocounts AS (SELECT fips, year, month, count(*) AS opioid_death FROM valid_o GROUP BY fips, year, month),
dense AS (
    SELECT sp.*, COALESCE(c.opioid_death, 0) AS opioid_death
    FROM spine_pop sp LEFT JOIN ocounts c ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
),
annual AS (
    SELECT d.fips, any_value(d.state) AS state, d.year, CAST(sum(d.opioid_death) AS BIGINT) AS opioid_death,
           any_value(d.poptot) AS poptot
    FROM dense d GROUP BY d.fips, d.year
),
per_state AS (
    SELECT state, year, CAST(sum(opioid_death) AS BIGINT) AS opioid_death,
           CAST(sum(poptot) AS BIGINT) AS population, count(*) AS counties,
           count(*) FILTER (WHERE poptot = 0) AS counties_without_population,
           CAST(sum(opioid_death) FILTER (WHERE poptot <> 0) AS BIGINT) AS rated_death
    FROM annual GROUP BY state, year
),
final AS (
SELECT p.state, s.state_fips, s.state_abbr, p.year, p.opioid_death, p.population, p.counties,
       p.counties_without_population,
       CASE WHEN p.population <> 0 THEN CAST(p.rated_death AS DOUBLE) * CAST(100000.0 AS DOUBLE) / p.population END AS rate_per_100k
FROM per_state p LEFT JOIN state_codes s ON s.state_name = p.state
)
SELECT * FROM final
