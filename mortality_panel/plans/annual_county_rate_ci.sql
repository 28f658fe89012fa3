-- Opioid deaths per county and year, the rate per 100,000 with 95% Poisson
-- limits by Byar's approximation, and a flag for rates on fewer than 20 deaths.
ocounts AS (SELECT fips, year, month, count(*) AS opioid_death FROM valid_o GROUP BY fips, year, month),
dense AS (
    SELECT sp.*, COALESCE(c.opioid_death, 0) AS opioid_death
    FROM spine_pop sp LEFT JOIN ocounts c ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
),
annual AS (
    SELECT fips, year, CAST(sum(opioid_death) AS BIGINT) AS opioid_death, any_value(poptot) AS poptot
    FROM dense GROUP BY fips, year
),
limits AS (
    SELECT fips, year, opioid_death, poptot, CAST(opioid_death AS DOUBLE) AS n,
           CAST(opioid_death AS DOUBLE) + CAST(1.0 AS DOUBLE) AS m
    FROM annual
),
factors AS (
    SELECT *,
        CAST(1.0 AS DOUBLE) - CAST(1.0 AS DOUBLE) / (CAST(9.0 AS DOUBLE) * n)
            + CAST(-1.959963984540054 AS DOUBLE) / (CAST(3.0 AS DOUBLE) * sqrt(n)) AS a_lo,
        CAST(1.0 AS DOUBLE) - CAST(1.0 AS DOUBLE) / (CAST(9.0 AS DOUBLE) * m)
            + CAST(1.959963984540054 AS DOUBLE) / (CAST(3.0 AS DOUBLE) * sqrt(m)) AS a_hi
    FROM limits
),
final AS (
SELECT fips, year, opioid_death, poptot,
       CASE WHEN poptot <> 0 THEN n * CAST(100000.0 AS DOUBLE) / poptot END AS rate_per_100k,
       CASE WHEN poptot <> 0 THEN (CASE WHEN n = 0 THEN CAST(0.0 AS DOUBLE) ELSE n * (a_lo * a_lo * a_lo) END)
            * CAST(100000.0 AS DOUBLE) / poptot END AS ci_lower,
       CASE WHEN poptot <> 0 THEN m * (a_hi * a_hi * a_hi) * CAST(100000.0 AS DOUBLE) / poptot END AS ci_upper,
       opioid_death < 20 AS unreliable
FROM factors
)
SELECT * FROM final
