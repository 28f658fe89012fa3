-- Ten counties with most opioid deaths per year.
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
SELECT year, CAST(rank AS INTEGER) AS rank, fips, county, opioid_death FROM (
  SELECT a.year, a.fips, c.county, a.opioid_death,
         row_number() OVER (PARTITION BY a.year ORDER BY a.opioid_death DESC, a.fips ASC) AS rank
  FROM annual a JOIN counties c ON c.fips = a.fips) WHERE rank <= 10
)
SELECT * FROM final
