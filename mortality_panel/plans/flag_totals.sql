-- Per year: lines and lines with each cause flag.
final AS (
SELECT year, count(*) AS lines, count(*) FILTER (WHERE underlying_match) AS underlying,
       count(*) FILTER (WHERE opioid_match) AS opioid, count(*) FILTER (WHERE benzo_match) AS benzo
FROM flags GROUP BY year
)
SELECT * FROM final
