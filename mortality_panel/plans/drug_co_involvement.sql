-- Per grid row: deaths with both classes, opioid only, benzodiazepine only.
final AS (
SELECT sp.fips, sp.year, sp.month,
  COALESCE(c.both, 0) AS both, COALESCE(c.opioid_only, 0) AS opioid_only, COALESCE(c.benzo_only, 0) AS benzo_only
FROM spine sp LEFT JOIN (
  SELECT fips, year, month,
         count(*) FILTER (WHERE opioid_match AND benzo_match) AS both,
         count(*) FILTER (WHERE opioid_match AND NOT benzo_match) AS opioid_only,
         count(*) FILTER (WHERE benzo_match AND NOT opioid_match) AS benzo_only
  FROM screened WHERE underlying_match AND (opioid_match OR benzo_match)
  GROUP BY fips, year, month) c ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
)
SELECT * FROM final
