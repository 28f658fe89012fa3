-- National monthly opioid, benzodiazepine and both-class deaths.
final AS (
SELECT y.year, m.month,
  (SELECT count(*) FROM valid_o v JOIN counties c ON c.fips = v.fips WHERE v.year = y.year AND v.month = m.month) AS opioid_death,
  (SELECT count(*) FROM valid_b v JOIN counties c ON c.fips = v.fips WHERE v.year = y.year AND v.month = m.month) AS benzo_death,
  (SELECT count(*) FROM valid_o v JOIN counties c ON c.fips = v.fips WHERE v.year = y.year AND v.month = m.month AND v.benzo_match) AS both_death
FROM years y CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
)
SELECT * FROM final
