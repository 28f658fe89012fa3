-- Per year and opioid code, on-grid opioid deaths mentioning it.
ongrid AS (
    SELECT v.* FROM valid_o v
    WHERE EXISTS (SELECT 1 FROM spine s WHERE s.fips = v.fips AND s.year = v.year AND s.month = v.month)
),
final AS (
SELECT y.year, c.icdcode,
  (SELECT count(*) FROM ongrid g WHERE g.year = y.year AND contains(g.contributing, c.icdcode)) AS deaths
FROM years y CROSS JOIN (SELECT DISTINCT icdcode FROM icd_code_sets WHERE code_set = 'opioid') c
)
SELECT * FROM final
