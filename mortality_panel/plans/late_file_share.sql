-- Per year: on-grid opioid deaths landed after the year's first file.
ongrid AS (
    SELECT v.* FROM valid_o v
    WHERE EXISTS (SELECT 1 FROM spine s WHERE s.fips = v.fips AND s.year = v.year AND s.month = v.month)
),
final AS (
SELECT f.year, f.first_landed,
  (SELECT count(*) FROM ongrid g WHERE g.year = f.year) AS deaths,
  (SELECT count(*) FROM ongrid g WHERE g.year = f.year AND g.file_modified > f.first_landed) AS late_deaths,
  CASE WHEN (SELECT count(*) FROM ongrid g WHERE g.year = f.year) <> 0 THEN
    (SELECT count(*) FROM ongrid g WHERE g.year = f.year AND g.file_modified > f.first_landed)
    / (SELECT count(*) FROM ongrid g WHERE g.year = f.year) END AS late_share
FROM (SELECT year, min(file_modified) AS first_landed FROM lines WHERE year IS NOT NULL GROUP BY year) f
)
SELECT * FROM final
