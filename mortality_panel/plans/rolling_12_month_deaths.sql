-- Trailing twelve-month opioid deaths per grid row.
ocounts AS (SELECT fips, year, month, count(*) AS opioid_death FROM valid_o GROUP BY fips, year, month),
dense AS (
    SELECT sp.*, COALESCE(c.opioid_death, 0) AS opioid_death
    FROM spine_pop sp LEFT JOIN ocounts c ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
),
final AS (
SELECT d.fips, d.year, d.month, d.opioid_death,
  (SELECT CAST(sum(e.opioid_death) AS BIGINT) FROM dense e WHERE e.fips = d.fips
     AND e.year * 12 + e.month BETWEEN d.year * 12 + d.month - 11 AND d.year * 12 + d.month) AS trailing_12,
  (SELECT count(*) FROM dense e WHERE e.fips = d.fips
     AND e.year * 12 + e.month BETWEEN d.year * 12 + d.month - 11 AND d.year * 12 + d.month) = 12 AS complete
FROM dense d
)
SELECT * FROM final
