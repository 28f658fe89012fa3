-- Versions of each grid row's opioid deaths: one at its year's first landing, one per later rise.
landings AS (
    SELECT fips, year, month, file_modified AS landed FROM valid_o
    UNION SELECT s.fips, s.year, s.month, f.landed
    FROM spine s JOIN (SELECT year, min(file_modified) AS landed FROM lines GROUP BY year) f ON f.year = s.year
),
counted AS (
    SELECT l.fips, l.year, l.month, l.landed, count(v.line_no) AS opioid_death
    FROM landings l SEMI JOIN spine s ON s.fips = l.fips AND s.year = l.year AND s.month = l.month
    LEFT JOIN valid_o v ON v.fips = l.fips AND v.year = l.year AND v.month = l.month
      AND v.file_modified <= l.landed
    GROUP BY l.fips, l.year, l.month, l.landed
),
final AS (
SELECT fips, year, month,
       CAST(count(*) OVER (PARTITION BY fips, year, month ORDER BY landed) AS INTEGER) AS version,
       landed AS valid_from, min(landed) OVER (PARTITION BY fips, year, month ORDER BY landed
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to,
       opioid_death
FROM counted
)
SELECT * FROM final
