-- Reported deaths times the growth that earlier years saw at every delay still ahead.
cutoff AS (
    SELECT year(min(file_modified AT TIME ZONE 'UTC')) AS a FROM lines
    WHERE year = (SELECT max(year) FROM years)
),
landed AS (
    SELECT v.fips // 1000 AS state_fips, v.year, v.month,
           year(v.file_modified AT TIME ZONE 'UTC') - v.year AS delay
    FROM valid_o v JOIN counties c ON c.fips = v.fips
    WHERE v.month BETWEEN 1 AND 12 AND year(v.file_modified AT TIME ZONE 'UTC') <= (SELECT a FROM cutoff)
),
steps AS (
    SELECT k.range AS k,
           COALESCE((SELECT sum(CASE WHEN delay <= k.range + 1 THEN 1 ELSE 0 END)
                            / NULLIF(sum(CASE WHEN delay <= k.range THEN 1 ELSE 0 END), 0)
                     FROM landed WHERE year + k.range + 1 <= (SELECT a FROM cutoff)), 1) AS growth
    FROM range(-50, 50) k
)
SELECT DISTINCT CAST(s.fips // 1000 AS INTEGER) AS state_fips, s.year, s.month,
       COALESCE(r.reported, 0) AS reported,
       CAST(COALESCE(r.reported, 0) * COALESCE(
           (SELECT product(growth) FROM steps
            WHERE k BETWEEN (SELECT a FROM cutoff) - s.year
                        AND (SELECT a FROM cutoff) - (SELECT min(year) FROM years) - 1), 1) AS DOUBLE) AS expected_final
FROM spine s
LEFT JOIN (SELECT state_fips, year, month, count(*) AS reported FROM landed GROUP BY ALL) r
  ON r.state_fips = s.fips // 1000 AND r.year = s.year AND r.month = s.month
