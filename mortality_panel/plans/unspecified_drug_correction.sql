-- Annual opioid deaths with a share of the overdose deaths that name no drug.
overdoses AS (
    SELECT fips, year, opioid_match,
           NOT opioid_match AND NOT regexp_matches(contributing, 'T3[6-9]|T4[0-9]|T50[0-8]') AS unspecified
    FROM screened WHERE underlying_match AND month BETWEEN 1 AND 12
),
yearly AS (
    SELECT c.fips, y.year, count(o.fips) AS overdose_death,
           count(*) FILTER (WHERE o.opioid_match) AS opioid_death,
           count(*) FILTER (WHERE o.unspecified) AS unspecified_death
    FROM counties c CROSS JOIN years y LEFT JOIN overdoses o ON o.fips = c.fips AND o.year = y.year
    GROUP BY c.fips, y.year
),
states AS (
    SELECT fips // 1000 AS state, year, CAST(sum(opioid_death) AS DOUBLE) AS opioid,
           CAST(sum(overdose_death - unspecified_death) AS DOUBLE) AS named
    FROM yearly GROUP BY ALL
),
hidden AS (
    SELECT y.*, CASE WHEN unspecified_death = 0 THEN CAST(0 AS DOUBLE)
                     WHEN named <> 0 THEN unspecified_death * (opioid / named) END AS hidden_opioid
    FROM yearly y JOIN states s ON s.state = y.fips // 1000 AND s.year = y.year
)
SELECT *, opioid_death + hidden_opioid AS corrected_death FROM hidden
