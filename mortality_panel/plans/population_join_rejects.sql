-- Population rows no grid row can use.
final AS (
SELECT fips, year, state_abbr, reason FROM (
  SELECT p.fips, p.year, p.state_abbr,
    CASE WHEN s.state_name IS NULL THEN 'state'
         WHEN c.fips IS NULL THEN 'county'
         WHEN c.state <> s.state_name THEN 'state_name'
         WHEN p.year NOT IN (SELECT year FROM years) THEN 'year' END AS reason
  FROM pop p LEFT JOIN state_codes s ON s.state_abbr = p.state_abbr
  LEFT JOIN counties c ON c.fips = p.fips) WHERE reason IS NOT NULL
)
SELECT * FROM final
