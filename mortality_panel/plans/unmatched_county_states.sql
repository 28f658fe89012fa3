-- Named counties whose state is not a crosswalk name.
final AS (
SELECT c.fips, c.county, c.state,
  (SELECT min(s.state_name) FROM state_codes s WHERE lower(regexp_replace(s.state_name, '^\s+|\s+$', '', 'g'))
          = lower(regexp_replace(c.state, '^\s+|\s+$', '', 'g'))) AS folded_match
FROM counties c WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.state_name = c.state)
)
SELECT * FROM final
