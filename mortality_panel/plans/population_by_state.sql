-- Crosswalk left join population.
final AS (
SELECT s.state_name AS state, s.state_fips, s.state_abbr, p.fips, p.year, p.poptot
FROM state_codes s LEFT JOIN pop p ON p.state_abbr = s.state_abbr
)
SELECT * FROM final
