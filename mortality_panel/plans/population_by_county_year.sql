-- Population, one row per county and year.
final AS (
SELECT fips, year, state_abbr, poptot FROM pop
)
SELECT * FROM final
