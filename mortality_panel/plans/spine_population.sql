-- Annual population on every grid row.
final AS (
SELECT fips, year, month, state, state_fips, state_abbr, poptot FROM spine_pop
)
SELECT * FROM final
