-- State crosswalk with the join column.
final AS (
SELECT state_name, state_fips, state_abbr, state_name AS state FROM state_codes
)
SELECT * FROM final
