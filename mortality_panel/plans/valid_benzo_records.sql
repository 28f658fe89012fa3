-- Screened benzodiazepine records.
final AS (
SELECT file_name, line_no, year, state_abbr, state_fips, county_code, fips, month, sex, age, race, hispanic, edu89, edu03 FROM valid_b
)
SELECT * FROM final
