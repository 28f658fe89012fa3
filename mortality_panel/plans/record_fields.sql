-- Raw fixed-width fields of each input line.
final AS (
SELECT file_name, line_no, year, state_abbr, county_s AS county_code, edu89, edu03, month_s AS month,
       sex, age_s AS age, underlying, contributing, race_s AS race, hispanic_s AS hispanic
FROM fields
)
SELECT * FROM final
