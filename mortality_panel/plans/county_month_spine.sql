-- Every named county x input year x month.
final AS (
SELECT fips, county, state, year, month, fips_bymonth, state_fips, state_abbr, yearmonth FROM spine
)
SELECT * FROM final
