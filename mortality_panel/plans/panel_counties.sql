-- Counties with a name.
final AS (
SELECT fips, county, state FROM counties
)
SELECT * FROM final
