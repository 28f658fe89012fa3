-- Cause flags of each input line.
final AS (
SELECT file_name, line_no, year, underlying_match, opioid_match, benzo_match FROM flags
)
SELECT * FROM final
