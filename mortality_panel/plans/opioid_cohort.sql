-- Overdose lines mentioning an opioid.
final AS (
SELECT file_name, line_no, year, line FROM flags WHERE underlying_match AND opioid_match
)
SELECT * FROM final
