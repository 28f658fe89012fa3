-- Overdose lines mentioning a benzodiazepine.
final AS (
SELECT file_name, line_no, year, line FROM flags WHERE underlying_match AND benzo_match
)
SELECT * FROM final
