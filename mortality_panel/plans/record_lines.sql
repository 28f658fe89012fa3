-- Input lines: .txt files, non-empty lines, each file line once.
final AS (
SELECT file_name, line_no, year, line, file_modified FROM lines
)
SELECT * FROM final
