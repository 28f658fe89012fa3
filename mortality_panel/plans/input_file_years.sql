-- Input files with their year and number of lines.
final AS (
SELECT file_name, any_value(year) AS year, count(*) AS lines, max(file_modified) AS file_modified
FROM lines GROUP BY file_name
)
SELECT * FROM final
