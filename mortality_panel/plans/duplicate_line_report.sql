-- Per landed file: rows, lines, repeated lines and extra copies.
final AS (
SELECT file_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS lines,
       count(*) FILTER (WHERE n > 1) AS repeated_lines, CAST(sum(n) AS BIGINT) - count(*) AS extra_copies
FROM (SELECT file_name, line_no, count(*) AS n FROM death_lines GROUP BY file_name, line_no) GROUP BY file_name
)
SELECT * FROM final
