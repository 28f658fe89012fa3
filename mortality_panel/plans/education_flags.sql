-- Education item flags of screened opioid records.
final AS (
SELECT file_name, line_no, regexp_full_match(edu89, '[0-9]+') AS edu89_numeric,
       regexp_full_match(edu03, '[0-9]+') AS edu03_numeric,
       NOT regexp_full_match(edu89, '[0-9]+') AND NOT regexp_full_match(edu03, '[0-9]+') AS no_education
FROM valid_o
)
SELECT * FROM final
