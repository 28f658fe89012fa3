-- Overdose deaths per year by the set of drug codes on the record axis.
entries AS (
    SELECT v.year, v.file_name, v.line_no,
           list_distinct([substring(l.line, 341 + 5 * k, 4) FOR k IN range(20)
                          IF regexp_full_match(substring(l.line, 341 + 5 * k, 4), 'T(3[6-9]|4[0-9]|50)[0-9]')]) AS codes
    FROM screened v JOIN lines l USING (file_name, line_no)
    JOIN counties c ON c.fips = v.fips
    WHERE v.underlying_match AND v.month BETWEEN 1 AND 12 AND v.year IS NOT NULL
)
SELECT year, COALESCE(array_to_string(list_sort(codes), '+'), '') AS combination,
       CAST(len(codes) AS INTEGER) AS drugs, count(*) AS deaths
FROM entries GROUP BY ALL
