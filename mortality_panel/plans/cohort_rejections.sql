-- Opioid cohort lines not counted, with the first reason.
rejected AS (
    SELECT f.file_name, f.line_no, f.year, f.line,
        CASE WHEN NOT regexp_full_match(f.hispanic_s, '[0-9]+') THEN 'hispanic'
             WHEN NOT regexp_full_match(f.race_s, '[0-9]+') THEN 'race'
             WHEN NOT regexp_full_match(f.month_s, '[0-9]+') THEN 'month'
             WHEN NOT regexp_full_match(f.age_s, '[0-9]+') THEN 'age'
             WHEN s.state_fips IS NULL THEN 'state'
             WHEN NOT regexp_full_match(f.county_s, '[0-9][0-9][0-9]') THEN 'county'
             WHEN NOT EXISTS (SELECT 1 FROM spine sp WHERE sp.fips = s.state_fips * 1000 + TRY_CAST(f.county_s AS INTEGER)
                              AND sp.year = f.year AND sp.month = TRY_CAST(f.month_s AS INTEGER)) THEN 'off_spine'
        END AS reason
    FROM fields f LEFT JOIN state_codes s ON s.state_abbr = f.state_abbr
    WHERE f.underlying_match AND f.opioid_match
),
final AS (
SELECT file_name, line_no, year, reason, line FROM rejected WHERE reason IS NOT NULL
)
SELECT * FROM final
