-- Steps that every reference query starts from: input lines, cause flags, raw fields,
-- screened records, the county list, the county-month grid and its population.
WITH lines AS (
    SELECT file_name, line_no, TRY_CAST(substring(file_name, 5, 4) AS INTEGER) AS year,
           any_value(line) AS line, any_value(file_modified) AS file_modified
    FROM death_lines
    WHERE ends_with(file_name, '.txt') AND line <> ''
    GROUP BY file_name, line_no
),
flags AS (
    SELECT l.*,
        EXISTS (SELECT 1 FROM icd_code_sets c WHERE c.code_set = 'underlying'
                AND contains(substring(l.line, 146, 4), c.icdcode)) AS underlying_match,
        EXISTS (SELECT 1 FROM icd_code_sets c WHERE c.code_set = 'opioid'
                AND contains(substring(l.line, 150, 294), c.icdcode)) AS opioid_match,
        EXISTS (SELECT 1 FROM icd_code_sets c WHERE c.code_set = 'benzodiazepine'
                AND contains(substring(l.line, 150, 294), c.icdcode)) AS benzo_match
    FROM lines l
),
fields AS (
    SELECT *, substring(line, 33, 2) AS state_abbr, substring(line, 35, 3) AS county_s,
           substring(line, 61, 2) AS edu89, substring(line, 63, 1) AS edu03,
           substring(line, 65, 2) AS month_s, substring(line, 69, 1) AS sex,
           substring(line, 79, 2) AS age_s, substring(line, 146, 4) AS underlying,
           substring(line, 150, 294) AS contributing, substring(line, 450, 1) AS race_s,
           substring(line, 488, 1) AS hispanic_s
    FROM flags
),
screened AS (
    SELECT f.file_name, f.line_no, f.year, f.state_abbr, s.state_fips,
           TRY_CAST(f.county_s AS INTEGER) AS county_code,
           s.state_fips * 1000 + TRY_CAST(f.county_s AS INTEGER) AS fips,
           TRY_CAST(f.month_s AS INTEGER) AS month, f.sex, TRY_CAST(f.age_s AS INTEGER) AS age,
           TRY_CAST(f.race_s AS INTEGER) AS race, TRY_CAST(f.hispanic_s AS INTEGER) AS hispanic,
           f.edu89, f.edu03, f.underlying, f.contributing, f.file_modified,
           f.underlying_match, f.opioid_match, f.benzo_match
    FROM fields f JOIN state_codes s ON s.state_abbr = f.state_abbr
    WHERE regexp_full_match(f.hispanic_s, '[0-9]+') AND regexp_full_match(f.race_s, '[0-9]+')
      AND regexp_full_match(f.month_s, '[0-9]+') AND regexp_full_match(f.age_s, '[0-9]+')
      AND regexp_full_match(f.county_s, '[0-9][0-9][0-9]')
),
valid_o AS (SELECT * FROM screened WHERE underlying_match AND opioid_match),
valid_b AS (SELECT * FROM screened WHERE underlying_match AND benzo_match),
counties AS (SELECT fips, county, state FROM county_codes WHERE county IS NOT NULL),
years AS (SELECT DISTINCT year FROM lines WHERE year IS NOT NULL),
spine AS (
    SELECT c.fips, c.county, c.state, y.year, m.month,
           CAST(c.fips AS BIGINT) * 1000000 + y.year * 100 + m.month AS fips_bymonth,
           s.state_fips, s.state_abbr, y.year * 100 + m.month AS yearmonth
    FROM counties c CROSS JOIN years y
    CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
    LEFT JOIN state_codes s ON s.state_name = c.state
),
pop AS (
    SELECT DISTINCT p.fips, p.year, p.state_abbr, p.poptot FROM county_population p
),
pop_named AS (
    SELECT p.fips, p.year, s.state_name AS state, p.poptot
    FROM pop p JOIN state_codes s ON s.state_abbr = p.state_abbr
),
spine_pop AS (
    SELECT sp.*, COALESCE(pn.poptot, 0) AS poptot
    FROM spine sp LEFT JOIN pop_named pn
      ON pn.fips = sp.fips AND pn.year = sp.year AND pn.state = sp.state
),
