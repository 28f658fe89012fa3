-- The opioid rate panel summed to county-years: every count over the twelve
-- grid months, the annual population and the annual rate.
labels AS (
    SELECT v.*,
        CASE WHEN hispanic <= 5 THEN 'hispanic' END AS hispanic_group,
        CASE race WHEN 1 THEN 'white' WHEN 2 THEN 'black' WHEN 4 THEN 'asian' END AS race_group,
        CASE WHEN hispanic > 5 THEN CASE race WHEN 1 THEN 'white' WHEN 2 THEN 'black'
             WHEN 4 THEN 'asian' ELSE 'other' END END AS race_x_group,
        CASE age WHEN 1 THEN 'age_under1' WHEN 2 THEN 'age_1-4' WHEN 3 THEN 'age_5-14' WHEN 4 THEN 'age_15-24' WHEN 5 THEN 'age_25-34' WHEN 6 THEN 'age_35-44' WHEN 7 THEN 'age_45-54' WHEN 8 THEN 'age_55-64' WHEN 9 THEN 'age_65-74' WHEN 10 THEN 'age_75-84' WHEN 11 THEN 'age_85andover' WHEN 12 THEN 'age_unk' END AS age_group,
        CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE 'na' END AS sex_group,
        CASE WHEN hispanic <= 5 AND sex = 'M' THEN 'hisp_male'
             WHEN hispanic <= 5 AND sex = 'F' THEN 'hisp_female'
             WHEN race = 1 AND sex = 'M' THEN 'white_male' WHEN race = 1 AND sex = 'F' THEN 'white_female'
             WHEN race = 2 AND sex = 'M' THEN 'black_male' WHEN race = 2 AND sex = 'F' THEN 'black_female'
             WHEN race = 4 AND sex = 'M' THEN 'asian_male' WHEN race = 4 AND sex = 'F' THEN 'asian_female'
        END AS race_sex_group,
        CASE WHEN hispanic <= 5 AND sex = 'M' THEN 'hisp_male'
             WHEN hispanic <= 5 AND sex = 'F' THEN 'hisp_female'
             WHEN race = 1 AND sex = 'M' THEN 'white_male' WHEN race = 1 AND sex = 'F' THEN 'white_female'
             WHEN race = 2 AND sex = 'M' THEN 'black_male' WHEN race = 2 AND sex = 'F' THEN 'black_female'
             WHEN race = 4 AND sex = 'M' THEN 'asian_male' WHEN race = 4 AND sex = 'F' THEN 'asian_female'
             WHEN sex = 'M' THEN 'other_male' WHEN sex = 'F' THEN 'other_female'
        END AS race_sex_x_group,
        CASE WHEN edu89 IN ('00','01','02','03','04','05','06','07','08') OR edu03 = '1' THEN 'edu_8th'
             WHEN edu89 IN ('09','10','11','12') OR edu03 IN ('2','3') THEN 'edu_high'
             WHEN edu89 IN ('13','14','15','16') OR edu03 IN ('4','5','6') THEN 'edu_college'
             WHEN edu89 = '17' OR edu03 IN ('7','8') THEN 'edu_grad'
             WHEN edu89 = '99' OR edu03 = '9' THEN 'edu_unk'
        END AS education_group
    FROM valid_o v
),
pcounts AS (
    SELECT fips, year, month,
    count(*) AS opioid_death,
    count(*) FILTER (WHERE race_group = 'asian') AS "asian",
    count(*) FILTER (WHERE race_group = 'black') AS "black",
    count(*) FILTER (WHERE race_group = 'white') AS "white",
    count(*) FILTER (WHERE hispanic_group = 'hispanic') AS "hispanic",
    count(*) FILTER (WHERE sex_group = 'female') AS "female",
    count(*) FILTER (WHERE sex_group = 'male') AS "male",
    count(*) FILTER (WHERE sex_group = 'na') AS "na",
    count(*) FILTER (WHERE race_sex_group = 'asian_female') AS "asian_female",
    count(*) FILTER (WHERE race_sex_group = 'asian_male') AS "asian_male",
    count(*) FILTER (WHERE race_sex_group = 'black_female') AS "black_female",
    count(*) FILTER (WHERE race_sex_group = 'black_male') AS "black_male",
    count(*) FILTER (WHERE race_sex_group = 'hisp_female') AS "hisp_female",
    count(*) FILTER (WHERE race_sex_group = 'hisp_male') AS "hisp_male",
    count(*) FILTER (WHERE race_sex_group = 'white_female') AS "white_female",
    count(*) FILTER (WHERE race_sex_group = 'white_male') AS "white_male",
    count(*) FILTER (WHERE age_group = 'age_under1') AS "age_under1",
    count(*) FILTER (WHERE age_group = 'age_1-4') AS "age_1_4",
    count(*) FILTER (WHERE age_group = 'age_5-14') AS "age_5_14",
    count(*) FILTER (WHERE age_group = 'age_15-24') AS "age_15_24",
    count(*) FILTER (WHERE age_group = 'age_25-34') AS "age_25_34",
    count(*) FILTER (WHERE age_group = 'age_35-44') AS "age_35_44",
    count(*) FILTER (WHERE age_group = 'age_45-54') AS "age_45_54",
    count(*) FILTER (WHERE age_group = 'age_55-64') AS "age_55_64",
    count(*) FILTER (WHERE age_group = 'age_65-74') AS "age_65_74",
    count(*) FILTER (WHERE age_group = 'age_75-84') AS "age_75_84",
    count(*) FILTER (WHERE age_group = 'age_85andover') AS "age_85andover",
    count(*) FILTER (WHERE age_group = 'age_unk') AS "age_unk",
    count(*) FILTER (WHERE education_group = 'edu_8th') AS "edu_8th",
    count(*) FILTER (WHERE education_group = 'edu_high') AS "edu_high",
    count(*) FILTER (WHERE education_group = 'edu_college') AS "edu_college",
    count(*) FILTER (WHERE education_group = 'edu_grad') AS "edu_grad",
    count(*) FILTER (WHERE education_group = 'edu_unk') AS "edu_unk"
    FROM labels GROUP BY fips, year, month
),
panel AS (
SELECT sp.fips, sp.county, sp.state, sp.year, sp.month, sp.fips_bymonth, sp.state_fips, sp.state_abbr, sp.yearmonth, COALESCE(c."opioid_death", 0) AS "opioid_death", COALESCE(c."asian", 0) AS "asian", COALESCE(c."black", 0) AS "black", COALESCE(c."white", 0) AS "white", COALESCE(c."hispanic", 0) AS "hispanic", COALESCE(c."female", 0) AS "female", COALESCE(c."male", 0) AS "male", COALESCE(c."na", 0) AS "na", COALESCE(c."asian_female", 0) AS "asian_female", COALESCE(c."asian_male", 0) AS "asian_male", COALESCE(c."black_female", 0) AS "black_female", COALESCE(c."black_male", 0) AS "black_male", COALESCE(c."hisp_female", 0) AS "hisp_female", COALESCE(c."hisp_male", 0) AS "hisp_male", COALESCE(c."white_female", 0) AS "white_female", COALESCE(c."white_male", 0) AS "white_male", COALESCE(c."age_under1", 0) AS "age_under1", COALESCE(c."age_1_4", 0) AS "age_1_4", COALESCE(c."age_5_14", 0) AS "age_5_14", COALESCE(c."age_15_24", 0) AS "age_15_24", COALESCE(c."age_25_34", 0) AS "age_25_34", COALESCE(c."age_35_44", 0) AS "age_35_44", COALESCE(c."age_45_54", 0) AS "age_45_54", COALESCE(c."age_55_64", 0) AS "age_55_64", COALESCE(c."age_65_74", 0) AS "age_65_74", COALESCE(c."age_75_84", 0) AS "age_75_84", COALESCE(c."age_85andover", 0) AS "age_85andover", COALESCE(c."age_unk", 0) AS "age_unk", COALESCE(c."edu_8th", 0) AS "edu_8th", COALESCE(c."edu_high", 0) AS "edu_high", COALESCE(c."edu_college", 0) AS "edu_college", COALESCE(c."edu_grad", 0) AS "edu_grad", COALESCE(c."edu_unk", 0) AS "edu_unk", sp.poptot, CASE WHEN sp.poptot <> 0 THEN COALESCE(c.opioid_death, 0) / sp.poptot END AS death_rate
FROM spine_pop sp LEFT JOIN pcounts c
  ON c.fips = sp.fips AND c.year = sp.year AND c.month = sp.month
),
final AS (
SELECT fips,
       any_value(county) AS county,
       any_value(state) AS state,
       any_value(state_fips) AS state_fips,
       any_value(state_abbr) AS state_abbr,
       year,
       CAST(sum("opioid_death") AS BIGINT) AS "opioid_death",
       CAST(sum("asian") AS BIGINT) AS "asian",
       CAST(sum("black") AS BIGINT) AS "black",
       CAST(sum("white") AS BIGINT) AS "white",
       CAST(sum("hispanic") AS BIGINT) AS "hispanic",
       CAST(sum("female") AS BIGINT) AS "female",
       CAST(sum("male") AS BIGINT) AS "male",
       CAST(sum("na") AS BIGINT) AS "na",
       CAST(sum("asian_female") AS BIGINT) AS "asian_female",
       CAST(sum("asian_male") AS BIGINT) AS "asian_male",
       CAST(sum("black_female") AS BIGINT) AS "black_female",
       CAST(sum("black_male") AS BIGINT) AS "black_male",
       CAST(sum("hisp_female") AS BIGINT) AS "hisp_female",
       CAST(sum("hisp_male") AS BIGINT) AS "hisp_male",
       CAST(sum("white_female") AS BIGINT) AS "white_female",
       CAST(sum("white_male") AS BIGINT) AS "white_male",
       CAST(sum("age_under1") AS BIGINT) AS "age_under1",
       CAST(sum("age_1_4") AS BIGINT) AS "age_1_4",
       CAST(sum("age_5_14") AS BIGINT) AS "age_5_14",
       CAST(sum("age_15_24") AS BIGINT) AS "age_15_24",
       CAST(sum("age_25_34") AS BIGINT) AS "age_25_34",
       CAST(sum("age_35_44") AS BIGINT) AS "age_35_44",
       CAST(sum("age_45_54") AS BIGINT) AS "age_45_54",
       CAST(sum("age_55_64") AS BIGINT) AS "age_55_64",
       CAST(sum("age_65_74") AS BIGINT) AS "age_65_74",
       CAST(sum("age_75_84") AS BIGINT) AS "age_75_84",
       CAST(sum("age_85andover") AS BIGINT) AS "age_85andover",
       CAST(sum("age_unk") AS BIGINT) AS "age_unk",
       CAST(sum("edu_8th") AS BIGINT) AS "edu_8th",
       CAST(sum("edu_high") AS BIGINT) AS "edu_high",
       CAST(sum("edu_college") AS BIGINT) AS "edu_college",
       CAST(sum("edu_grad") AS BIGINT) AS "edu_grad",
       CAST(sum("edu_unk") AS BIGINT) AS "edu_unk",
       any_value(poptot) AS poptot,
       CASE WHEN any_value(poptot) <> 0 THEN CAST(sum(opioid_death) AS BIGINT) / any_value(poptot) END AS death_rate
FROM panel
GROUP BY fips, year
)
SELECT * FROM final
