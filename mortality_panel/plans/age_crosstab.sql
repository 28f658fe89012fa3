-- Opioid deaths per county-month by age band.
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
final AS (
SELECT fips, year, month, CAST(fips AS BIGINT) * 1000000 + year * 100 + month AS fips_bymonth,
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
    count(*) FILTER (WHERE age_group = 'age_unk') AS "age_unk"
FROM labels GROUP BY fips, year, month
)
SELECT * FROM final
