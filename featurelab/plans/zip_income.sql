-- zip_income: reference definition in DuckDB SQL over the source tables.
WITH schools AS (
  SELECT person_uid, institution FROM (
    SELECT person_uid, institution, row_number() OVER (PARTITION BY person_uid
      ORDER BY secondary_school_grad_date DESC NULLS FIRST, institution DESC) AS rn
    FROM previous_education
    WHERE institution_type = 'H' AND institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3'))
  WHERE rn = 1
),
persons AS (
  SELECT person_uid, institution, max(academic_period) AS profile_academic_period
  FROM application JOIN schools USING (person_uid) GROUP BY ALL
),
codes AS (
  SELECT institution, min(lpad(code, 5, '0')) AS zip_code
  FROM (SELECT institution, split_part(trim(zip_code), '-', 1) AS code FROM school_zip)
  WHERE regexp_full_match(code, '[0-9]{1,5}') GROUP BY institution
),
surveys AS (
  SELECT zip_code, survey_year, released_on, CAST(digits AS BIGINT) AS income
  FROM (SELECT *, regexp_replace(replace(median_income, ',', ''), '[+-]$', '') AS digits FROM zip_census)
  WHERE regexp_full_match(digits, '[0-9]+')
),
ranked AS (
  SELECT p.person_uid, p.profile_academic_period, s.income, s.survey_year,
         row_number() OVER (PARTITION BY p.person_uid ORDER BY s.survey_year DESC NULLS LAST, s.income DESC) AS rn
  FROM persons p
  LEFT JOIN codes c ON c.institution = p.institution
  LEFT JOIN academic_calendar k ON k.academic_period = p.profile_academic_period
  LEFT JOIN surveys s ON s.zip_code = c.zip_code AND s.released_on < k.start_date
)
SELECT person_uid, profile_academic_period, income AS hs_zip_income, survey_year AS hs_zip_survey_year FROM ranked WHERE rn = 1
