-- cohort_demographics: reference definition in DuckDB SQL over the source tables.
WITH labels AS (
SELECT
  p.person_uid,
  g.id AS puid,
  p.profile_academic_period,
  g.id || p.profile_academic_period AS pk1,
  g.gpa AS first_term_term_gpa,
  CAST(CASE WHEN g.gpa <= 2.0 THEN 1 WHEN g.gpa > 2.0 THEN 0 END AS INTEGER) AS probation_ind,
  CAST(CASE WHEN g.gpa < 2.25 THEN 1 ELSE 0 END AS INTEGER) AS gpa_225_ind,
  CAST(CASE WHEN g.gpa < 2.5 THEN 1 ELSE 0 END AS INTEGER) AS gpa_25_ind,
  CAST(CASE WHEN g.gpa < 2.75 THEN 1 ELSE 0 END AS INTEGER) AS gpa_275_ind,
  CAST(CASE WHEN g.gpa < 3 THEN 1 ELSE 0 END AS INTEGER) AS gpa_3_ind,
  CAST(CASE WHEN g.gpa < 3.25 THEN 1 ELSE 0 END AS INTEGER) AS gpa_325_ind,
  CAST(CASE WHEN g.gpa < 3.5 THEN 1 ELSE 0 END AS INTEGER) AS gpa_35_ind,
  CAST(CASE WHEN g.gpa < 3.75 THEN 1 ELSE 0 END AS INTEGER) AS gpa_375_ind,
  CAST(CASE WHEN g.gpa < 4 THEN 1 ELSE 0 END AS INTEGER) AS gpa_4_ind
FROM student_profile p
JOIN term_gpa g
  ON g.person_uid = p.person_uid AND g.academic_period = p.profile_academic_period
WHERE p.profile_level = 'UG' AND p.profile_firstime_fulltime_ind = 'Y' AND p.profile_reporting_campus = 'PWL'
  AND g.freeze_event = 'TERM_END' AND g.academic_study_value = 'UG' AND g.gpa_type = 'I'
),
demo AS (
  SELECT person_uid,
    CAST(count(*) FILTER (WHERE citizenship_ind = 'N') AS BIGINT) AS citizenship_ind_n,
    CAST(count(*) FILTER (WHERE citizenship_ind = 'Y') AS BIGINT) AS citizenship_ind_y,
    CAST(count(*) FILTER (WHERE gender = 'M') AS BIGINT) AS gender_m,
    CAST(count(*) FILTER (WHERE gender = 'F') AS BIGINT) AS gender_f,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'A') AS BIGINT) AS race_amind,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'B') AS BIGINT) AS race_white,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'C') AS BIGINT) AS race_black,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'D') AS BIGINT) AS race_asian,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'F') AS BIGINT) AS race_nathaw,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'I') AS BIGINT) AS race_int,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'X') AS BIGINT) AS race_2more,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'Y') AS BIGINT) AS race_hisplat,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'Z') AS BIGINT) AS race_unk
  FROM (SELECT DISTINCT person_uid, citizenship_ind, gender, reporting_ethnicity_code FROM person_detail) d
  GROUP BY person_uid
)
SELECT b.profile_academic_period,
       CAST(count(*) AS BIGINT) AS label_rows,
       CAST(count(d.person_uid) AS BIGINT) AS with_demographics,
       CAST(count(*) FILTER (WHERE d.gender_f > 0) AS BIGINT) AS female,
       CAST(count(*) FILTER (WHERE d.gender_m > 0) AS BIGINT) AS male,
       CAST(count(*) FILTER (WHERE d.citizenship_ind_n > 0) AS BIGINT) AS non_citizen,
       CAST(count(*) FILTER (WHERE greatest(d.citizenship_ind_n, d.citizenship_ind_y, d.gender_m, d.gender_f, d.race_amind, d.race_white, d.race_black, d.race_asian, d.race_nathaw, d.race_int, d.race_2more, d.race_hisplat, d.race_unk) > 1) AS BIGINT) AS multi_valued
FROM labels b LEFT JOIN demo d ON d.person_uid = b.person_uid
GROUP BY b.profile_academic_period
