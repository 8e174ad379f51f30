-- feature_null_rates: reference definition in DuckDB SQL over the source tables.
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
),
cohort AS (
  SELECT person_uid, min(profile_academic_period) AS profile_academic_period
  FROM student_profile
  WHERE profile_level = 'UG' AND profile_reporting_campus = 'PWL'
    AND profile_admissions_population IN ('B', 'SB') AND profile_firstime_fulltime_ind = 'Y'
    AND substr(profile_academic_period, 5, 2) <> '30'
  GROUP BY person_uid
),
candidates AS (
  SELECT e.person_uid, e.institution, e.secondary_school_grad_date,
         CASE WHEN regexp_full_match(trim(e.school_gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(e.school_gpa) AS DECIMAL(9,4)) END AS hs_gpa,
         c.profile_academic_period
  FROM previous_education e JOIN cohort c ON c.person_uid = e.person_uid
  WHERE e.institution_type = 'H' AND e.institution IS NOT NULL
    AND e.institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3')
),
lhs AS (
  SELECT r.person_uid, r.institution, i.nation AS hs_nation, r.hs_gpa, r.profile_academic_period
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_uid
      ORDER BY secondary_school_grad_date DESC NULLS FIRST, institution DESC, hs_gpa DESC NULLS LAST) AS rn
    FROM candidates) r
  LEFT JOIN institution i ON i.institution = r.institution
  WHERE r.rn = 1
),
hist AS (
  SELECT l.person_uid, l.institution, sc.cluster, l.hs_nation, l.profile_academic_period, g.gpa AS first_term_gpa
  FROM lhs l
  JOIN term_gpa g ON g.person_uid = l.person_uid AND g.academic_period = l.profile_academic_period
   AND g.gpa_type = 'I' AND g.freeze_event = 'TERM_END'
  LEFT JOIN school_cluster sc ON sc.institution = l.institution
),
school_pm AS (
  SELECT t1.profile_academic_period, t1.institution AS institution,
         CAST(count(DISTINCT t2.person_uid) AS BIGINT) AS number_of_students,
         CAST(sum(t2.first_term_gpa) AS DOUBLE) / nullif(count(t2.first_term_gpa), 0) AS hs_inst_gpa
  FROM (SELECT DISTINCT institution, profile_academic_period FROM hist WHERE institution IS NOT NULL) t1
  JOIN hist t2 ON t2.institution = t1.institution AND t2.profile_academic_period < t1.profile_academic_period
  GROUP BY t1.profile_academic_period, t1.institution
  HAVING count(DISTINCT t2.person_uid) > 25
),
cluster_pm AS (
  SELECT t1.profile_academic_period, t1.cluster AS cluster,
         CAST(count(DISTINCT t2.person_uid) AS BIGINT) AS number_of_students,
         CAST(sum(t2.first_term_gpa) AS DOUBLE) / nullif(count(t2.first_term_gpa), 0) AS cluster_inst_gpa
  FROM (SELECT DISTINCT cluster, profile_academic_period FROM hist WHERE cluster IS NOT NULL) t1
  JOIN hist t2 ON t2.cluster = t1.cluster AND t2.profile_academic_period < t1.profile_academic_period
  GROUP BY t1.profile_academic_period, t1.cluster
  HAVING count(DISTINCT t2.person_uid) > 25
),
nation_pm AS (
  SELECT t1.profile_academic_period, t1.hs_nation AS hs_nation,
         CAST(count(DISTINCT t2.person_uid) AS BIGINT) AS number_of_students,
         CAST(sum(t2.first_term_gpa) AS DOUBLE) / nullif(count(t2.first_term_gpa), 0) AS nation_inst_gpa
  FROM (SELECT DISTINCT hs_nation, profile_academic_period FROM hist WHERE hs_nation IS NOT NULL) t1
  JOIN hist t2 ON t2.hs_nation = t1.hs_nation AND t2.profile_academic_period < t1.profile_academic_period
  GROUP BY t1.profile_academic_period, t1.hs_nation
  HAVING count(DISTINCT t2.person_uid) > 25
),
spine AS (
  SELECT p.academic_period, s.institution
  FROM (SELECT DISTINCT academic_period FROM academic_calendar) p
  CROSS JOIN (SELECT DISTINCT institution FROM institution) s
),
school_asof AS (
  SELECT institution, academic_period, hs_inst_gpa, number_of_students FROM (
    SELECT s.institution, s.academic_period, m.hs_inst_gpa, m.number_of_students,
           row_number() OVER (PARTITION BY s.institution, s.academic_period
                              ORDER BY m.profile_academic_period DESC) AS rn
    FROM spine s JOIN school_pm m
      ON m.institution = s.institution AND m.profile_academic_period <= s.academic_period) x
  WHERE rn = 1 AND hs_inst_gpa IS NOT NULL
),
cluster_asof AS (
  SELECT institution, academic_period, cluster_inst_gpa FROM (
    SELECT s.institution, s.academic_period, m.cluster_inst_gpa,
           row_number() OVER (PARTITION BY s.institution, s.academic_period
                              ORDER BY m.profile_academic_period DESC, m.cluster ASC) AS rn
    FROM spine s
    JOIN (SELECT DISTINCT institution, cluster FROM school_cluster) sc ON sc.institution = s.institution
    JOIN cluster_pm m ON m.cluster = sc.cluster AND m.profile_academic_period <= s.academic_period) x
  WHERE rn = 1 AND cluster_inst_gpa IS NOT NULL
),
nation_asof AS (
  SELECT institution, academic_period, nation_inst_gpa FROM (
    SELECT s.institution, s.academic_period, m.nation_inst_gpa,
           row_number() OVER (PARTITION BY s.institution, s.academic_period
                              ORDER BY m.profile_academic_period DESC) AS rn
    FROM spine s
    JOIN institution i ON i.institution = s.institution
    JOIN nation_pm m ON m.hs_nation = i.nation AND m.profile_academic_period <= s.academic_period) x
  WHERE rn = 1 AND nation_inst_gpa IS NOT NULL
),
shf AS (
  SELECT l.person_uid, l.profile_academic_period, l.institution,
         coalesce(s.hs_inst_gpa, c.cluster_inst_gpa, n.nation_inst_gpa) AS hs_inst_gpa,
         s.number_of_students AS num_students_for_inst_gpa,
         CAST(l.hs_gpa AS DOUBLE) - coalesce(s.hs_inst_gpa, c.cluster_inst_gpa, n.nation_inst_gpa)
           AS hs_gpa_vs_hs_inst_gpa_diff
  FROM lhs l
  LEFT JOIN school_asof s ON s.institution = l.institution AND s.academic_period = l.profile_academic_period
  LEFT JOIN cluster_asof c ON c.institution = l.institution AND c.academic_period = l.profile_academic_period
  LEFT JOIN nation_asof n ON n.institution = l.institution AND n.academic_period = l.profile_academic_period
),
hs_rows AS (
  SELECT DISTINCT person_uid, institution, secondary_school_grad_date
  FROM previous_education WHERE institution_type = 'H'
),
latest_date AS (
  SELECT person_uid, max(secondary_school_grad_date) AS d FROM hs_rows GROUP BY person_uid
),
kept AS (
  SELECT h.* FROM hs_rows h JOIN latest_date l ON l.person_uid = h.person_uid
  WHERE h.secondary_school_grad_date = l.d OR l.d IS NULL
),
choice AS (
  SELECT person_uid,
         CASE WHEN count(*) FILTER (WHERE institution IS NULL) > 0 THEN NULL ELSE max(institution) END AS institution
  FROM kept GROUP BY person_uid
),
core AS (
  SELECT c.person_uid, max(CASE WHEN regexp_full_match(trim(s.gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(s.gpa) AS DECIMAL(9,4)) END) AS hs_core_gpa
  FROM choice c
  JOIN school_subject s ON s.person_uid = c.person_uid AND s.institution = c.institution AND s.subject = 'CORE'
  GROUP BY c.person_uid
),
mi AS (
  SELECT b.person_uid, b.puid, b.profile_academic_period, b.pk1, b.first_term_term_gpa, b.probation_ind, b.gpa_225_ind, b.gpa_25_ind, b.gpa_275_ind, b.gpa_3_ind, b.gpa_325_ind, b.gpa_35_ind, b.gpa_375_ind, b.gpa_4_ind,
         d.citizenship_ind_n, d.citizenship_ind_y, d.gender_m, d.gender_f, d.race_amind, d.race_white, d.race_black, d.race_asian, d.race_nathaw, d.race_int, d.race_2more, d.race_hisplat, d.race_unk,
         h.institution, h.hs_inst_gpa, h.num_students_for_inst_gpa, h.hs_gpa_vs_hs_inst_gpa_diff, k.hs_core_gpa
  FROM labels b
  LEFT JOIN demo d ON d.person_uid = b.person_uid
  LEFT JOIN shf h ON h.person_uid = b.person_uid
  LEFT JOIN core k ON k.person_uid = b.person_uid
)
SELECT 'person_uid' AS column_name, 1 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE person_uid IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE person_uid IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'puid' AS column_name, 2 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE puid IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE puid IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'profile_academic_period' AS column_name, 3 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE profile_academic_period IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE profile_academic_period IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'pk1' AS column_name, 4 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE pk1 IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE pk1 IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'first_term_term_gpa' AS column_name, 5 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE first_term_term_gpa IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE first_term_term_gpa IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'probation_ind' AS column_name, 6 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE probation_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE probation_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_225_ind' AS column_name, 7 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_225_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_225_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_25_ind' AS column_name, 8 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_25_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_25_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_275_ind' AS column_name, 9 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_275_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_275_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_3_ind' AS column_name, 10 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_3_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_3_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_325_ind' AS column_name, 11 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_325_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_325_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_35_ind' AS column_name, 12 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_35_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_35_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_375_ind' AS column_name, 13 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_375_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_375_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gpa_4_ind' AS column_name, 14 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gpa_4_ind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gpa_4_ind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'citizenship_ind_n' AS column_name, 15 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE citizenship_ind_n IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE citizenship_ind_n IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'citizenship_ind_y' AS column_name, 16 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE citizenship_ind_y IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE citizenship_ind_y IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gender_m' AS column_name, 17 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gender_m IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gender_m IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'gender_f' AS column_name, 18 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gender_f IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE gender_f IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_amind' AS column_name, 19 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_amind IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_amind IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_white' AS column_name, 20 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_white IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_white IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_black' AS column_name, 21 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_black IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_black IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_asian' AS column_name, 22 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_asian IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_asian IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_nathaw' AS column_name, 23 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_nathaw IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_nathaw IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_int' AS column_name, 24 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_int IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_int IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_2more' AS column_name, 25 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_2more IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_2more IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_hisplat' AS column_name, 26 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_hisplat IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_hisplat IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'race_unk' AS column_name, 27 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE race_unk IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE race_unk IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'institution' AS column_name, 28 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE institution IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE institution IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'hs_inst_gpa' AS column_name, 29 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE hs_inst_gpa IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE hs_inst_gpa IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'num_students_for_inst_gpa' AS column_name, 30 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE num_students_for_inst_gpa IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE num_students_for_inst_gpa IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'hs_gpa_vs_hs_inst_gpa_diff' AS column_name, 31 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE hs_gpa_vs_hs_inst_gpa_diff IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE hs_gpa_vs_hs_inst_gpa_diff IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
UNION ALL
SELECT 'hs_core_gpa' AS column_name, 32 AS column_position, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE hs_core_gpa IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE hs_core_gpa IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM mi
