-- applicant_model_input: reference definition in DuckDB SQL over the source tables.
WITH demo AS (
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
applicants AS (
  SELECT DISTINCT person_uid FROM previous_education WHERE person_uid NOT IN (SELECT person_uid FROM student_profile)
),
schools AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY person_uid
      ORDER BY secondary_school_grad_date DESC NULLS FIRST, institution DESC, hs_gpa DESC NULLS LAST) AS rn
    FROM (
      SELECT e.person_uid, e.institution, e.secondary_school_grad_date,
             CASE WHEN regexp_full_match(trim(e.school_gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(e.school_gpa) AS DECIMAL(9,4)) END AS hs_gpa
      FROM previous_education e
      WHERE e.institution_type = 'H' AND e.institution IS NOT NULL
        AND e.institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3')))
  WHERE rn = 1
)
SELECT a.person_uid, '202710' AS profile_academic_period,
       d.citizenship_ind_n, d.citizenship_ind_y, d.gender_m, d.gender_f, d.race_amind, d.race_white, d.race_black, d.race_asian, d.race_nathaw, d.race_int, d.race_2more, d.race_hisplat, d.race_unk,
       s.institution, coalesce(sc.hs_inst_gpa, cl.cluster_inst_gpa, na.nation_inst_gpa) AS hs_inst_gpa,
       sc.number_of_students AS num_students_for_inst_gpa,
       CAST(s.hs_gpa AS DOUBLE) - coalesce(sc.hs_inst_gpa, cl.cluster_inst_gpa, na.nation_inst_gpa) AS hs_gpa_vs_hs_inst_gpa_diff,
       k.hs_core_gpa
FROM applicants a
LEFT JOIN schools s ON s.person_uid = a.person_uid
LEFT JOIN school_asof sc ON sc.institution = s.institution AND sc.academic_period = '202710'
LEFT JOIN cluster_asof cl ON cl.institution = s.institution AND cl.academic_period = '202710'
LEFT JOIN nation_asof na ON na.institution = s.institution AND na.academic_period = '202710'
LEFT JOIN demo d ON d.person_uid = a.person_uid
LEFT JOIN core k ON k.person_uid = a.person_uid
