-- feature_leakage_audit: reference definition in DuckDB SQL over the source tables.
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
pairs AS (
  SELECT DISTINCT l.institution, l.profile_academic_period AS academic_period FROM lhs l
  WHERE l.institution IN (SELECT institution FROM institution) AND l.profile_academic_period IN (SELECT academic_period FROM academic_calendar)
),
school_source AS (
  SELECT * FROM (
    SELECT s.institution, s.academic_period, m.institution AS source_group, m.hs_inst_gpa AS value, m.profile_academic_period AS baseline_period,
           m.number_of_students AS support,
           row_number() OVER (PARTITION BY s.institution, s.academic_period ORDER BY m.profile_academic_period DESC) AS rn
    FROM pairs s
    JOIN school_pm m ON m.institution = s.institution AND m.profile_academic_period <= s.academic_period) x
  WHERE rn = 1 AND value IS NOT NULL
),
cluster_source AS (
  SELECT * FROM (
    SELECT s.institution, s.academic_period, m.cluster AS source_group, m.cluster_inst_gpa AS value, m.profile_academic_period AS baseline_period,
           m.number_of_students AS support,
           row_number() OVER (PARTITION BY s.institution, s.academic_period ORDER BY m.profile_academic_period DESC, m.cluster ASC) AS rn
    FROM pairs s
    JOIN (SELECT DISTINCT institution, cluster FROM school_cluster) sc ON sc.institution = s.institution
    JOIN cluster_pm m ON m.cluster = sc.cluster AND m.profile_academic_period <= s.academic_period) x
  WHERE rn = 1 AND value IS NOT NULL
),
nation_source AS (
  SELECT * FROM (
    SELECT s.institution, s.academic_period, m.hs_nation AS source_group, m.nation_inst_gpa AS value, m.profile_academic_period AS baseline_period,
           m.number_of_students AS support,
           row_number() OVER (PARTITION BY s.institution, s.academic_period ORDER BY m.profile_academic_period DESC) AS rn
    FROM pairs s
    JOIN institution i ON i.institution = s.institution
    JOIN nation_pm m ON m.hs_nation = i.nation AND m.profile_academic_period <= s.academic_period) x
  WHERE rn = 1 AND value IS NOT NULL
),
sources AS (
  SELECT *, row_number() OVER (PARTITION BY institution, academic_period ORDER BY priority) AS choice FROM (
    SELECT 1 AS priority, 'school' AS source_level, * FROM school_source
    UNION ALL SELECT 2, 'cluster', * FROM cluster_source
    UNION ALL SELECT 3, 'nation', * FROM nation_source)
),
found AS (
  SELECT DISTINCT b.person_uid, b.profile_academic_period, s.source_level, s.source_group,
         l.profile_academic_period AS feature_period, s.baseline_period, s.support
  FROM labels b
  JOIN lhs l ON l.person_uid = b.person_uid
  JOIN sources s ON s.institution = l.institution AND s.academic_period = l.profile_academic_period AND s.choice = 1
),
members AS (
  SELECT 'school' AS source_level, institution AS source_group, person_uid, profile_academic_period FROM hist
  UNION ALL SELECT 'cluster', cluster, person_uid, profile_academic_period FROM hist
  UNION ALL SELECT 'nation', hs_nation, person_uid, profile_academic_period FROM hist
),
points AS (
  SELECT f.source_level, f.source_group, f.profile_academic_period, count(DISTINCT m.person_uid) AS earlier_entrants
  FROM (SELECT DISTINCT source_level, source_group, profile_academic_period FROM found) f
  LEFT JOIN members m ON m.source_level = f.source_level AND m.source_group = f.source_group
    AND m.profile_academic_period < f.profile_academic_period
  GROUP BY ALL
)
SELECT f.person_uid, f.profile_academic_period, f.source_level, f.source_group, f.feature_period, f.baseline_period, f.support, p.earlier_entrants, f.feature_period > f.profile_academic_period AS dated_after, f.support > p.earlier_entrants AS leaks
FROM found f JOIN points p USING (source_level, source_group, profile_academic_period)
