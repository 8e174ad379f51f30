-- Per entry period: cohort persons and the level their school baseline comes from.
WITH latest AS (
WITH cohort AS (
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
)
SELECT * FROM lhs
),
baseline AS (
WITH cohort AS (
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
)
SELECT sp.institution, sp.academic_period,
       coalesce(s.hs_inst_gpa, c.cluster_inst_gpa, n.nation_inst_gpa) AS hs_inst_gpa,
       s.number_of_students AS num_students_for_inst_gpa,
       CASE WHEN s.hs_inst_gpa IS NOT NULL THEN 'school'
            WHEN c.cluster_inst_gpa IS NOT NULL THEN 'cluster' ELSE 'nation' END AS source_level
FROM spine sp
LEFT JOIN school_asof s ON s.institution = sp.institution AND s.academic_period = sp.academic_period
LEFT JOIN cluster_asof c ON c.institution = sp.institution AND c.academic_period = sp.academic_period
LEFT JOIN nation_asof n ON n.institution = sp.institution AND n.academic_period = sp.academic_period
WHERE s.hs_inst_gpa IS NOT NULL OR c.cluster_inst_gpa IS NOT NULL OR n.nation_inst_gpa IS NOT NULL
)
SELECT l.profile_academic_period,
       count(*) AS persons,
       count(*) FILTER (WHERE b.source_level = 'school') AS from_school,
       count(*) FILTER (WHERE b.source_level = 'cluster') AS from_cluster,
       count(*) FILTER (WHERE b.source_level = 'nation') AS from_nation,
       count(*) FILTER (WHERE b.source_level IS NULL) AS no_baseline
FROM latest l
LEFT JOIN baseline b ON b.institution = l.institution AND b.academic_period = l.profile_academic_period
GROUP BY l.profile_academic_period
