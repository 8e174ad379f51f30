-- subject_gpa_features: reference definition in DuckDB SQL over the source tables.
WITH hs_rows AS (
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
grades AS (
  SELECT s.person_uid, s.subject,
         CASE WHEN regexp_full_match(trim(s.gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(s.gpa) AS DECIMAL(9,4)) END AS gpa
  FROM choice c JOIN school_subject s ON s.person_uid = c.person_uid AND s.institution = c.institution
  WHERE s.subject IN ('ALG1', 'ALG2', 'ARTS', 'BIOL', 'CALC', 'CHEM', 'COMP', 'CORE', 'ECON', 'ENGL', 'ESCI', 'FLAN', 'FREN', 'GEOM', 'GERM', 'GOVT', 'HLTH', 'LATN', 'MATH', 'MUSC', 'PCAL', 'PHED', 'PHYS', 'SCIE', 'SOCS', 'SPAN', 'STAT', 'TRIG', 'USHI', 'WHIS')
)
SELECT person_uid,
  max(gpa) FILTER (WHERE subject = 'ALG1') AS gpa_alg1,
  max(gpa) FILTER (WHERE subject = 'ALG2') AS gpa_alg2,
  max(gpa) FILTER (WHERE subject = 'ARTS') AS gpa_arts,
  max(gpa) FILTER (WHERE subject = 'BIOL') AS gpa_biol,
  max(gpa) FILTER (WHERE subject = 'CALC') AS gpa_calc,
  max(gpa) FILTER (WHERE subject = 'CHEM') AS gpa_chem,
  max(gpa) FILTER (WHERE subject = 'COMP') AS gpa_comp,
  max(gpa) FILTER (WHERE subject = 'CORE') AS gpa_core,
  max(gpa) FILTER (WHERE subject = 'ECON') AS gpa_econ,
  max(gpa) FILTER (WHERE subject = 'ENGL') AS gpa_engl,
  max(gpa) FILTER (WHERE subject = 'ESCI') AS gpa_esci,
  max(gpa) FILTER (WHERE subject = 'FLAN') AS gpa_flan,
  max(gpa) FILTER (WHERE subject = 'FREN') AS gpa_fren,
  max(gpa) FILTER (WHERE subject = 'GEOM') AS gpa_geom,
  max(gpa) FILTER (WHERE subject = 'GERM') AS gpa_germ,
  max(gpa) FILTER (WHERE subject = 'GOVT') AS gpa_govt,
  max(gpa) FILTER (WHERE subject = 'HLTH') AS gpa_hlth,
  max(gpa) FILTER (WHERE subject = 'LATN') AS gpa_latn,
  max(gpa) FILTER (WHERE subject = 'MATH') AS gpa_math,
  max(gpa) FILTER (WHERE subject = 'MUSC') AS gpa_musc,
  max(gpa) FILTER (WHERE subject = 'PCAL') AS gpa_pcal,
  max(gpa) FILTER (WHERE subject = 'PHED') AS gpa_phed,
  max(gpa) FILTER (WHERE subject = 'PHYS') AS gpa_phys,
  max(gpa) FILTER (WHERE subject = 'SCIE') AS gpa_scie,
  max(gpa) FILTER (WHERE subject = 'SOCS') AS gpa_socs,
  max(gpa) FILTER (WHERE subject = 'SPAN') AS gpa_span,
  max(gpa) FILTER (WHERE subject = 'STAT') AS gpa_stat,
  max(gpa) FILTER (WHERE subject = 'TRIG') AS gpa_trig,
  max(gpa) FILTER (WHERE subject = 'USHI') AS gpa_ushi,
  max(gpa) FILTER (WHERE subject = 'WHIS') AS gpa_whis
FROM grades GROUP BY person_uid
